"""Outages, walk-forward backtests and explained forecasts.  All rows here are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import forecast as FC
from hourcast.operators import models as M
from hourcast.operators.outages import sales_outages
from hourcast.operators.walk_forward import walk_forward_backtest

DAY = dt.datetime(2025, 1, 10)  # Helsinki is two hours ahead of UTC


def test_outages_run_over_closed_hours(spark):
    # Open 10-13 on two days in Helsinki, which is 8-11 in UTC; NULL and false are closed.
    calendar = [(shop, DAY + dt.timedelta(days=d, hours=h), h == 10, None if h == 14 else 10 <= h <= 13) for shop in (" a ", "B") for d in (0, 1) for h in range(9, 16)]
    calendar += calendar[:3]
    calendar += [("B", dt.datetime(2025, 10, 26, 3), True, True), ("B", dt.datetime(2025, 3, 30, 3), True, True)]
    utc = lambda d, h, m=0: DAY + dt.timedelta(days=d, hours=h, minutes=m)
    # A sells at 8:59 and, for nothing, at 10:00 of the second day; outside opening hours a sale ends no run.
    sales = [("A", utc(0, 8, 59)), ("a ", utc(1, 10)), ("A", utc(0, 13)), ("A", None)]
    found = sales_outages(
        spark.createDataFrame(sales, "location string, sale_utc timestamp"),
        spark.createDataFrame(calendar, "location string, times timestamp_ntz, k_open boolean, g_open boolean").withColumn("const", F.lit(False)),
    ).collect()
    assert {tuple(r) for r in found} == {
        ("A", utc(0, 9), utc(1, 9), 5), ("A", utc(1, 11), utc(1, 11), 1), ("B", utc(0, 8), utc(1, 11), 8),
    }


@pytest.fixture(scope="module")
def history(spark):
    rng = np.random.default_rng(5)
    first = {"A": dt.datetime(2025, 1, 1, 5), "B": dt.datetime(2025, 3, 10, 21)}  # B crosses the spring change
    rows = [
        (shop, at + dt.timedelta(hours=i), float(i % 24), float(rng.normal()), int(rng.integers(0, 30)))
        for shop, at in first.items() for i in range(37 * 24) if i % 11
    ]
    return spark.createDataFrame(rows, "location string, times timestamp, x double, z double, sales long")


def test_past_days_are_forecast_from_earlier_ones_only(history):
    found = walk_forward_backtest(history, ["x", "z"]).toPandas()
    rows = history.toPandas()
    rows["date"] = rows["times"].dt.tz_localize("UTC").dt.tz_convert("Europe/Helsinki").dt.date
    for shop, mine in rows.groupby("location"):
        got, day = found[found["location"] == shop].set_index("date"), mine["date"].min()
        assert sorted(got.index) == sorted(d for d in mine["date"].unique() if (d - day).days >= 28)
        for date, r in got.iterrows():
            start = day + dt.timedelta(days=28 + (date - day).days // 4 * 4 - 28)
            past, now = mine[mine["date"] < start], mine[mine["date"] == date]
            design = lambda p: np.column_stack([np.ones(len(p)), p[["x", "z"]]])
            beta = np.linalg.lstsq(design(past), past["sales"], rcond=None)[0]
            assert r["start_date"] == start and r["actual"] == now["sales"].sum()
            assert np.isclose(r["predicted"], (design(now) @ beta).sum())
        assert np.allclose(got["mae"], (got["predicted"] - got["actual"]).abs().mean())


def test_later_sales_leave_earlier_forecasts_alone(history):
    later = F.when(F.col("times") >= "2025-02-01 22:00:00", 500).otherwise(F.col("sales"))
    before, after = (walk_forward_backtest(t, ["x", "z"]).where("location = 'A' and start_date < '2025-02-03'").toPandas().sort_values("date") for t in (history, history.withColumn("sales", later)))
    assert len(before) == 8 and np.allclose(before["predicted"], after["predicted"])


def test_factors_add_up_to_the_forecast(spark):
    rng = np.random.default_rng(6)
    features = [*(f for fs in FC.FACTORS.values() for f in fs), "h_1", "h_2"]
    columns = [F.element_at("v", i + 1).alias(f) for i, f in enumerate(features)]
    row = lambda *key: (*key, DAY + dt.timedelta(hours=int(key[1])), rng.normal(size=len(features)).tolist(), int(rng.integers(0, 9)))
    table = lambda rows: spark.createDataFrame(rows, "location string, request_id long, times timestamp, v array<double>, sales long").select("location", "request_id", "times", "sales", *columns)
    models = M.fit_linear(table([row("A", i) for i in range(200)]), features)
    future = table([row("A", i) for i in range(60)]).withColumn("request_id", F.col("request_id") % 2)
    explained = FC.forecast_explanation(future, models, features).toPandas()
    assert set(explained.groupby(["request_id", "date"]).size()) == {8}
    daily = FC.daily_forecast(M.score_linear(future, models, features)).toPandas().set_index(["request_id", "date"])["preds"]
    total = explained.groupby(["request_id", "date"])["units"].sum()
    assert len(total) == len(daily) and np.allclose(total, daily.loc[total.index])
    # The trend's part by hand.
    model, rows = models.first(), future.where("request_id = 0").toPandas()
    rows = rows[rows["times"] < DAY + dt.timedelta(hours=22)]
    part = (rows["trend"] - model.means[features.index("trend")]).sum() * model.coef[features.index("trend")]
    mine = explained[(explained["request_id"] == 0) & (explained["factor"] == "trend")].sort_values("date")
    assert np.isclose(mine["units"].iloc[0], part)
