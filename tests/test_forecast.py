"""Hand-worked cases of the forecast chain.  All rows here are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from hourcast.operators import evaluate as E
from hourcast.operators import forecast as FC
from hourcast.operators import grid as G
from hourcast.operators import trends as TR
from hourcast.operators.compare import compare_linear_models

DAY = dt.datetime(2025, 12, 20)
GRID = "grid_id long, run timestamp, times timestamp, level int, parameter string, ir int, ic int, lat double, lon double, value double"


def hours(n):
    return DAY + dt.timedelta(hours=n)


def test_point_forecast_takes_the_newest_run_not_after_the_request(spark):
    rows = []
    for run in (0, 6):
        for h in range(run, run + 4):
            rows.append((1, hours(run), hours(h), 2, "2 metre temperature", 0, 0, 60.0, 25.0, 273.15 + run + h))
            rows.append((1, hours(run), hours(h), 10, "surface precipitation amount, rain, convective", 0, 0, 60.0, 25.0, 0.5))
    shops = spark.createDataFrame([("A", 1, "24,59,26,61")], "location string, grid_id long, bbox string")
    asked = [(1, "A", hours(6)), (2, "A", hours(2)), (3, "A", hours(-1)), (4, "B", hours(6))]
    requests = spark.createDataFrame(asked, "request_id long, location string, requested_at timestamp")
    got = G.point_forecast(requests, shops, spark.createDataFrame(rows, GRID)).collect()
    # Request 1 comes exactly with the second run; request 3 is older than every run.
    assert {(r.request_id, r.run, r.times, round(r.temp_vals, 6)) for r in got} == {
        *((1, hours(6), hours(h), 6.0 + h) for h in range(6, 10)), (2, hours(0), hours(2), 2.0), (2, hours(0), hours(3), 3.0),
    }


def test_nearest_cell_equals_a_full_search(spark):
    cells = [(1, i, j, 60 + 0.01 * i + 0.003 * j, 24 + 0.02 * j - 0.004 * i) for i in range(80) for j in range(70)]
    draws = np.random.default_rng(3).uniform((59.5, 23.5), (61.5, 26), (40, 2))
    shops = [(f"S{n}", 1, f"{lon},{lat},{lon},{lat}") for n, (lat, lon) in enumerate(draws)]
    got = G.nearest_grid_point(
        spark.createDataFrame(shops, "location string, grid_id long, bbox string"),
        spark.createDataFrame(cells, "grid_id long, ir int, ic int, lat double, lon double"),
    ).collect()
    best = {f"S{n}": min(((c[3] - lat) ** 2 + (c[4] - lon) ** 2, c[1], c[2]) for c in cells)[1:] for n, (lat, lon) in enumerate(draws)}
    assert {r.location: (r.ir, r.ic) for r in got} == best


def test_trend_fetches_merge_in_any_order(spark):
    week = dt.datetime(2025, 1, 5)
    fetches = [[("k", week, 10 * n, False, week + dt.timedelta(days=n))] for n in (1, 3, 2)]
    schema = "keyword string, date timestamp, interest long, is_partial boolean, fetched_at timestamp"
    stored = TR.merge_trend_fetches(spark.createDataFrame([], schema))
    for rows in fetches:
        stored = TR.upsert_trend(stored, spark.createDataFrame(rows, schema))
    assert [(r.trend, r.fetched_at.day) for r in stored.collect()] == [(30.0, 8)]


def test_history_ends_at_the_request(spark):
    training = spark.createDataFrame([("A", hours(h), float(h), 0.0) for h in (0, 1, 2, 5)], "location string, times timestamp, temp_vals double, precip_vals double")
    half = dt.timedelta(minutes=30)
    asked = [(1, "A", hours(2)), (2, "A", hours(1) + half), (3, "A", hours(4)), (4, "A", hours(-1)), (5, "A", hours(1) + half)]
    requests = spark.createDataFrame(asked, "request_id long, location string, requested_at timestamp")
    got = {}
    for r in FC.recent_history(requests, training, rows=2).collect():
        got.setdefault(r.request_id, set()).add(r.temp_vals)
    assert got == {1: {1.0, 2.0}, 2: {0.0, 1.0}, 3: {1.0, 2.0}, 5: {0.0, 1.0}}


def test_daily_forecast_and_report_drop_the_last_local_day(spark):
    # 22:00 UTC is midnight in Helsinki.
    rows = [(1, "A", hours(20), 1.0), (1, "A", hours(22), 2.25), (1, "A", hours(40), 3.0), (1, "A", hours(46), 9.0)]
    daily = FC.daily_forecast(spark.createDataFrame(rows, "request_id long, location string, times timestamp, prediction double"))
    assert FC.forecast_report(daily).first().report == "2025-12-20: 1.0\n2025-12-21: 5.25"


def test_backtest_leaves_out_the_newest_row_and_edge_days(spark):
    rows = [("A", hours(12 * n), n, n + 0.5) for n in range(10)]
    scored = spark.createDataFrame(rows, "location string, times timestamp, sales long, prediction double")
    assert sorted(r.position for r in E.positional_slice(scored, rows=4).collect()) == [1, 2, 3]
    got = sorted((r.date.day, r.actual, r.predicted, r.mae) for r in E.backtest_daily(scored).collect())
    assert got == [(22, 9, 10.0, 1.0), (23, 13, 14.0, 1.0)]


def test_comparison_of_models_finds_a_linear_series(spark):
    draws = np.random.default_rng(1).normal(size=(200, 2)).tolist()
    rows = [("A", hours(n), int(round(50 + 10 * x)), x, z) for n, (x, z) in enumerate(draws)]
    training = spark.createDataFrame(rows, "location string, times timestamp, sales long, x double, z double")
    got = {r.model: r for r in compare_linear_models(training, ["x", "z"], trials=3).collect()}
    assert got["ols"].hourly_train_mse <= got["ridge"].hourly_train_mse <= got["mean"].hourly_train_mse
    assert got["ols"].hourly_test_r2 > 0.99 and got["mean"].hourly_test_r2 == pytest.approx(0, abs=0.2)
    assert got["ols"].daily_test_mse < got["mean"].daily_test_mse
