"""Small hand-worked cases: thresholds, clock changes, gaps, warm-up and ties.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators import calendars as C
from hourcast.operators import evaluate as E
from hourcast.operators import features as X
from hourcast.operators import grid as G
from hourcast.operators import receipts as R
from hourcast.operators import trends as TR
from hourcast.operators import weather as W

RECEIPT_SCHEMA = (
    "line_id bigint, export_file string, exported_at timestamp, sale_time string, location string, "
    "price double, product string, payment string, staff_no bigint"
)
AT = dt.datetime(2025, 2, 1)


def receipts(spark, rows):
    full = [(i + 1, f, AT, s, loc, p, "x", "card", 1) for i, (f, s, loc, p) in enumerate(rows)]
    return spark.createDataFrame(full, RECEIPT_SCHEMA)


@pytest.mark.parametrize(
    "price, units",
    [(None, 1), (float("nan"), 1), (-1.0, 1), (15.0, 1), (15.01, 2), (25.0, 2), (40.0, 4), (95.0, 9), (95.01, 10), (500.0, 10)],
)
def test_split_thresholds(spark, price, units):
    df = receipts(spark, [("Details_a", "01/15/2025, 12:55:00 PM", "JA1", price)])
    clean = R.clean_sales(R.dedupe_receipts(df, with_times=True))
    out = R.split_large_sales(clean).collect()
    assert len(out) == units
    assert sorted(r.unit_no for r in out) == list(range(units))


def test_hourly_sales_example(spark):
    df = receipts(
        spark,
        [
            ("Details_a", "01/15/2025, 12:55:00 PM", "JA1", 40.0),
            ("Details_b", "01/15/2025, 12:55:00 PM", "JA1", 40.0),
            ("Details_a", "01/15/2025, 01:10:00 PM", "ja1", 10.0),
            ("Details_a", "1/15/2025, 3:00:00 PM", "JA1", None),
            ("details_c", "1/15/2025, 5:00:00 PM", "JA1", None),
        ],
    )
    # line_id differs per row above; make the two copies share one.
    df = df.withColumn("line_id", F.when(F.col("line_id") == 2, 1).otherwise(F.col("line_id")))
    got = {(r.times.hour, r.sales) for r in R.hourly_sales(df, "JA").collect()}
    assert got == {(10, 2), (11, 2), (12, 0), (13, 1)}


@pytest.mark.parametrize(
    "local, utc",
    [
        ("2025-03-30 02:59:59", "2025-03-30 00:59:59"),
        ("2025-03-30 03:30:00", "2025-03-30 01:00:00"),
        ("2025-10-26 02:59:59", "2025-10-25 23:59:59"),
        ("2025-10-26 03:00:00", None),
        ("2025-10-26 03:30:00", None),
        ("2025-10-26 04:00:00", "2025-10-26 02:00:00"),
    ],
)
def test_local_to_utc(spark, local, utc):
    df = spark.createDataFrame([(local,)], "s string").select(F.to_timestamp_ntz("s").alias("l"))
    got = df.select(T.local_to_utc("l").alias("u")).first().u
    assert (got.strftime("%Y-%m-%d %H:%M:%S") if got else None) == utc


def test_parse_sale_time_rejects_junk(spark):
    texts = ["2025-13-45, 25:61:00 XM", "N/A", "", None, "13/01/2025, 01:00:00 AM", "1/5/2025, 0:00:00 AM", "2/30/2025, 1:00:00 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert all(r.t is None for r in df.select(T.parse_sale_time("s").alias("t")).collect())
    ok = spark.createDataFrame([("  1/5/2025, 12:00:00 AM ",)], "s string").select(T.parse_sale_time("s").alias("t"))
    assert ok.first().t == dt.datetime(2025, 1, 5, 0, 0)


def test_calendar_counts(spark):
    loc = spark.createDataFrame([("JA0000",)], "location string")
    c = C.construction_calendar(loc).agg(F.count("*"), F.sum(F.col("const").cast("int"))).first()
    assert tuple(c) == (7633, 540)
    o = C.open_hours_calendar(loc).agg(F.count("*"), F.sum(F.col("k_open").cast("int")), F.sum(F.col("g_open").cast("int"))).first()
    assert tuple(o) == (8737, 5824, 4368)
    p = C.promo_calendar(loc).agg(*[F.sum(F.col(c).cast("int")) for c in C.PROMO_COLUMNS], F.count("*")).first()
    assert tuple(p) == (1848, 2016, 168, 8737)


def test_hourly_mean_skips_missing_and_keeps_empty_hours(spark):
    rows = [
        (1, dt.datetime(2025, 1, 1, 0, 0), 2.0, 0.0),
        (1, dt.datetime(2025, 1, 1, 0, 10), float("nan"), 0.0),
        (1, dt.datetime(2025, 1, 1, 0, 20), 4.0, 0.0),
        (1, dt.datetime(2025, 1, 1, 2, 0), 7.0, 1.0),
    ]
    obs = spark.createDataFrame(rows, "station_id bigint, times timestamp, temp_vals double, precip_vals double")
    obs = obs.withColumn("temp_vals", R.nan_to_null("temp_vals"))
    got = [(r.times.hour, r.temp_vals) for r in W.hourly_mean(obs).orderBy("times").collect()]
    assert got == [(0, 3.0), (1, None), (2, 7.0)]


def test_upsample_ffill_stops_at_last_point(spark):
    trend = spark.createDataFrame(
        [("k", dt.datetime(2025, 1, 5), 50.0), ("k", dt.datetime(2025, 1, 12), 60.0)], "keyword string, times timestamp, trend double"
    )
    out = TR.upsample_ffill(trend).groupBy("trend").count().orderBy("trend").collect()
    assert [(r.trend, r["count"]) for r in out] == [(50.0, 168), (60.0, 1)]


def test_lags_and_warm_up(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [("S", base + dt.timedelta(hours=i), i + 1, float(i + 1), float(i + 1), 1.0, 0, 0, 0, 0, 1, 1) for i in range(200)]
    aligned = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(X.ALIGNED_COLUMNS, ["string", "timestamp", "bigint"] + ["double"] * 3 + ["int"] * 6)
    ))
    out = X.training_table(aligned).orderBy("times").collect()
    assert len(out) == 32
    first = out[0]
    assert first.temp_vals == 169 and first.temp_lag168 == 1 and first.temp_roll4 == 166.5 and first.temp_roll168 == 84.5
    assert first.hours_open == 168.0


def test_chunk_ranges(spark):
    st = spark.createDataFrame([(1,)], "station_id bigint")
    for days, chunks, last_days in [(300, 43, 6), (14, 2, 7), (0, 0, None)]:
        rows = W.chunk_ranges(st, days=days).orderBy("chunk_no").collect()
        assert len(rows) == chunks
        if rows:
            assert (rows[-1].chunk_end - rows[-1].chunk_start).days == last_days
            assert all(a.chunk_end == b.chunk_start for a, b in zip(rows, rows[1:]))


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 30),), (dt.datetime(2025, 1, 1, 1, 30),)], "t timestamp")
    got = [r.r.hour for r in df.select(T.round_to_hour("t").alias("r")).collect()]
    assert got == [0, 2]


def test_nearest_cell_tie_goes_to_lower_index(spark):
    loc = spark.createDataFrame([("A", 1, "10,20, 12 ,22")], "location string, grid_id bigint, bbox string")
    grid = spark.createDataFrame(
        [(1, 1, 0, 21.0, 10.0), (1, 0, 1, 21.0, 12.0), (1, 0, 0, 30.0, 30.0)],
        "grid_id bigint, ir int, ic int, lat double, lon double",
    )
    r = G.nearest_grid_point(loc, grid).first()
    assert (r.ir, r.ic, r.dist2) == (0, 1, 1.0)


def test_bbox_centre_rejects_bad_text(spark):
    loc = spark.createDataFrame([("A", "1,2,3,4"), ("B", "1,2,3"), ("C", "1,x,3,4"), ("D", None)], "location string, bbox string")
    got = {r.location: (r.lon_c, r.lat_c) for r in G.bbox_centre(loc).collect()}
    assert got == {"A": (2.0, 3.0), "B": (None, None), "C": (None, None), "D": (None, None)}


def test_latest_with_fallback_uses_history_without_fetch(spark):
    req = spark.createDataFrame([(1, "A", dt.datetime(2025, 1, 20))], "request_id bigint, location string, requested_at timestamp")
    loc = spark.createDataFrame([("A", "kw")], "location string, keyword string")
    exports = spark.createDataFrame(
        [("kw", dt.datetime(2025, 1, 5), 40, False, dt.datetime(2025, 2, 1)), ("kw", dt.datetime(2025, 1, 12), 70, True, dt.datetime(2025, 2, 1))],
        "keyword string, date timestamp, interest bigint, is_partial boolean, fetched_at timestamp",
    )
    r = TR.latest_with_fallback(req, loc, exports).first()
    assert (r.trend, r.source) == (70.0, "history")
    req2 = req.withColumn("requested_at", F.lit(dt.datetime(2025, 3, 1)))
    r2 = TR.latest_with_fallback(req2, loc, exports).first()
    assert (r2.trend, r2.source) == (70.0, "fetch")


def test_metrics_example(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [("A", base + dt.timedelta(days=i), y, p) for i, (y, p) in enumerate([(1, 1.0), (2, 2.0), (3, 5.0)])]
    df = spark.createDataFrame(rows, "location string, times timestamp, sales bigint, prediction double")
    m = E.regression_metrics(df).first()
    assert m.hourly_mse == pytest.approx(4 / 3) and m.hourly_r2 == pytest.approx(-1.0)
    assert E.daily_mae(df).first().daily_mae == pytest.approx(2 / 3)
    const = spark.createDataFrame([("A", base, 2, 2.0)], "location string, times timestamp, sales bigint, prediction double")
    assert E.regression_metrics(const).first().hourly_r2 == 1.0


def test_readings_survive_missing_arrays(spark):
    from hourcast.operators.weather import weather_observations

    t = lambda h: dt.datetime(2025, 1, 1, h)
    rows = [
        (1, 7, t(12), [t(0), t(1)], None, [0.5, 1.5]),
        (2, 7, t(12), [t(2), t(3), None], [1.0], None),
        (3, 8, t(10), [t(0)], [4.0], [2.0]),
        (4, 8, t(11), [t(0)], None, None),
    ]
    schema = "response_id long, station_id long, fetched_at timestamp, times array<timestamp>, temp array<double>, precip array<double>"
    got = weather_observations(spark.createDataFrame(rows, schema)).collect()
    assert {(r.station_id, r.times.hour, r.temp_vals, r.precip_vals) for r in got} == {
        (7, 0, None, 0.5), (7, 1, None, 1.5), (7, 2, 1.0, None), (7, 3, None, None), (8, 0, None, None),
    }


def test_second_export_replaces_the_first_on_reading(spark, tmp_path):
    from hourcast.sources.files import TRAINING_SCHEMA, read_training_csv, write_training_csv

    row = lambda sales: [("JA1", dt.datetime(2025, 1, 1), sales, *[1] * (len(TRAINING_SCHEMA) - 3))]
    fields = [(f.name, f.dataType.simpleString()) for f in TRAINING_SCHEMA]
    for sales in (1, 2):
        values = [float(v) if kind == "double" else v for v, (_, kind) in zip(row(sales)[0], fields)]
        write_training_csv(spark.createDataFrame([tuple(values)], TRAINING_SCHEMA), str(tmp_path))
    assert [r.sales for r in read_training_csv(spark, str(tmp_path)).collect()] == [2]

    # Made up: an export whose driver was lost before the end.
    broken = tmp_path / "export=99999999999999999999"
    broken.mkdir()
    (broken / "part-00000.csv").write_text("location\nlost\n")
    assert [r.sales for r in read_training_csv(spark, str(tmp_path)).collect()] == [2]
