"""Stored tables that take changes batch by batch."""

import datetime as dt

import pytest

from hourcast.operators import evaluate, trends
from hourcast.streaming import ingest, store
from hourcast.streaming.trend_upsert import store_fetches

EXPORT = "keyword string, date timestamp, interest bigint, is_partial boolean, fetched_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 5) + dt.timedelta(days=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_newest_change_wins_and_merging_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 3)
    root, keys = f"{tmp_path}/table", ["k"]
    batches = [
        [(1, "a", False), (2, "b", False)],
        [(2, "c", False)],
        [(1, None, True), (3, "d", False)],
        [(3, "e", False)],
        [(1, "f", False), (2, None, True)],
    ]
    expected = {}
    assert store.read_table(spark, root, keys) is None
    for number, batch in enumerate(batches):
        store.upsert(spark.createDataFrame(batch, "k int, v string, _gone boolean"), number, root, keys)
        expected = {k: v for k, v in (expected | {k: None if gone else v for k, v, gone in batch}).items() if v}
        assert rows(store.read_table(spark, root, keys)) == sorted(expected.items())
        assert store.last_number(spark, root) == number
    # A batch that is stored again replaces itself; earlier states stay readable.
    store.upsert(spark.createDataFrame(batches[4], "k int, v string, _gone boolean"), 4, root, keys)
    assert rows(store.read_table(spark, root, keys)) == sorted(expected.items())
    assert rows(store.read_table(spark, root, keys, before=2)) == [(1, "a"), (2, "c")]


def test_a_small_batch_stores_only_its_own_keys(spark, tmp_path):
    landing, table, progress = (f"{tmp_path}/{n}" for n in ("landing", "table", "progress"))

    def land(response: int, hours: range):
        times = [day(0) + dt.timedelta(hours=h) for h in hours]
        row = (response, 7, 1, times[0], times[-1], day(response), times, [float(response)] * len(times), None)
        spark.createDataFrame([row], ingest.WEATHER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = ingest.start_weather_stream(spark, landing, table, progress)
        query.awaitTermination()
        return sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"])

    # No state is kept for readings, whose number has no limit.
    assert land(1, range(0, 50)) == 0
    assert land(2, range(48, 52)) == 0
    first, newest = sorted(tmp_path.glob("table/c*"), key=lambda p: p.stat().st_mtime)
    assert spark.read.parquet(str(first)).count() == 50
    assert spark.read.parquet(str(newest)).count() == 4
    temps = {r.times: r.temp_vals for r in ingest.read_weather_observations(spark, table).collect()}
    assert len(temps) == 52 and sorted(temps.values()) == [1.0] * 48 + [2.0] * 4


def test_the_newest_fetch_wins_in_whatever_order_fetches_land(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 2)
    landing, table, progress = (f"{tmp_path}/{n}" for n in ("landing", "table", "progress"))
    # Response, day of its fetch and temperature; made up for the test.
    for response, fetched, temp in ((5, 3, 30.0), (1, 1, 10.0), (6, 3, None), (4, 3, 40.0), (9, 2, 20.0)):
        row = (response, 7, 1, day(0), day(0), day(fetched), [day(0)], [temp], [1.0])
        spark.createDataFrame([row], ingest.WEATHER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest.start_weather_stream(spark, landing, table, progress).awaitTermination()
        expected = 30.0 if response in (5, 1) else None
        assert rows(ingest.read_weather_observations(spark, table)) == [(7, day(0), expected, 1.0)]


def test_states_are_few_and_store_only_changes(spark, tmp_path):
    """Whatever the session's number of shuffle partitions, which it keeps."""
    landing, table, progress = (f"{tmp_path}/{n}" for n in ("landing", "table", "progress"))
    sale = (1, "Details.xlsx", day(0), "01/05/2025, 09:00:00 AM", "JA1", 16.0, "Pizza", "card", 3)
    spark.createDataFrame([sale, sale], ingest.RECEIPTS_SCHEMA).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        ingest.start_hourly_sales_stream(spark, landing, table, progress).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows(ingest.read_hourly_sales(spark, table)) == [("JA1", day(0) + dt.timedelta(hours=7), 2)]
    states = [p for p in tmp_path.glob("progress/state/0/*") if p.name.isdigit()]
    assert 0 < len(states) <= ingest.STATES_PER_CORE * spark.sparkContext.defaultParallelism
    assert all(list(p.rglob("*.changelog")) for p in states)


def test_fetches_in_any_order_give_the_same_trend(spark, tmp_path):
    fetches = [
        [("pizza", day(0), 40, False, day(8)), ("pizza", day(7), 90, True, day(8))],
        [("pizza", day(0), 35, False, day(15)), ("pizza", day(7), None, False, day(15))],
        [("sushi", day(0), 10, False, day(9)), ("pizza", day(14), 5, True, day(16))],
    ]
    expected = [
        ("pizza", day(0), 35.0, False, day(15)),
        ("pizza", day(14), 5.0, True, day(16)),
        ("pizza", day(7), None, False, day(15)),
        ("sushi", day(0), 10.0, False, day(9)),
    ]
    for n, order in enumerate((fetches, fetches[::-1])):
        for fetch in order:
            stored = store_fetches(spark, spark.createDataFrame(fetch, EXPORT), f"{tmp_path}/{n}")
        assert rows(stored) == sorted(expected, key=str)


def test_trend_revision_passes_over_missing_values(spark):
    week = [50, None, 47, 47]
    found = trends.trend_revision(
        spark.createDataFrame(
            [("pizza", day(0), v, False, day(n)) for n, v in enumerate(week)] * 2 + [("sushi", day(0), 3, False, day(1))],
            EXPORT,
        )
    )
    assert rows(found) == [("pizza", 1, 2, -1.5, 1.5, 3), ("sushi", 0, 0, None, None, None)]


def test_forecast_skill_counts_complete_pairs(spark):
    forecasts = spark.createDataFrame(
        [(1, day(0), day(0) + dt.timedelta(hours=h), 0, 0, t, p) for h, t, p in [(-1, 280.15, 0.0), (1, 280.15, float("nan")), (2, None, None)]],
        "grid_id int, run timestamp, times timestamp, ir int, ic int, temp_k double, precip double",
    )
    cells = spark.createDataFrame([("A", 0, 0, 1, 7), ("B", 0, 0, 1, 7)], "location string, ir int, ic int, grid_id int, station_id int")
    seen = spark.createDataFrame([(7, day(0) + dt.timedelta(hours=h), 9.0, 1.0) for h in range(-1, 4)], "station_id int, times timestamp, temp_vals double, precip_vals double")
    (row,) = evaluate.weather_forecast_skill(forecasts, cells, seen).collect()
    assert (row.lead_hours, row.temp_pairs, row.precip_pairs, row.precip_bias) == (1, 2, 0, None)
    assert row.temp_bias == pytest.approx(-2.0) and row.temp_mae == pytest.approx(2.0)
