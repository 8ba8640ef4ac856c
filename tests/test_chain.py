"""Hand-worked rows for the steps between raw tables and forecasts.

All rows here are made up for the tests.
"""

import pytest

from hourcast.operators import calendars as C
from hourcast.operators import features as X
from hourcast.operators import forecast as FC
from hourcast.operators import receipts as R
from hourcast.plans import jobs


@pytest.fixture(scope="module")
def table(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return lambda columns, *rows: spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t({columns})")


def shown(df, *columns):
    return sorted(tuple(map(str, row)) for row in df.selectExpr(*columns).collect())


def hour(h, kind="TIMESTAMP"):
    return f"{kind} '2025-01-10 {h:02}:00:00'"


@pytest.fixture(scope="module")
def calendar(table):
    # Helsinki wall clock, two hours ahead of UTC in winter: 10, 11 and, without a flag, 12 UTC.
    rows = [f"('A', {hour(h, 'TIMESTAMP_NTZ')}, false, true, {g})" for h, g in ((12, "false"), (13, "true"), (13, "true"), (14, "NULL"))]
    return table("location, times, const, k_open, g_open", *rows)


def test_aligned_hours_have_every_source(table, calendar):
    hours = lambda key, values, span: [f"({key}, {hour(h)}, {values})" for h in span]
    aligned = X.align_sources(
        table("location, times, sales", *hours("'A'", "7L", range(9, 14)), *hours("'B'", "1L", [10])),
        table("location, station_id, keyword", "('A', 1L, 'pizza')", "('B', NULL, 'pizza')"),
        table("station_id, times, temp_vals, precip_vals", *hours("1L", "2.5D, 0D", range(9, 14))),
        table("keyword, times, trend", *hours("'pizza'", "40D", range(9, 14))),
        calendar,
        table("location, times, si_promo, pr_promo, ha_promo", *hours("'A'", "true, false, false", [10, 11, 12])),
    )
    assert aligned.columns == X.ALIGNED_COLUMNS
    same = ("7", "2.5", "0.0", "40.0", "0", "1", "0", "0", "1")
    assert shown(aligned, "hour(times)", *X.ALIGNED_COLUMNS[2:]) == [("10", *same, "0"), ("11", *same, "1")]


def test_gaps_name_the_missing_calendar(table, calendar):
    sales = table("location, times", *[f"('A', {hour(h)})" for h in (10, 11, 13)])
    promos = table("location, times", f"('A', {hour(10)})", f"('A', {hour(13)})")
    gaps = C.calendar_gaps(sales, calendar, promos)
    assert shown(gaps, "hour(times)", "missing_shop", "missing_promo") == [("11", "False", "True"), ("13", "True", "False")]


def test_indicators_mark_weekday_month_and_hour(table):
    row = C.one_hot_calendar(table("times", f"({hour(23)})")).first().asDict()
    assert len(row) == 44 and {name for name, value in row.items() if value == 1} == {"wd_5", "m_1", "h_23"}


def test_horizon_keeps_later_hours_with_a_forecast(table):
    requests = table("request_id, requested_at, horizon_days", "(1L, TIMESTAMP '2025-01-10 10:00:00', 1)", "(2L, TIMESTAMP '2025-01-10 10:40:00', 1)")
    spine = table("request_id, times", *[f"({r}L, {hour(h)})" for r in (1, 2) for h in (10, 11, 12)])
    future = FC.future_rows(spine, requests)
    assert shown(future, "request_id", "hour(times)") == [("1", "11"), ("1", "12"), ("2", "11"), ("2", "12")]
    point = table("request_id, times, temp_vals, precip_vals", f"(1L, {hour(11)}, 1D, 0D)", f"(1L, {hour(12)}, NULL, 0D)", f"(2L, {hour(13)}, 1D, 0D)")
    assert shown(FC.spine_join_forecast(future, point), "request_id", "hour(times)", "temp_vals") == [("1", "11", "1.0")]


def test_files_are_ordered_by_first_sale_then_name(table):
    files = R.order_files(table(
        "export_file, sale_time",
        "('c', '01/02/2025, 09:00:00 AM')", "('b', '01/02/2025, 09:00:00 AM')", "('a', 'N/A')",
        "('d', '01/03/2025, 01:00:00 PM')", "('d', '1/1/2025, 1:00:00 PM')",
    ))
    assert [r[1:] for r in shown(files, "file_order", "export_file", "n_rows")] == [("d", "2"), ("b", "1"), ("c", "1"), ("a", "1")]


def test_receipts_are_not_held_in_memory_while_they_are_read(spark, sf0001):
    for job in (jobs.dedupe_receipts, jobs.clean_sales):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]
        assert ", 200)" in plan  # whatever the session's number of shuffle partitions


def test_a_task_reads_a_small_part_of_the_export_rows(spark, sf0001, tmp_path):
    """16 files that count as 8 MB each are read two by two."""
    spark.read.parquet(f"{sf0001}/receipts.parquet").limit(160).repartition(16).write.parquet(f"{tmp_path}/receipts.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "8m")
    try:
        assert jobs.details_rows(spark, str(tmp_path)).rdd.getNumPartitions() == 8
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_repeated_rows_are_looked_for_in_more_partitions_of_a_larger_table(spark, sf0001, tmp_path):
    """60 files that are read one by one; a task would hold a 200th of any table otherwise."""
    spark.read.parquet(f"{sf0001}/receipts.parquet").limit(600).repartition(60).write.parquet(f"{tmp_path}/receipts.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "16m")
    try:
        for job in (jobs.dedupe_receipts, jobs.clean_sales):
            assert ", 240)" in job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_hours_between_sales_are_added_in_one_pass(table):
    """The counted rows are read once, not again for the first and last hour of each shop."""
    counts = table("location, times, sales", *[f"('{s}', {hour(h)}, {n}L)" for s, h, n in (("A", 9, 2), ("A", 12, 1), ("B", 10, 3))])
    dense = R.densify_hours(counts, ["location"], "sales", 0)
    assert shown(dense, "location", "hour(times)", "sales") == [("A", "10", "0"), ("A", "11", "0"), ("A", "12", "1"), ("A", "9", "2"), ("B", "10", "3")]
    assert "Join" not in dense._jdf.queryExecution().executedPlan().toString()
