"""Keep the stored weekly trend table current as search-interest fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.trends import upsert_trend
from hourcast.streaming import store

TREND_KEYS = ["keyword", "times"]
TREND_SCHEMA = "keyword string, times timestamp, trend double, is_partial boolean, fetched_at timestamp"


def read_trend(spark: SparkSession, root: str) -> DataFrame:
    """The stored trend: one row per keyword and week, from the newest fetch holding it."""
    return store.read_table(spark, root, TREND_KEYS, spark.createDataFrame([], TREND_SCHEMA))


def store_fetches(spark: SparkSession, exports: DataFrame, root: str) -> DataFrame:
    """Merge one or more fetches into the table at ``root`` and return the table.

    Fetches may arrive in any order: a stored week is replaced only by a newer fetch.
    """
    weeks = exports.selectExpr("keyword", "date AS times").distinct()
    stored = read_trend(spark, root).join(weeks, TREND_KEYS, "left_semi")
    store.upsert(upsert_trend(stored, exports), store.last_number(spark, root) + 1, root, TREND_KEYS)
    return read_trend(spark, root)
