"""Search-interest exports to a weekly trend table, an hourly trend and request values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators.asof import latest_not_after, series_by_time


def _interest_rank():
    # Among copies of one (keyword, week) in one fetch, the largest non-NULL interest wins.
    return F.coalesce(F.col("interest"), F.lit(-1))


def merge_trend_fetches(exports: DataFrame) -> DataFrame:
    """One trend row per keyword and week: the newest fetch holding that week wins.

    The reduction is a ``max_by`` on (fetched_at, interest), so it is commutative and
    idempotent: merging fetches one at a time, in any order, gives the same table.
    """
    rank = F.struct(F.col("fetched_at"), _interest_rank().alias("r"))
    win = F.struct("interest", "is_partial", "fetched_at")
    return (
        exports.groupBy("keyword", F.col("date").alias("times"))
        .agg(F.max_by(win, rank).alias("w"))
        .select(
            "keyword",
            "times",
            F.col("w.interest").cast("double").alias("trend"),
            F.col("w.is_partial").alias("is_partial"),
            F.col("w.fetched_at").alias("fetched_at"),
        )
    )


def upsert_trend(stored: DataFrame, fetch: DataFrame) -> DataFrame:
    """Merge one fetch of raw export rows into a stored merged trend table."""
    as_rows = stored.select(
        "keyword",
        F.col("times").alias("date"),
        F.col("trend").cast("bigint").alias("interest"),
        "is_partial",
        "fetched_at",
    )
    return merge_trend_fetches(as_rows.unionByName(fetch.select(*as_rows.columns)))


def upsample_ffill(trend: DataFrame) -> DataFrame:
    """Carry each weekly point forward over the whole UTC hours until the next point.

    Each point expands to the hours in [times, next times); the last point gives its
    own hour only, so no rows follow it.  The window is per keyword over weekly points,
    a few dozen rows a year.
    """
    w = Window.partitionBy("keyword").orderBy("times")
    nxt = F.lead("times").over(w)
    hour = F.expr("INTERVAL 1 HOUR")
    first = F.date_trunc("hour", "times")
    first = F.when(first < F.col("times"), first + hour).otherwise(first)
    with_next = trend.select("keyword", "times", "trend", first.alias("_lo"), nxt.alias("_next"))
    last = F.when(F.col("_next").isNull(), F.col("_lo")).otherwise(
        F.date_trunc("hour", F.col("_next") - F.expr("INTERVAL 1 MICROSECOND"))
    )
    return with_next.select(
        "keyword", F.explode(T.hour_sequence(F.col("_lo"), last)).alias("times"), "trend"
    )


def latest_with_fallback(requests: DataFrame, locations: DataFrame, exports: DataFrame) -> DataFrame:
    """Per request: the newest fetch available at request time, else the history value.

    Each keyword has one row with its fetches and one with its weeks, as sorted arrays.  A
    request looks its value up there, so rows never multiply however many shops share a keyword.
    """
    req = requests.join(locations.select("location", "keyword"), "location").select(
        "request_id", "keyword", "requested_at"
    )
    per_fetch = exports.groupBy("keyword", "fetched_at").agg(
        F.max_by("interest", F.struct(F.col("date"), _interest_rank().alias("r"))).cast("double").alias("trend")
    )
    fetches = series_by_time(per_fetch, "keyword", "fetched_at", "trend", "fetches")
    weeks = series_by_time(merge_trend_fetches(exports), "keyword", "times", "trend", "weeks")
    found = req.join(fetches, "keyword", "left").join(weeks, "keyword", "left").select(
        "request_id",
        latest_not_after("fetches", "requested_at").alias("fetch"),
        latest_not_after("weeks", "requested_at").alias("week"),
    )
    return found.select(
        "request_id",
        F.when(F.col("fetch").isNotNull(), F.col("fetch.value")).otherwise(F.col("week.value")).alias("trend"),
        F.when(F.col("fetch").isNotNull(), "fetch").when(F.col("week").isNotNull(), "history").otherwise("none").alias("source"),
    )


def trend_revision(exports: DataFrame) -> DataFrame:
    """How much the interest of a week changes between fetches, per keyword.

    Copies of a week within a fetch count once, with their largest value; a fetch without a
    value is passed over.  Keywords without revisions keep a row with NULL means.
    """
    values = exports.groupBy("keyword", "date", "fetched_at").agg(F.max("interest").alias("interest"))
    earlier = Window.partitionBy("keyword", "date").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("interest") - F.last("interest", ignorenulls=True).over(earlier)
    per_week = values.select("keyword", "date", change.alias("change")).groupBy("keyword", "date").agg(
        F.count("change").alias("n"), F.sum("change").alias("total"),
        F.sum(F.abs("change")).alias("total_abs"), F.max(F.abs("change")).alias("max_abs"),
    )
    n = F.sum("n")
    return per_week.groupBy("keyword").agg(
        F.count_if(F.col("n") > 0).alias("weeks"),
        n.alias("revisions"),
        (F.sum("total") / F.nullif(n, F.lit(0))).alias("mean_change"),
        (F.sum("total_abs") / F.nullif(n, F.lit(0))).alias("mean_abs_change"),
        F.max("max_abs").alias("max_abs_change"),
    )
