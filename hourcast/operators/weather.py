"""Weather station responses to readings, hourly means, coverage and request windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators.receipts import densify_hours, nan_to_null

DEFAULT_HISTORY_END = "2025-12-31 00:00:00"
DEFAULT_HISTORY_DAYS = 300
CHUNK_DAYS = 7


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per reading of each response: the parallel arrays zipped by position.

    A shorter array gives NULL past its end, and so does a missing one; readings without a
    time are dropped and NaN becomes NULL.
    """
    none = F.lit([]).cast("array<double>")
    zipped = F.arrays_zip(
        F.col("times").alias("t"),
        F.coalesce("temp", none).alias("temp"),
        F.coalesce("precip", none).alias("precip"),
    )
    return (
        responses.select("response_id", "station_id", "fetched_at", F.inline(zipped))
        .filter(F.col("t").isNotNull())
        .select(
            "response_id",
            "station_id",
            "fetched_at",
            F.col("t").alias("times"),
            nan_to_null("temp").alias("temp_vals"),
            nan_to_null("precip").alias("precip_vals"),
        )
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """One reading per station and time, from the newest fetch (then larger response).

    ``max_by`` is a declarative aggregate, so it combines map-side before the shuffle
    and also runs as streaming state.
    """
    rank = F.struct("fetched_at", "response_id")
    vals = F.struct("temp_vals", "precip_vals")
    return readings.groupBy("station_id", "times").agg(F.max_by(vals, rank).alias("v")).select(
        "station_id", "times", "v.temp_vals", "v.precip_vals"
    )


def weather_observations(responses: DataFrame) -> DataFrame:
    return newest_readings(flatten_responses(responses))


def chunk_ranges(
    stations: DataFrame,
    end: str = DEFAULT_HISTORY_END,
    days: int = DEFAULT_HISTORY_DAYS,
    step_days: int = CHUNK_DAYS,
) -> DataFrame:
    """7-day request windows per station, numbered from 1, the last one clipped."""
    end_t = F.to_timestamp(F.lit(end))
    start_t = end_t - F.make_dt_interval(days=F.lit(days))
    n_chunks = -(-days // step_days) if days > 0 else 0
    return (
        stations.select("station_id")
        .filter(F.col("station_id").isNotNull())
        .distinct()
        .select("station_id", F.explode(F.sequence(F.lit(1), F.lit(max(n_chunks, 1)))).alias("chunk_no"))
        .filter(F.col("chunk_no") <= n_chunks)
        .select(
            "station_id",
            F.col("chunk_no").cast("int"),
            (start_t + F.make_dt_interval(days=(F.col("chunk_no") - 1) * step_days)).alias("chunk_start"),
            F.least(start_t + F.make_dt_interval(days=F.col("chunk_no") * step_days), end_t).alias("chunk_end"),
        )
        .filter(F.col("chunk_start") < end_t)
    )


def hourly_mean(observations: DataFrame) -> DataFrame:
    """Dense hourly means per station; an hour without values is NULL, not 0."""
    hourly = observations.groupBy("station_id", F.date_trunc("hour", "times").alias("times")).agg(
        F.avg("temp_vals").alias("temp_vals"), F.avg("precip_vals").alias("precip_vals")
    )
    dense = densify_hours(hourly, ["station_id"], "temp_vals", None)
    return dense.select("station_id", "times", "temp_vals", "precip_vals")


def weather_coverage(observations: DataFrame) -> DataFrame:
    """Readings and non-missing values per station and UTC date, empty days as 0.

    ``observations`` hold one row per station and reading time, so a row count is the
    number of distinct reading times.
    """
    daily = observations.groupBy("station_id", F.to_date("times").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("temp_vals").alias("temp_values"),
        F.count("precip_vals").alias("precip_values"),
    )
    spans = daily.groupBy("station_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = spans.select("station_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    out = spine.join(daily, ["station_id", "date"], "left")
    return out.select(
        "station_id",
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("readings", "temp_values", "precip_values")],
    )


def time_span(observations: DataFrame) -> DataFrame:
    return observations.groupBy("station_id").agg(
        F.min("times").alias("first_time"),
        F.max("times").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
    )


def request_window_text(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", T.format_utc("start_time").alias("start_text"), T.format_utc("end_time").alias("end_text")
    )
