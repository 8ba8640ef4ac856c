"""Error metrics per series, positional slices and daily backtests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T

BACKTEST_ROWS = 600
BACKTEST_DROP_FIRST_DAYS = 2
BACKTEST_DROP_LAST_DAYS = 1


def r2(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; with SST = 0 it is 1 for a perfect fit, else 0."""
    return F.when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0)).otherwise(1 - sse / sst)


def error_stats(df: DataFrame, keys: list[str], actual: str = "sales", pred: str = "prediction") -> DataFrame:
    """MSE and R² of ``pred`` against ``actual`` per group of ``keys``."""
    err = F.col(actual) - F.col(pred)
    out = df.groupBy(*keys).agg(
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    return out.select(*keys, "mse", r2(F.col("_sse"), F.col("_sst")).alias("r2"))


def daily_totals(df: DataFrame, keys: list[str], actual: str = "sales", pred: str = "prediction") -> DataFrame:
    """Actual and predicted sums per UTC date of ``times``."""
    return df.groupBy(*keys, F.to_date("times").alias("date")).agg(
        F.sum(actual).alias(actual), F.sum(pred).alias(pred)
    )


def regression_metrics(pred: DataFrame, keys: list[str] = ["location"]) -> DataFrame:
    hourly = error_stats(pred, keys).withColumnsRenamed({"mse": "hourly_mse", "r2": "hourly_r2"})
    daily = error_stats(daily_totals(pred, keys), keys).withColumnsRenamed({"mse": "daily_mse", "r2": "daily_r2"})
    return hourly.join(daily, keys).select(*keys, "hourly_mse", "hourly_r2", "daily_mse", "daily_r2")


def daily_mae(pred: DataFrame, keys: list[str] = ["location"]) -> DataFrame:
    d = daily_totals(pred, keys)
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("prediction") - F.col("sales"))).alias("daily_mae")
    )


def positional_slice(df: DataFrame, keys: list[str] = ["location"], rows: int = BACKTEST_ROWS) -> DataFrame:
    """The ``rows - 1`` rows before each series' newest row; ``position`` 1 is the oldest.

    Counted from the end with a descending row number, so the cut needs no count first.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("times").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    out = df.withColumns({"_rn": rn, "_n": n}).filter((F.col("_rn") >= 2) & (F.col("_rn") <= rows))
    return out.withColumn("position", (F.least(F.col("_n"), F.lit(rows)) - F.col("_rn") + 1).cast("int")).drop(
        "_rn", "_n"
    )


def backtest_daily(pred: DataFrame, keys: list[str] = ["location"]) -> DataFrame:
    """Daily actual against predicted over the recent slice, edge days dropped."""
    recent = positional_slice(pred, keys)
    d = daily_totals(recent, keys)
    asc = F.dense_rank().over(Window.partitionBy(*keys).orderBy("date"))
    desc = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col("date").desc()))
    kept = d.withColumns({"_a": asc, "_d": desc}).filter(
        (F.col("_a") > BACKTEST_DROP_FIRST_DAYS) & (F.col("_d") > BACKTEST_DROP_LAST_DAYS)
    )
    abs_err = F.abs(F.col("prediction") - F.col("sales"))
    return kept.select(
        *keys,
        "date",
        F.col("sales").cast("bigint").alias("actual"),
        F.col("prediction").alias("predicted"),
        abs_err.alias("abs_error"),
        F.avg(abs_err).over(Window.partitionBy(*keys)).alias("mae"),
    )


def weather_forecast_skill(forecasts: DataFrame, cells: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Error of forecast temperature and rain against station readings, per lead time.

    ``forecasts`` has a row per grid, run, valid time and cell, ``cells`` the cell and station
    of each shop.  Only pairs where both values are present count; a lead time without any
    pair has no row.
    """
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    lead = F.floor((F.unix_micros("times") - F.unix_micros("run")) / 3_600_000_000).cast("int")
    errors = (
        forecasts.where("times >= run")
        .join(cells, ["grid_id", "ir", "ic"])
        .join(hourly_weather, ["station_id", "times"])
        .select(
            lead.alias("lead_hours"),
            (T.kelvin_to_celsius(present("temp_k")) - present("temp_vals")).alias("temp"),
            (present("precip") - present("precip_vals")).alias("precip"),
        )
    )
    measures = [
        measure.alias(f"{kind}_{name}")
        for kind in ("temp", "precip")
        for name, measure in (("pairs", F.count(kind)), ("bias", F.avg(kind)), ("mae", F.avg(F.abs(kind))))
    ]
    return errors.groupBy("lead_hours").agg(*measures).where("temp_pairs + precip_pairs > 0")
