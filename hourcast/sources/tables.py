"""Landed input tables, one Parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECEIPTS = "receipts"
LOCATIONS = "locations"
WEATHER_RESPONSES = "weather_responses"
TREND_EXPORTS = "trend_exports"
FORECAST_GRID = "forecast_grid"
SHOP_CALENDAR = "shop_calendar"
PROMO_HOURS = "promo_hours"
FORECAST_REQUESTS = "forecast_requests"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Parquet keeps the schema, so nothing is inferred; Catalyst prunes columns and
    pushes filters into the scan of whatever the caller selects.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
