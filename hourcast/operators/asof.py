"""As-of lookups in short series: one row per key, its entries in an array ordered by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def series_by_time(rows: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """One row per ``key`` with ``name``, an array of ``at`` and ``value`` in time order.

    Meant for series of events such as fetches or model runs, a few a day at most.
    """
    entry = F.struct(F.col(time).alias("at"), F.col(value).alias("value"))
    return rows.where(F.col(time).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias(name))


def latest_not_after(series: str, time: str) -> Column:
    """The last entry of ``series`` whose ``at`` is not after ``time``; NULL if there is none."""
    return F.try_element_at(F.filter(series, lambda e: e["at"] <= F.col(time)), F.lit(-1))
