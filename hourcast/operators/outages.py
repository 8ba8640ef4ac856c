"""Stretches of opening hours without any sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.calendars import shop_calendar_utc


def sales_outages(clean: DataFrame, shop_calendar: DataFrame) -> DataFrame:
    """Runs of a shop's open hours that follow each other without a sale.

    Closed hours between two open ones neither count nor end a run, so a run can span nights.
    A sale of any price breaks it.  Shop codes match whatever their case and outer spaces.
    Returns ``location``, ``first_hour``, ``last_hour`` and ``open_hours``, a row per run.
    """
    shop = F.upper(F.trim("location")).alias("location")
    is_open = F.coalesce("k_open", F.lit(False)) | F.coalesce("g_open", F.lit(False))
    hours = shop_calendar_utc(shop_calendar).where(is_open).select(shop, "times").distinct()
    sold = clean.where("sale_utc is not null").select(shop, F.date_trunc("hour", "sale_utc").alias("times"), F.lit(1).alias("sold")).distinct()
    # Silent hours of one run have seen the same number of hours with sales.
    by_time = Window.partitionBy("location").orderBy("times")
    marked = hours.join(sold, ["location", "times"], "left").withColumn("run", F.count("sold").over(by_time))
    return marked.where("sold is null").groupBy("location", "run").agg(
        F.min("times").alias("first_hour"), F.max("times").alias("last_hour"), F.count("*").alias("open_hours")
    ).drop("run")
