"""Till export rows to clean sales, unit rows and dense hourly unit counts.

The receipts table holds one row per sale line per export workbook.  Monthly exports
overlap, so the same line appears in several files; rows are compared on their content
columns only, never on the file they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T

# Columns that describe a sale line; the export file and its write time do not.
CONTENT_COLUMNS = ("line_id", "sale_time", "location", "price", "product", "payment", "staff_no")

# Partitions in which repeated rows are looked for; each is held in memory by one task.  There
# are at least so many, and more for large tables: four for each part that a task reads.
DEDUPE_PARTITIONS = 200
DEDUPE_PARTITIONS_PER_PART = 4

DEFAULT_FILE_PATTERN = "Details"
DEFAULT_LOCATION_PATTERN = "JA"

# A sale of price p is split into unit 0 plus unit k for each k in 1..9 with
# p > 10k + 5, unit k falling 3k minutes after the sale.
MAX_EXTRA_UNITS = 9
UNIT_PRICE_STEP = 10.0
UNIT_PRICE_OFFSET = 5.0
UNIT_MINUTES = 3


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def matching_files(receipts: DataFrame, pattern: str = DEFAULT_FILE_PATTERN) -> DataFrame:
    """Rows whose export file name contains ``pattern``, case-sensitively.

    The substring filter reaches the Parquet scan as a pushed ``StringContains``.
    """
    return receipts.filter(F.col("export_file").contains(pattern))


def dedupe_receipts(rows: DataFrame, with_times: bool = False) -> DataFrame:
    """One row per distinct content, ignoring which export it came from.

    NULLs compare equal and a NaN price counts as, and is returned as, NULL.  The
    shuffle hashes all content columns, so a shop with many rows does not gather in
    one task.  Rows are shuffled before they are compared: few repeat, and a task that
    compared them while reading would hold nearly all rows of its part of the file in memory.
    The number of partitions grows with the files, so that a task's rows do not.

    With ``with_times`` the parsed wall clock ``local_time`` and its UTC instant
    ``sale_utc`` come out as aggregates of each group.  They are functions of
    ``sale_time``, so every row of a group has the same value; computing them as
    aggregate results, once per input row, keeps later filters on them from being pushed
    below the dedupe and repeating the conversion there.
    """
    cols = [nan_to_null("price").alias("price") if c == "price" else F.col(c) for c in CONTENT_COLUMNS]
    partitions = max(DEDUPE_PARTITIONS, DEDUPE_PARTITIONS_PER_PART * rows.rdd.getNumPartitions())
    together = rows.select(*cols).repartition(partitions, *CONTENT_COLUMNS)
    if not with_times:
        return together.dropDuplicates()
    # Two projections: Catalyst does not inline the parse into the many references of
    # the zone conversion, so each row is parsed once.
    timed = (
        together.select(*CONTENT_COLUMNS, T.parse_sale_time("sale_time").alias("_local"))
        .withColumn("_utc", T.local_to_utc("_local"))
    )
    return timed.groupBy(*CONTENT_COLUMNS).agg(
        F.min("_local").alias("local_time"), F.min("_utc").alias("sale_utc")
    )


def fill_sentinel(rows: DataFrame, value: int = -1) -> DataFrame:
    """Missing numbers (NULL or NaN) become ``value``; other columns are untouched."""
    return rows.na.fill(value)


def filter_location(rows: DataFrame, loc: str = DEFAULT_LOCATION_PATTERN) -> DataFrame:
    """Rows whose location matches ``upper(loc)`` as a regular expression.

    The location itself is neither upper-cased nor trimmed; NULL never matches.
    """
    return rows.filter(F.col("location").rlike(loc.upper()))


def with_local_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("local_time", T.parse_sale_time("sale_time"))


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """Sale time text next to its parsed wall clock."""
    return rows.select("line_id", "export_file", "sale_time", T.parse_sale_time("sale_time").alias("local_time"))


def _valid() -> Column:
    loc = F.trim(F.col("location"))
    return F.col("local_time").isNotNull() & loc.isNotNull() & (loc != "")


def clean_sales(deduped: DataFrame) -> DataFrame:
    """Valid distinct sale rows with trimmed shop code, wall clock and UTC instant.

    ``sale_utc`` is NULL in the repeated autumn hour; a skipped spring time moves to
    the first instant after the gap.
    """
    rows = deduped if "local_time" in deduped.columns else with_local_time(deduped)
    utc = F.col("sale_utc") if "sale_utc" in rows.columns else T.local_to_utc("local_time")
    return rows.filter(_valid()).select(
        "line_id",
        F.trim("location").alias("location"),
        "local_time",
        utc.alias("sale_utc"),
        nan_to_null("price").alias("price"),
        "product",
        "payment",
        "staff_no",
    )


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows that cannot become a sale, with the first failing reason."""
    text = F.trim(F.col("sale_time"))
    loc = F.trim(F.col("location"))
    reason = (
        F.when(text.isNull() | (text == ""), "missing_time")
        .when(T.parse_sale_time("sale_time").isNull(), "bad_time")
        .when(loc.isNull() | (loc == ""), "missing_location")
    )
    return (
        rows.select("line_id", "export_file", "sale_time", "location", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def split_large_sales(clean: DataFrame) -> DataFrame:
    """One row per sold unit: large sales become up to ten units three minutes apart.

    A NULL, NaN or negative price gives one unit.  The explode runs inside the scan
    stage, so the expansion is aggregated before any shuffle.
    """
    ks = F.sequence(F.lit(0), F.lit(MAX_EXTRA_UNITS))
    price = F.col("price")
    keep = F.filter(
        ks,
        lambda k: (k == 0) | F.coalesce(price > k * F.lit(UNIT_PRICE_STEP) + F.lit(UNIT_PRICE_OFFSET), F.lit(False)),
    )
    # Rows without a UTC time are dropped after the explode: a filter on sale_utc
    # itself would be pushed below the dedupe and repeat the time conversion there.
    return (
        clean.select("line_id", "location", "sale_utc", F.explode(keep).alias("unit_no"))
        .select(
            "line_id",
            "location",
            F.col("unit_no").cast("int").alias("unit_no"),
            (F.col("sale_utc") + F.make_dt_interval(mins=F.col("unit_no") * UNIT_MINUTES)).alias("unit_utc"),
        )
        .filter(F.col("unit_utc").isNotNull())
    )


def densify_hours(counts: DataFrame, keys: list[str], value: str, fill) -> DataFrame:
    """Add the missing hours between each key's first and last hour.

    ``counts`` has ``keys``, ``times`` (whole hours, each once a key) and ``value``.  Every
    hour brings the missing ones up to the next, so ``counts`` is computed once; a window
    holds the hours that a key covers, however many rows were counted in them.
    """
    following = F.lead("times").over(Window.partitionBy(*keys).orderBy("times"))
    until = F.coalesce(following - F.expr("INTERVAL 1 HOUR"), F.col("times"))
    values = [c for c in counts.columns if c not in (*keys, "times")]
    spread = counts.withColumn("_until", until).select(
        *keys, *values, F.col("times").alias("_hour"), F.explode(T.hour_sequence(F.col("times"), F.col("_until"))).alias("times")
    )
    out = spread.select(*keys, "times", *[F.when(F.col("times") == F.col("_hour"), F.col(c)).alias(c) for c in values])
    if fill is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
    return out


def hourly_units(units: DataFrame) -> DataFrame:
    """Dense hourly unit counts per shop from unit rows."""
    counts = units.groupBy("location", F.date_trunc("hour", "unit_utc").alias("times")).agg(
        F.count(F.lit(1)).alias("sales")
    )
    return densify_hours(counts, ["location"], "sales", 0).select(
        "location", "times", F.col("sales").cast("bigint").alias("sales")
    )


def hourly_sales(
    receipts: DataFrame,
    pattern: str = DEFAULT_LOCATION_PATTERN,
    file_pattern: str = DEFAULT_FILE_PATTERN,
) -> DataFrame:
    """Till export rows to dense hourly unit counts per shop in UTC.

    Keeps Details exports and shops whose code contains ``pattern`` as it is written (both
    filters reach the scan), collapses repeated export rows, drops rows without a valid time or shop,
    converts Helsinki wall clock to UTC, splits large sales and counts units per hour,
    with zero for empty hours between a shop's first and last hour.
    """
    rows = matching_files(receipts, file_pattern).where(F.col("location").contains(pattern))
    units = split_large_sales(clean_sales(dedupe_receipts(rows, with_times=True)))
    return hourly_units(units)


def local_time_counts(clean: DataFrame) -> DataFrame:
    """Per shop: clean rows, rows lost in the repeated hour, rows moved from the gap."""
    status = T.local_status("local_time")
    return clean.groupBy("location").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(status == "ambiguous", 1)).alias("lost_rows"),
        F.count(F.when(status == "skipped", 1)).alias("shifted_rows"),
    )


def order_files(rows: DataFrame) -> DataFrame:
    """Export files ordered by their earliest sale time, NULL last, then by name."""
    from hourcast.operators.ordering import with_global_position

    files = rows.groupBy("export_file").agg(
        F.min(T.parse_sale_time("sale_time")).alias("first_sale"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    ordered = with_global_position(
        files, [F.col("first_sale").asc_nulls_last(), F.col("export_file").asc()], "file_order"
    )
    return ordered.select("export_file", "first_sale", "n_rows", F.col("file_order").cast("int"))

