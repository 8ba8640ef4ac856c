"""File sources and sinks: name-matched scans, headed CSV time series, CSV export."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from hourcast.operators.calendars import INDICATOR_COLUMNS
from hourcast.operators.features import FEATURE_COLUMNS

# CSV text of instants carries its UTC offset, e.g. 2025-01-01T00:00:00.000Z.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

SHOP_CALENDAR_SCHEMA = Ty.StructType(
    [
        Ty.StructField("location", Ty.StringType()),
        Ty.StructField("times", Ty.TimestampNTZType()),
        Ty.StructField("const", Ty.BooleanType()),
        Ty.StructField("k_open", Ty.BooleanType()),
        Ty.StructField("g_open", Ty.BooleanType()),
    ]
)

_INT_FEATURES = {"const", "si_promo", "pr_promo", "ha_promo", "k_open", "g_open"}

TRAINING_SCHEMA = Ty.StructType(
    [
        Ty.StructField("location", Ty.StringType()),
        Ty.StructField("times", Ty.TimestampType()),
        Ty.StructField("sales", Ty.LongType()),
    ]
    + [
        Ty.StructField(c, Ty.IntegerType() if c in _INT_FEATURES else Ty.DoubleType())
        for c in FEATURE_COLUMNS
    ]
    + [Ty.StructField(c, Ty.IntegerType()) for c in INDICATOR_COLUMNS]
)


def scan_matching_files(spark: SparkSession, folder: str, substring: str, fmt: str = "parquet") -> DataFrame:
    """Read files of ``folder`` whose name contains ``substring`` (case-sensitive, not
    recursive), with the file name as ``export_file``.  The name filter prunes files
    before any is opened."""
    glob = "*" + substring.replace("[", "[[]").replace("*", "[*]").replace("?", "[?]") + "*"
    df = spark.read.format(fmt).option("pathGlobFilter", glob).option("recursiveFileLookup", "false").load(folder)
    return df.withColumn("export_file", F.col("_metadata.file_name"))


def read_timeseries_csv(spark: SparkSession, path: str, schema: Ty.StructType, time_format: str | None = None) -> DataFrame:
    """A headed CSV with an explicit schema; nothing is inferred."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST").schema(schema)
    if time_format:
        reader = reader.option("timestampNTZFormat", time_format).option("timestampFormat", time_format)
    return reader.csv(path)


def write_training_csv(table: DataFrame, folder: str) -> None:
    """Headed CSV export into a new part of ``folder`` that replaces earlier ones on reading.

    Nothing is deleted, so a failed export leaves the last one in force.  Times are ISO-8601
    with offset; Spark writes doubles in their shortest exact form, so every value reads back
    unchanged.
    """
    (
        table.select(*[f.name for f in TRAINING_SCHEMA.fields])
        .write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(f"{folder}/export={time.time_ns():020d}")
    )


def read_training_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete export in ``folder``; one that failed while it was written is passed over."""
    reader = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .schema(TRAINING_SCHEMA)
    )
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/export=*/_SUCCESS")
    complete = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return reader.csv(max(mark.getPath().getParent().toString() for mark in complete))
