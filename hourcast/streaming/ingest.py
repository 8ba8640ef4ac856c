"""Structured Streaming ingest: hourly unit counts from receipts, readings from stations.

Receipts are deduplicated on their content columns across all batches (a repeated export
row arriving months later is still recognised), and per-key counts are emitted in update mode
and upserted into a stored table.  As files can be months late there is no watermark, and the
state keeps every distinct key; the stream starts with the RocksDB state store, which keeps it
on disk rather than in executor memory, and writes only what a batch changes to its checkpoint.

Readings need no state: they are stored with the fetch that they came from, and the newest
fetch wins when the table is read.  A stopped query resumes from its checkpoint without loss
or double counting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions import timecols as T
from hourcast.operators import receipts as R
from hourcast.operators import weather as W
from hourcast.streaming import store

RECEIPTS_SCHEMA = Ty.StructType(
    [
        Ty.StructField("line_id", Ty.LongType()),
        Ty.StructField("export_file", Ty.StringType()),
        Ty.StructField("exported_at", Ty.TimestampType()),
        Ty.StructField("sale_time", Ty.StringType()),
        Ty.StructField("location", Ty.StringType()),
        Ty.StructField("price", Ty.DoubleType()),
        Ty.StructField("product", Ty.StringType()),
        Ty.StructField("payment", Ty.StringType()),
        Ty.StructField("staff_no", Ty.LongType()),
    ]
)

WEATHER_SCHEMA = Ty.StructType(
    [
        Ty.StructField("response_id", Ty.LongType()),
        Ty.StructField("station_id", Ty.LongType()),
        Ty.StructField("chunk_no", Ty.IntegerType()),
        Ty.StructField("start_time", Ty.TimestampType()),
        Ty.StructField("end_time", Ty.TimestampType()),
        Ty.StructField("fetched_at", Ty.TimestampType()),
        Ty.StructField("times", Ty.ArrayType(Ty.TimestampType())),
        Ty.StructField("temp", Ty.ArrayType(Ty.DoubleType())),
        Ty.StructField("precip", Ty.ArrayType(Ty.DoubleType())),
    ]
)

COUNT_SCHEMA = "location string, times timestamp, sales bigint"
READING_SCHEMA = "station_id bigint, times timestamp, temp_vals double, precip_vals double"


COUNT_KEYS = ["location", "times"]
READING_KEYS = ["station_id", "times"]
READING_ORDER = ["fetched_at", "response_id"]

_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch uploads its changes, not the files of the whole state.
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows would look up each key once more before it is written.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    # All states on an executor share one bounded cache.
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}
STATES_PER_CORE = 3


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for a stream started inside; the session has its own again afterwards.

    Every batch opens and stores the state of each shuffle partition, whatever it holds, so
    there are a few for each core and never more than the session's number.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATES_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(updates: DataFrame, table: str, keys: list[str], checkpoint: str, order: Sequence[str] = ()) -> StreamingQuery:
    """Upsert the changes of everything that has landed into the stored table and stop."""
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: store.upsert(df, bid, table, keys, order))
        .trigger(availableNow=True)
        .start()
    )


def hourly_count_updates(stream: DataFrame, pattern: str = R.DEFAULT_LOCATION_PATTERN) -> DataFrame:
    """Streaming hourly unit counts per shop; same rules as the batch ``hourly_sales``."""
    rows = R.filter_location(R.matching_files(stream), pattern)
    content = [R.nan_to_null("price").alias("price") if c == "price" else F.col(c) for c in R.CONTENT_COLUMNS]
    # Times are parsed below the dedupe, which keeps later filters from repeating it.
    timed = R.with_local_time(rows.select(*content)).withColumn("sale_utc", T.local_to_utc("local_time"))
    clean = R.clean_sales(timed.dropDuplicates(list(R.CONTENT_COLUMNS)))
    units = R.split_large_sales(clean)
    return units.groupBy("location", F.date_trunc("hour", "unit_utc").alias("times")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def start_hourly_sales_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = R.DEFAULT_LOCATION_PATTERN,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Process every receipts file that has landed in ``source`` and stop.

    Counts are upserted into the stored table at ``table``; ``checkpoint`` holds the
    stream's progress and state.
    """
    reader = spark.readStream.schema(RECEIPTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = hourly_count_updates(reader.parquet(source), pattern)
    with _state_settings(spark):
        return _start(updates, table, COUNT_KEYS, checkpoint)


def read_hourly_sales(spark: SparkSession, table: str) -> DataFrame:
    """The stored counts, dense from each shop's first to its last hour with a unit."""
    counts = store.read_table(spark, table, COUNT_KEYS, _empty(spark, COUNT_SCHEMA))
    return R.densify_hours(counts, ["location"], "sales", 0).select(
        "location", "times", F.col("sales").cast("bigint").alias("sales")
    )


def start_weather_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Upsert one reading per station and time, newest fetch winning, from landed
    response files."""
    reader = spark.readStream.schema(WEATHER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _start(W.flatten_responses(reader.parquet(source)), table, READING_KEYS, checkpoint, READING_ORDER)


def read_weather_observations(spark: SparkSession, table: str) -> DataFrame:
    stored = store.read_table(spark, table, READING_KEYS, _empty(spark, READING_SCHEMA), order=READING_ORDER)
    return stored.select(*READING_KEYS, "temp_vals", "precip_vals")

