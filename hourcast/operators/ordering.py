"""Global positions in a sorted table without gathering it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import shared_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` over the whole table.

    A global ``row_number()`` window would move every row to one partition.  Instead the
    table is range-partitioned by the sort, each row gets its index inside its partition,
    and a table of per-partition row counts (one row per partition) gives the offsets.
    The sorted, tagged table is checkpointed so both reads see the same partitioning.
    ``order`` must be a total order for positions to be reproducible.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local_index + 1)
        .drop("_pid", "_mid", "_offset")
    )
