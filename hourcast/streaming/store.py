"""Stored tables that batches upsert by key, kept as a log of changes.

Each batch writes its changed rows once, to a fresh folder ``c<number>-<attempt>``; readers
take the newest change of every key: that of the last batch, or the one that is highest in
the columns that a table is ordered by.  So the cost of a batch grows with the batch, not with
the table.  Every ``MERGE_EVERY`` batches the log up to there is merged into one folder
``m<number>-<attempt>``, from which reading goes on.  A folder counts once its ``_SUCCESS``
marker exists.  A batch repeated after a failure writes another attempt of the same number
with the same rows, of which one is read.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 32

_CHANGES, _MERGED = "c", "m"


def _complete(spark: SparkSession, root: str) -> list[tuple[str, int, str]]:
    """(kind, number, folder) of all complete folders under ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(root))]
    return [
        (name[0], int(name[1:].split("-")[0]), f"{root}/{name}")
        for name in sorted(names)
        if name[0] in (_CHANGES, _MERGED) and fs.exists(path(f"{root}/{name}/_SUCCESS"))
    ]


def _write(rows: DataFrame, root: str, kind: str, number: int) -> None:
    rows.write.mode("errorifexists").parquet(f"{root}/{kind}{number:010d}-{uuid.uuid4().hex[:12]}")


def last_number(spark: SparkSession, root: str) -> int:
    """Number of the newest stored batch, -1 if there is none."""
    return max((number for _, number, _ in _complete(spark, root)), default=-1)


def _newest(spark: SparkSession, root: str, keys: list[str], before: int | None, order: Sequence[str] = ()) -> DataFrame | None:
    """The newest change of each key, among batches under ``before`` if given."""
    found = [f for f in _complete(spark, root) if before is None or f[1] < before]
    merged = max(((number, folder) for kind, number, folder in found if kind == _MERGED), default=(-1, None))
    changes = {number: folder for kind, number, folder in found if kind == _CHANGES and number > merged[0]}
    folders = [f for f in (merged[1], *changes.values()) if f]
    if not folders:
        return None
    log = spark.read.parquet(*folders)
    row = F.struct(*[c for c in log.columns if c not in keys])
    return log.groupBy(*keys).agg(F.max_by(row, F.struct(*order, "_number")).alias("row")).where("NOT row._gone").select(*keys, "row.*")


def read_table(
    spark: SparkSession,
    root: str,
    keys: list[str],
    empty: DataFrame | None = None,
    before: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame | None:
    """The stored table, or ``empty`` if nothing is stored.

    With ``before``, the table as it was before the batch of that number.  ``order`` is the one
    that the rows were stored with.
    """
    newest = _newest(spark, root, keys, before, order)
    return empty if newest is None else newest.drop("_gone", "_number")


def upsert(changed: DataFrame, number: int, root: str, keys: list[str], order: Sequence[str] = ()) -> None:
    """Store the rows of batch ``number``, one per key; they replace stored rows of their keys.

    Rows whose optional column ``_gone`` is true delete their key instead.  With ``order``, the
    row that is highest in those columns counts, whichever batch brought it, and a batch can
    have several rows of a key.
    """
    spark = changed.sparkSession
    gone = F.col("_gone") if "_gone" in changed.columns else F.lit(False)
    _write(changed.withColumns({"_gone": gone, "_number": F.lit(number).cast("long")}), root, _CHANGES, number)
    if (number + 1) % MERGE_EVERY == 0:
        _write(_newest(spark, root, keys, number + 1, order), root, _MERGED, number)
