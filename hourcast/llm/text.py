"""Column helpers for whole texts, and settings for Arrow-batched stages."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import ship_package, use_utc

#: ASCII white space; everything else is part of a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Text goes to Python workers in batches of at most so many rows and bytes.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(text, F.lit(""))


def spaced(text: Column) -> Column:
    """The text with every white space character turned into a space."""
    out = whole(text)
    for c in WHITE_SPACE[1:]:
        out = F.replace(out, F.lit(c), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for a NULL text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def content_key(text: Column) -> Column:
    """A 128-bit key that equal texts share; NULL counts as empty."""
    return F.md5(whole(text))


def share_below(key: Column, share: float) -> Column:
    """True for a fixed ``share`` of all keys, chosen by hash: the same ones in every run."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))


def sampled_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows if there are fewer."""
    n = rows.count()
    return rows if n <= limit else rows.where(share_below(F.col(key), limit / n))


def for_python_workers(spark: SparkSession) -> None:
    """Prepare a session for stages that hand whole texts to Python workers."""
    use_utc(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def rows_out(**columns: list) -> pd.DataFrame:
    """Plain Python values as a frame for Spark; object columns turn into single Arrow arrays."""
    return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns.items()})
