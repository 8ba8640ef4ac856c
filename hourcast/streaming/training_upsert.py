"""Keep a stored training table current as inputs arrive in increments.

The shops that an increment touches (new export rows, new readings of their station, new
fetches of their keyword) are computed again from all input seen so far and compared with
the stored table hour by hour.  New and changed hours are stored, hours that no longer
qualify are deleted, all others stay untouched.  The stored increments are the progress: a
run that was stopped goes on after the last complete one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import features as X
from hourcast.plans.jobs import aligned_from_tables
from hourcast.session import materialize, run_dir
from hourcast.sources import tables as S
from hourcast.streaming import store

KEYS = ["location", "times"]


def touched_shops(increment: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Codes of the shops whose training rows an increment can change, each once."""
    shop = {
        S.RECEIPTS: lambda rows: rows.select(F.trim("location").alias("location")),
        S.WEATHER_RESPONSES: lambda rows: locations.join(rows, "station_id", "left_semi").select("location"),
        S.TREND_EXPORTS: lambda rows: locations.join(rows, "keyword", "left_semi").select("location"),
    }
    return reduce(DataFrame.unionByName, [shop[name](rows) for name, rows in increment.items()]).dropna().distinct()


def _changes(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Hours that differ between the two: their new values, or ``_gone`` where there are none."""
    values = F.struct(*[c for c in rebuilt.columns if c not in KEYS])
    both = rebuilt.select(*KEYS, values.alias("new")).join(stored.select(*KEYS, values.alias("old")), KEYS, "full")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*KEYS, "new.*", F.col("new").isNull().alias("_gone"))


def apply_increment(
    spark: SparkSession, seen: dict[str, DataFrame], increment: dict[str, DataFrame], root: str, number: int
) -> None:
    """Merge one increment; ``seen`` are the input tables so far, with the increment."""
    work = run_dir(spark, "training_increment")
    shops = materialize(touched_shops(increment, seen[S.LOCATIONS]), f"{work}/shops")
    inputs = seen | {
        S.LOCATIONS: seen[S.LOCATIONS].join(shops, "location", "left_semi"),
        S.RECEIPTS: seen[S.RECEIPTS].join(shops, F.trim(seen[S.RECEIPTS].location) == shops.location, "left_semi"),
    }
    rebuilt = materialize(X.training_table(aligned_from_tables(inputs), with_indicators=True), f"{work}/rebuilt")
    stored = store.read_table(spark, root, KEYS, before=number)
    stored = rebuilt.limit(0) if stored is None else stored.join(shops, "location", "left_semi")
    store.upsert(_changes(rebuilt, stored), number, root, KEYS)


def apply_increments(
    spark: SparkSession, fixed: dict[str, DataFrame], landed: list[dict[str, str]], root: str
) -> None:
    """Merge the landed increments that the table at ``root`` does not hold yet, in order.

    ``landed`` names for each increment the Parquet folder of every table it has rows of;
    ``fixed`` are the input tables that do not arrive in increments.
    """
    for number in range(store.last_number(spark, root) + 1, len(landed)):
        so_far = {name for increment in landed[: number + 1] for name in increment}
        seen = {name: spark.read.parquet(*[i[name] for i in landed[: number + 1] if name in i]) for name in so_far}
        increment = {name: spark.read.parquet(folder) for name, folder in landed[number].items()}
        apply_increment(spark, fixed | seen, increment, root, number)


def read_training_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored table with its calendar indicators; None before the first increment."""
    return store.read_table(spark, root, KEYS)
