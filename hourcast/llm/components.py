"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import materialize


def _stars(edges: DataFrame, both: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``both``: of each node take its larger neighbours (large star), else the node itself and
    its smaller ones (small star).  ``edges`` has ``src`` > ``dst``.
    """
    if both:
        near = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = near.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        moved = near.join(least, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    else:
        least = edges.groupBy("src").agg(F.min("dst").alias("m"))
        joined = edges.join(least, "src")
        moved = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
            least.select("src", F.col("m").alias("dst"))
        )
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has ``src`` > ``dst``.  Each round is written under ``folder``, so a lost
    executor repeats one round at most.  The number of rounds grows with the logarithm of
    the longest chain; the number of links never grows.
    """
    edges = materialize(links, f"{folder}/links")
    state, step = None, 0
    while True:
        edges = materialize(_stars(_stars(edges, both=True), both=False), f"{folder}/round-{step}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state, step = now, step + 1
    nodes = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
