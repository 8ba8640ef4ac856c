"""Random forests for all series at once, grown without bringing a series together.

Rows lie in blocks of a bounded time span, as one byte per feature: the quantile of its series
that the value falls in.  Nodes with many rows are split level by level: tasks reduce blocks to
histograms per tree, node and feature, and only those are shuffled.  A node with few rows is
brought together, and the rest of its tree is grown in one task.  Rows to predict travel with
the training rows at weight 0, so predictions need no pass of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import materialize, run_dir, ship_package

#: Quantiles that a feature is told apart by, and hours in a block.
BINS, BLOCK_HOURS = 256, 4_096
#: Nodes with more rows are split by histograms.  Nearly two years of hours fit: finishing a
#: tree of a year in one task takes some 50 MB and spares several passes over all blocks.
NODE_ROWS = 16_384

_BLOCK = "location string, block long, times binary, test binary, label binary, codes binary"


def grow(codes: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A regression tree of least squares, grown until leaves are pure or can't be told apart.

    ``codes`` has a row per feature.  Returns feature (-1: leaf), cut, left child (the right one
    follows it) and value of each node; a row goes right if its code is above the cut.
    """
    weight, each = weight.astype(float), np.arange(len(codes))[:, None]
    order, node, ids, tree = np.argsort(codes, axis=1, kind="stable"), np.zeros(len(label), np.int64), np.zeros(1, np.int64), []
    total = lambda x: np.bincount(node, x, len(ids))
    n_nodes = 1
    while len(ids):
        w, s, ss = total(weight), total(weight * label), total(weight * label**2)
        starts = np.cumsum(np.bincount(node, minlength=len(ids))) - np.bincount(node, minlength=len(ids))
        # Each feature's rows in order of node, then code: a node has the same places in all.
        at = node[order[0]]
        sorted_codes = codes.take(order + each * len(at))
        left_w = np.cumsum(weight.take(order), axis=1) - (np.cumsum(w) - w)[at]
        left_s = np.cumsum((weight * label).take(order), axis=1) - (np.cumsum(s) - s)[at]
        splits = np.zeros(order.shape, bool)
        splits[:, :-1] = (sorted_codes[:, :-1] != sorted_codes[:, 1:]) & (at[:-1] == at[1:])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(splits, left_s**2 / left_w + (s[at] - left_s) ** 2 / (w[at] - left_w), -np.inf)
        of_feature = np.maximum.reduceat(gain, starts, axis=1)
        feature, best = of_feature.argmax(axis=0), of_feature.max(axis=0)
        split = (best > -np.inf) & (ss - s**2 / w > 1e-9 * np.maximum(ss, 1))
        hits = np.flatnonzero((gain[feature[at], np.arange(len(at))] == best[at]) & split[at])
        _, first = np.unique(at[hits], return_index=True)
        cut = np.zeros(len(ids), np.int64)
        cut[split] = sorted_codes[feature[split], hits[first]]
        child = np.zeros(len(ids), np.int64)
        child[split] = n_nodes + 2 * np.arange(split.sum())
        tree.append(np.stack([np.where(split, feature, -1), cut, child, s / w]))
        # Rows of leaves are done and sorted last; the others move to the children.  NumPy sorts
        # short integers in linear time.
        keep, below, ids = split[node], 2 * (np.cumsum(split) - 1), np.arange(2 * split.sum())
        node = np.where(keep, below[node] + (codes[feature[node], np.arange(len(node))] > cut[node]), len(ids))
        by_node = np.argsort(node.astype(np.min_scalar_type(len(ids))).take(order), axis=1, kind="stable")[:, : keep.sum()]
        order = (np.cumsum(keep) - 1).take(order.take(by_node + each * len(at)))
        codes, label, weight, node = codes.compress(keep, axis=1), label[keep], weight[keep], node[keep]
        n_nodes += len(ids)
    return np.concatenate(tree, axis=1)


def follow(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The tree's value for each column of ``codes``."""
    feature, cut, child = tree[:3].astype(np.int64)
    node = np.zeros(codes.shape[1], np.int64)
    moving = np.arange(len(node)) if feature[0] >= 0 else np.zeros(0, np.int64)
    while len(moving):
        at = node[moving]
        node[moving] = child[at] + (codes[feature[at], moving] > cut[at])
        moving = moving[feature[node[moving]] >= 0]
    return tree[3][node]


def _blocks(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows packed by series and time span, each feature coded by the quantiles of its series."""
    steps = [i / BINS for i in range(1, BINS)]
    quantiles = rows.where("not is_test").groupBy("location").agg(
        F.array(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000) for f in features]).alias("quantiles")
    )

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("hour")
        packed = [block[c].to_numpy(t).tobytes() for c, t in (("hour", "i8"), ("is_test", "u1"), (label, "f8"))]
        values = block[features].to_numpy("f8").T.tobytes()
        return pd.DataFrame([(block["location"].iloc[0], block["block"].iloc[0], *packed, values)])

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            coded = []
            for packed, cuts in zip(blocks["codes"], blocks["quantiles"]):
                values = np.frombuffer(packed, "f8").reshape(len(features), -1)
                cuts = [[]] * len(features) if cuts is None else cuts
                coded.append(np.stack([np.searchsorted(np.unique(c), v) for c, v in zip(cuts, values)]).astype("u1").tobytes())
            yield blocks.drop(columns="quantiles").assign(codes=coded)

    hour = F.unix_micros("times")
    keyed = rows.select("location", F.floor(hour / (BLOCK_HOURS * 3_600_000_000)).alias("block"), hour.alias("hour"), "is_test", label, *features)
    packed = keyed.groupBy("location", "block").applyInPandas(pack, _BLOCK)
    return packed.join(quantiles, "location", "left").mapInPandas(code, _BLOCK)


class _Block:
    """A block's rows with their weights in each tree, and the nodes that the first splits lead them to."""

    def __init__(self, row, trees: int, seed: int):
        self.location, self.number = row.location, row.block
        self.label, self.test = np.frombuffer(row.label, "f8"), np.frombuffer(row.test, "u1") > 0
        self.codes = np.frombuffer(row.codes, "u1").reshape(-1, len(self.label))
        # A bootstrap sample takes each row about as often as a Poisson number of mean 1.
        rng = np.random.default_rng([seed, zlib.crc32(row.location.encode()), row.block % (1 << 32)])
        self.weight = rng.poisson(1, (trees, len(self.label))) * ~self.test
        top = np.array([] if row.top is None else row.top, np.int64).reshape(-1, 4)
        self.open, self.node = top[top[:, 2] < 0, :2], np.ones((trees, len(self.label)), np.int64)
        for tree, node, feature, cut in top[np.argsort(top[:, 1])]:
            if feature >= 0:
                here = np.flatnonzero(self.node[tree] == node)
                self.node[tree, here] = 2 * node + (self.codes[feature, here] > cut)


def _split_large_nodes(blocks: DataFrame, trees: int, seed: int, n_features: int, node_rows: int, folder: str) -> DataFrame:
    """The first splits of each series' trees: ``top``, flat groups of tree, node, feature and cut.

    Node 1 is the root and node ``n`` has the children ``2 n`` and ``2 n + 1``.
    """
    spark = blocks.sparkSession

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                block = _Block(row, trees, seed)
                place = block.codes + BINS * np.arange(n_features)[:, None]
                for tree, node in block.open:
                    here = block.node[tree] == node
                    weight, at = block.weight[tree, here], place[:, here].ravel()
                    sums = [np.bincount(at, np.tile(x, n_features), BINS * n_features) for x in (np.ones(here.sum()), weight, weight * block.label[here])]
                    yield pd.DataFrame([(row.location, tree, node, np.stack(sums).tobytes())], columns=["location", "tree", "node", "sums"])

    def split(node: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(x, "f8") for x in node["sums"]).reshape(3, n_features, BINS)
        (n, w, s), (n_left, w_left, s_left) = sums.sum(axis=2)[:, :, None], np.cumsum(sums, axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((w_left > 0) & (w_left < w), s_left**2 / w_left + (s - s_left) ** 2 / (w - w_left), -np.inf)
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        (location, tree, number), found = node.iloc[0][["location", "tree", "node"]], []
        if gain[feature, cut] > -np.inf:
            left = n_left[feature, cut]
            children = ((2 * number, left), (2 * number + 1, n[feature, 0] - left))
            found = [(location, tree, number, feature, cut), *((location, tree, c, -1, -1) for c, rows in children if rows > node_rows)]
        return pd.DataFrame(found, columns=["location", "tree", "node", "feature", "cut"])

    schema = "location string, tree int, node long, feature int, cut int"
    large = blocks.groupBy("location").agg(F.sum(F.octet_length("test")).alias("n")).where(F.col("n") > node_rows)
    state = large.select("location", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(1).cast("long").alias("node"), F.lit(-1).alias("feature"), F.lit(-1).alias("cut"))
    level = 0
    while True:
        state = materialize(state, f"{folder}/top-{level}")
        top = state.groupBy("location").agg(F.flatten(F.collect_list(F.array(*[F.col(c).cast("long") for c in ("tree", "node", "feature", "cut")]))).alias("top"))
        if state.where("feature < 0").isEmpty():
            return top
        sums = blocks.join(top, "location").mapInPandas(count, "location string, tree int, node long, sums binary")
        state = state.where("feature >= 0").unionByName(sums.groupBy("location", "tree", "node").applyInPandas(split, schema))
        level += 1


def forest_predictions(
    rows: DataFrame, features: list[str], label: str = "sales", trees: int = 100, seed: int = 1, node_rows: int = NODE_ROWS
) -> DataFrame:
    """``location``, ``times``, ``is_test`` and ``prediction``, the mean of ``trees`` trees, for every row.

    Each location has its own trees, each grown on a bootstrap sample of the rows that are not
    ``is_test``, with all features considered at every split.  A location without such rows has
    NULL predictions.  ``location`` and ``times`` are unique, and features are never NULL.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "forest")
    blocks = materialize(_blocks(rows, features, label), f"{folder}/blocks")
    top = _split_large_nodes(blocks, trees, seed, len(features), node_rows, folder)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            for row in some.itertuples():
                block, out = _Block(row, trees, seed), []
                for tree in range(trees):
                    for node in np.unique(block.node[tree]):
                        here = np.flatnonzero(block.node[tree] == node)
                        weight = np.where(block.test[here], -1, block.weight[tree, here]).astype("i1")  # -1: never to learn from
                        out.append((row.location, tree, node, row.block, here.astype("i4").tobytes(), weight.tobytes(), block.label[here].tobytes(), block.codes[:, here].tobytes()))
                yield pd.DataFrame(out, columns=["location", "tree", "node", "block", "rows", "weight", "label", "codes"])

    def finish(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("block")
        weight, label_ = (np.concatenate([np.frombuffer(x, t) for x in node[c]]) for c, t in (("weight", "i1"), ("label", "f8")))
        codes = np.concatenate([np.frombuffer(x, "u1").reshape(len(features), -1) for x in node["codes"]], axis=1)
        # In a very small series a sample may turn out empty: then all training rows count once.
        sample = weight > 0 if (weight > 0).any() else weight == 0
        values = np.full(len(weight), np.nan)
        if sample.any():
            values = follow(grow(codes[:, sample], label_[sample], np.maximum(weight[sample], 1)), codes)
        ends = np.cumsum([len(x) // 4 for x in node["rows"]])
        return pd.DataFrame({"location": node["location"], "block": node["block"], "rows": node["rows"], "values": [x.tobytes() for x in np.split(values, ends[:-1])]})

    def average(key: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        total = np.zeros(len(row["test"]))
        for places, values in zip(found["rows"], found["values"]):
            total[np.frombuffer(places, "i4")] += np.frombuffer(values, "f8")
        return pd.DataFrame({"location": key[0], "micros": np.frombuffer(row["times"], "i8"), "is_test": np.frombuffer(row["test"], "u1") > 0, "prediction": total / trees})

    parts = blocks.join(top, "location", "left").mapInPandas(deal, "location string, tree int, node long, block long, rows binary, weight binary, label binary, codes binary")
    # Growing takes long for the few bytes that nodes have, so they are not left to be gathered in a few tasks.
    dealt = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "location", "tree", "node")
    grown = dealt.groupBy("location", "tree", "node").applyInPandas(finish, "location string, block long, rows binary, values binary")
    keys = ["location", "block"]
    predicted = blocks.select(*keys, "times", "test").groupBy(*keys).cogroup(grown.groupBy(*keys)).applyInPandas(
        average, "location string, micros long, is_test boolean, prediction double"
    )
    return predicted.select("location", F.timestamp_micros("micros").alias("times"), "is_test", F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction"))
