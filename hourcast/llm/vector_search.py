"""Exact top-k inner products of integer vectors, accumulated term by term.

A term is one vector component.  A block of candidates keeps a posting list per term: the
rows with a weight there and those weights.  Queries scatter their weighted postings into a
dense array of scores per block, the best of the array are selected, and the partial lists
of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.text import for_python_workers

#: Rows of a block of candidates, and of a block of queries that meets it.
CANDIDATES, QUERIES = 2_048, 1_024


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; NULL if the vector or a component is missing or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole_numbers = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return F.when(vector.isNotNull() & ~F.exists(vector, bad), whole_numbers)


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every query with every candidate, one term after another."""
    scores = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(queries.shape[1]):
        asking = np.flatnonzero(queries[:, term])
        posting = np.flatnonzero(candidates[:, term])
        weights = candidates[posting, term]
        full = len(posting) == len(candidates)
        for q in asking:
            if full:
                scores[q] += queries[q, term] * weights
            else:
                scores[q, posting] += queries[q, term] * weights
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id, in that order."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for each row where ``is_query`` holds.

    Candidates are all rows with another ``vec_id``.  Rows with a NULL ``vec_id``, or a vector
    that is NULL or has missing or infinite components, take no part.  Shorter vectors count
    as padded with zeros.  Rows that repeat a ``vec_id`` with the same vector count once.
    """
    spark = vectors.sparkSession
    for_python_workers(spark)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), scale).alias("v"), is_query.alias("q"))
    usable = usable.where("vec_id is not null and v is not null").dropDuplicates(["vec_id", "v"])
    size = usable.agg(F.count("*"), F.count_if("q"), F.max(F.size("v"))).first()
    rows, asked, width = size[0], size[1], size[2] or 0
    n_cand, n_query = max(1, -(-rows // CANDIDATES)), max(1, -(-asked // QUERIES))

    # Every block of queries meets every block of candidates in a task of its own.
    cand = usable.select(
        "vec_id", "v", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(n_cand)).alias("c"), F.explode(_numbers(n_query)).alias("b")
    )
    ask = usable.where("q").select(
        "vec_id", "v", F.lit(True).alias("asks"), F.explode(_numbers(n_cand)).alias("c"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_query)).alias("b")
    )

    def search(block: pd.DataFrame) -> pd.DataFrame:
        q, c = block[block["asks"]], block[~block["asks"]]
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(q) and len(c):
            ids, asking = c["vec_id"].to_numpy(), q["vec_id"].to_numpy()
            candidates = _matrix(c["v"], width)
            for at in range(0, len(q), 256):
                scores = block_scores(_matrix(q["v"].iloc[at : at + 256], width), candidates)
                for own, line in zip(asking[at : at + 256], scores):
                    others = np.flatnonzero(ids != own)
                    top = others[best(line[others], ids[others], k)]
                    out["query_id"] += [own] * len(top)
                    out["vec_id"] += ids[top].tolist()
                    out["score"] += line[top].tolist()
        return pd.DataFrame(out, dtype="int64")

    found = cand.unionByName(ask).groupBy("c", "b").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
