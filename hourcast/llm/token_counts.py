"""Token counts of whole texts, map-side: no piece of text is shuffled.

The lengths of frequent pre-tokens are broadcast as a small table.  Anything else is
encoded in the Python worker that meets it and kept in that worker's cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm.pieces import PieceCache, pieces
from hourcast.llm.text import for_python_workers, sampled_rows, whole

#: Documents that choose the frequent pre-tokens, and how many of these are broadcast.  Both
#: affect speed only: every count is exact with any table.
SAMPLE_ROWS, FREQUENT = 5_000, 20_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def read_file(path: str) -> str:
    """A small text file, read where the job is started; workers get its content."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def frequent_pieces(documents: DataFrame, rows: int = SAMPLE_ROWS, most: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens that follow a space, from a bounded sample of documents."""
    sample = sampled_rows(documents.select("doc_id", "text"), "doc_id", rows)
    found = sample.select(F.explode(F.split("text", " ")).alias("piece")).where("length(piece) between 1 and 32 and not piece rlike '\\\\s'")
    top = found.groupBy("piece").count().orderBy(F.desc("count"), "piece").limit(most)
    return [r.piece for r in top.collect()]


def count_tokens(documents: DataFrame, tokenizer_path: str, max_tokens: int = 1024) -> DataFrame:
    """``doc`` (the input row), ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row's ``text``.

    Counts are those of the tokenizer file for the whole text, without begin or end tokens.
    The strings of special tokens inside a text count as those tokens.  A NULL text counts as
    empty: 0 tokens.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    definition = read_file(tokenizer_path)
    tokenizer = _tokenizer(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known = {p: _length(tokenizer, " " + p) for p in frequent_pieces(documents) if not any(s in p for s in special)}
    shared = spark.sparkContext.broadcast((definition, special, known))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, special, known = shared.value
        tokenizer = _tokenizer(definition)  # once a task: each call compares the whole definition
        later = PieceCache(lambda p: _length(tokenizer, " " + p), known=known)

        def plain(text: str) -> int:
            first, *rest = pieces(text)
            return _length(tokenizer, first) + sum(map(later.__getitem__, rest))

        def count(text: str) -> int:
            if any(s in text for s in special):
                return _length(tokenizer, text)
            return plain(text)

        for texts in batches:
            yield texts.map(count).astype("int64")

    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    counted = documents.select(
        row.alias("doc"), F.octet_length(whole(F.col("text"))).cast("long").alias("n_bytes"), n_tokens(whole(F.col("text"))).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
