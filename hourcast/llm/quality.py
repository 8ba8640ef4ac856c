"""Quality rules: plain text statistics, then a likelihood ratio of trusted against raw text.

Every document is read as hashed bigrams of word endings.  Two multinomials over the
hash buckets are counted, one over trusted documents and one over the whole corpus; a
document's score is the mean log ratio of the two over its n-grams, so length does not
matter.  A document is kept when the score reaches a fixed threshold: no draw of chance.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import let, sampled_rows, spaced, whole, words

#: Buckets of the hashed n-grams.
BUCKETS = 10_000
#: Added to every bucket's count before taking shares.
SMOOTHING = 1.0
#: Lowest mean log ratio of a kept document.
THRESHOLD = -0.5
#: Trusted documents to learn from, at most; their ids are broadcast.
TRUSTED_LIMIT = 100_000

#: Characters of a word's ending.  Endings carry grammar, punctuation and debris, and unlike
#: whole words they recur in every document.
ENDING = 2


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more in the list."""

    def covered(starts: Column) -> Column:
        step = lambda acc, i: F.struct(
            (i + width).alias("end"), (acc["n"] + i + width - F.greatest(i, acc["end"])).alias("n")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda acc: acc["n"])

    def repeated(ranked: Column) -> Column:
        same = lambda x, i: (
            F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False))
        )
        return covered(F.sort_array(F.transform(F.filter(ranked, same), lambda x: x["i"])))

    def of_hashes(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, repeated))

    def of_words(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) < width, 0).otherwise(let(hashes, of_hashes))

    return let(word_list, of_words)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def base_statistics(text: Column, word_list: Column) -> dict[str, Column]:
    """Word and symbol counts and repetition of a text and its words, by name."""
    return {
        "n_words": F.size(word_list).cast("long"),
        "word_chars": F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": F.regexp_count(whole(text), F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": repeated_lines(whole(text)).cast("long"),
        "n_repeat_words": repeated_window_words(word_list).cast("long"),
    }


def hashed_ngrams(word_list: Column, buckets: int = BUCKETS) -> Column:
    """A bucket for each word: the hash of its ending together with the next word's."""

    def grams(ends: Column) -> Column:
        return F.transform(ends, lambda x, i: F.pmod(F.xxhash64(x, F.get(ends, i + 1)), F.lit(buckets)).cast("int"))

    return let(F.transform(word_list, lambda x: F.substring(x, -ENDING, ENDING)), grams)


def log_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with an array: for each bucket, log of its share in trusted over its share in all text."""
    ids = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")).distinct())
    grams = (
        documents.select("doc_id", "text")
        .join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("t"), F.explode(hashed_ngrams(words(F.col("text")), buckets)).alias("bucket"))
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("t").alias("trusted"))
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("trusted", F.lit(0)).alias("trusted")
    )
    rows = filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias("rows"),
        F.sum("raw").alias("all_raw"),
        F.sum("trusted").alias("all_trusted"),
    )
    share = lambda n, total: (n + SMOOTHING) / (F.col(total) + SMOOTHING * buckets)
    return rows.select(
        F.transform("rows", lambda r: F.log(share(r["trusted"], "all_trusted") / share(r["raw"], "all_raw"))).alias("ratios")
    )


def mean_log_ratio(word_list: Column, ratios: Column, buckets: int = BUCKETS) -> Column:
    """Mean log ratio over a text's n-grams; 0 for a text without words."""
    total = lambda g: F.aggregate(g, F.lit(0.0), lambda acc, b: acc + F.get(ratios, b))
    return let(hashed_ngrams(word_list, buckets), lambda g: F.when(F.size(g) == 0, 0.0).otherwise(total(g) / F.size(g)))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    buckets: int = BUCKETS,
    trusted_limit: int = TRUSTED_LIMIT,
) -> DataFrame:
    """``doc`` (the input row), its base statistics, ``base_failed``, ``llr`` and ``kept``.

    ``labels`` marks trusted documents with ``quality = 1``; at most ``trusted_limit`` of
    them, chosen by hash, make up the trusted text.  The raw multinomial counts every
    document.  A NULL or empty text has no words and fails the base rules.  Without trusted
    documents every bucket leans on smoothing alone.  Repeated rows are scored alike.
    """
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    table = log_ratios(documents, sampled_rows(good, "doc_id", trusted_limit), buckets).first()["ratios"]
    ratios = F.from_json(F.lit(json.dumps(table)), "array<double>")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    split = documents.select(row.alias("doc"), words(F.col("text")).alias("words"))
    scored = split.select(
        "doc",
        *[c.alias(n) for n, c in base_statistics(F.col("doc.text"), F.col("words")).items()],
        mean_log_ratio(F.col("words"), ratios, buckets).alias("llr"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("llr") >= threshold))
