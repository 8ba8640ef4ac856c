"""Toxicity by a weighted lexicon, matched with Aho-Corasick over folded text.

Folding undoes disguises: look-alike letters of other scripts, accents, digits and signs in
place of letters.  Lexicon entries are beginnings of words, so that compounds and endings
match too, and short words as a whole; their weights are log odds learned from labelled
documents.  Phrases in which an
entry is harmless are exceptions.  The weights found are set against the text's length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import for_python_workers, rows_out, sampled_rows, whole
from hourcast.session import materialize, run_dir

#: Labelled documents to learn from, at most; their ids are broadcast.
TRAIN_LIMIT = 20_000
#: Letters of a word's beginning in the lexicon.  Shorter words, from two letters on, count as a whole.
SHORTEST, LONGEST = 4, 8
#: Lowest log odds of an entry, and how many times their standard error they are at least.
MIN_LOG_ODDS, MIN_EVIDENCE = 2.5, 3.5
#: Clean documents that hold an exception phrase, at least.
MIN_CLEAN = 5
#: Copies of a labelled text are told by so many pairs of hashes.
PAIRS = 4
#: Entries, and exception phrases, at most: the best supported ones.
MOST_ENTRIES = 50_000
#: Length counts from this number of words on: a short text is not toxic by one word's share alone.
LEAST_WORDS = 50

#: Look-alikes of Latin letters in Greek and Cyrillic, and digits and signs used for letters.
#: "l" and "1" both fold to "i".
LOOKALIKES = str.maketrans({
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "ь": "b", "ո": "n", "ı": "i",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
    "​": None, "‌": None, "‍": None, "⁠": None, "﻿": None, "­": None,
})
_WORD = re.compile(r"[^\W\d_]+")
_MARKS = re.compile("[\u0300-\u036f]+")
#: A number by itself is not a disguised word.
_NUMBER = re.compile(r"[0-9](?<!\w[0-9])[0-9]*(?!\w)")


def fold(text: str) -> str:
    """Lower-case words without accents, look-alikes and substitutions, with a space before and after each."""
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKD", text.casefold()))
    text = _NUMBER.sub(" ", text)
    return " " + " ".join(_WORD.findall(text.lower().translate(LOOKALIKES))) + " "


@dataclass
class Lexicon:
    """Word beginnings with weights, harmless phrases, and the density that marks a toxic text."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    pivot: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds entries at the start of a word; None for an empty lexicon."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry), weight))
        found.make_automaton()
        return found


def phrases(folded: str, start: int) -> tuple[str, str, str]:
    """The word that starts at ``start``, alone, with the one before and with the one after."""
    end = folded.index(" ", start)
    before = folded.rfind(" ", 0, max(0, start - 1)) + 1
    after = folded.find(" ", end + 1)
    word = folded[start:end]
    return word, folded[before:end], folded[start:after] if after > 0 else word


def density(text: str, lexicon: Lexicon, automaton) -> float:
    """Weight of the entries found, for each word of the text."""
    folded = fold(text)
    if automaton is None:
        return 0.0
    total = 0.0
    for end, (size, weight) in automaton.iter(folded):
        if not lexicon.exceptions or lexicon.exceptions.isdisjoint(phrases(folded, end - size + 1)):
            total += weight
    return total / max(LEAST_WORDS, folded.count(" ") - 1)


def smallest_shingles(text: str) -> list[int]:
    """The smallest of several hashes of five words in a row; near copies share most of them."""
    words = text.split()
    shingles = [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
    hashes = np.array([xxhash.xxh3_64_intdigest(s) for s in shingles], dtype=np.uint64)
    # An odd factor puts all 64-bit numbers into another order.
    factors = [np.uint64(xxhash.xxh3_64_intdigest("", n) | 1) for n in range(2 * PAIRS)]
    return [int((hashes * f).min() >> np.uint64(1)) for f in factors]


def learn(documents: DataFrame, labels: DataFrame, limit: int = TRAIN_LIMIT) -> Lexicon:
    """A lexicon from documents that ``labels`` marks with ``toxic`` 0 or 1.

    At most ``limit`` labelled documents are read, chosen by a hash of their id.  Without toxic
    ones the lexicon is empty and every text scores 0.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sampled_rows(known, "doc_id", limit))
    texts = documents.select("doc_id", whole(F.col("text")).alias("text")).join(chosen, "doc_id").select("text", "toxic")

    @F.pandas_udf("array<long>")
    def minima(texts: pd.Series) -> pd.Series:
        return texts.map(smallest_shingles)

    # Copies say the same again: their names and rare words would look like evidence.  A near
    # copy misses a pair of minima now and then, hardly ever all pairs; other texts share none.
    texts = texts.withColumn("minima", minima("text"))
    for n in range(PAIRS):
        texts = texts.groupBy("toxic", F.slice("minima", 2 * n + 1, 2)).agg(F.min(F.struct("text", "minima")).alias("one")).select("toxic", "one.*")
    texts = materialize(texts.select("text", "toxic"), f"{run_dir(spark, 'toxicity')}/texts")

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(fold(text).split())
                counts[int(toxic)].update({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)})
                counts[int(toxic)].update(w + " " for w in words if 1 < len(w) < SHORTEST)
                counts[int(toxic)][""] += 1
        for toxic, counter in counts.items():
            yield rows_out(entry=list(counter), toxic=[toxic] * len(counter), n=list(counter.values()))

    by_entry = texts.mapInPandas(beginnings, "entry string, toxic int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c")
    )
    size = by_entry.where("entry = ''").first()
    n_toxic, n_clean = (size.t, size.c) if size else (0, 0)
    if not n_toxic:
        return Lexicon()
    odds = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    rows = by_entry.where("entry != ''").select("entry", odds.alias("w"), (odds / error).alias("evidence")).where((F.col("w") >= MIN_LOG_ODDS) & (F.col("evidence") >= MIN_EVIDENCE))
    entries = {r.entry: r.w for r in rows.orderBy(F.desc("evidence"), "entry").limit(MOST_ENTRIES).collect()}
    # A beginning that is itself an entry covers its longer forms.
    weights = {e: w for e, w in entries.items() if not any(e[:n] in entries for n in range(SHORTEST, len(e)))}
    lexicon = Lexicon(weights)

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                said = {p for end, (n, _) in automaton.iter(folded) for p in phrases(folded, end - n + 1)} if automaton else ()
                out += [(p, int(toxic)) for p in said]
            yield rows_out(phrase=[p for p, _ in out], toxic=[t for _, t in out])

    said = texts.mapInPandas(uses, "phrase string, toxic int").groupBy("phrase").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    harmless = said.where((F.col("n") - F.col("t") >= MIN_CLEAN) & (F.col("t") * 10 <= F.col("n")))
    lexicon.exceptions = frozenset(r.phrase for r in harmless.orderBy(F.desc("n"), "phrase").limit(MOST_ENTRIES).collect())

    @F.pandas_udf("double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield batch.map(lambda t: density(t, lexicon, automaton)).astype("float64")

    # Rounded densities make a short table, however many rows share the labelled ids.
    densities = texts.select(F.round(found("text"), 4).alias("x"), "toxic").groupBy("x")
    lexicon.pivot = best_pivot(densities.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas())
    return lexicon


def best_pivot(densities: pd.DataFrame) -> float:
    """The density that separates the classes best, halfway between its neighbours.

    ``densities`` has each density ``x`` once, with its number of ``toxic`` and ``clean`` texts.
    """
    densities = densities.sort_values("x", ignore_index=True)
    x, toxic, clean = (densities[c].to_numpy(dtype=float) for c in ("x", "toxic", "clean"))
    if len(x) < 2:
        return 1.0
    # Calling everything from row i on toxic misses the toxic ones before it.
    missed = np.cumsum(toxic)[:-1] / max(1, toxic.sum())
    alarms = 1 - np.cumsum(clean)[:-1] / max(1, clean.sum())
    i = int(np.argmin(missed + alarms)) + 1
    return float(x[i - 1] + x[i]) / 2


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc`` (the input row) and ``score`` from 0 to 1; 0.5 or more means toxic.

    Empty and NULL texts score 0.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = shared.value
        automaton = lexicon.automaton()
        for texts in batches:
            x = texts.map(lambda t: density(t, lexicon, automaton)).astype("float64")
            yield x / (x + lexicon.pivot)

    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    return documents.select(row.alias("doc"), toxicity(whole(F.col("text"))).alias("score"))
