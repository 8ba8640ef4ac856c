"""Language of web pages by Bayesian fusion of text, markup and address.

Three pieces of evidence are multiplied: how likely each language makes the page's text, how
reliable the language declared in the markup is, and how common the language is on the
page's host.  Host shares are smoothed towards those of the domain, these towards the
address suffix, and these towards all pages, so that a host with few pages leans on its
surroundings.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.pieces import PieceCache
from hourcast.llm.text import for_python_workers, rows_out, sampled_rows, whole
from hourcast.session import materialize, run_dir

#: Documents with a known language to learn letter statistics from, at most.
TRAIN_LIMIT = 10_000
#: Words are not independent; a long text counts as this many independent words at most.
MOST_WORDS = 30
#: Pages of the wider level that weigh as much as a host's own.
STRENGTH = 10.0

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|nav|footer|aside|template)\b)", re.I)
_TAG = re.compile(r"<[^>]*>")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LetterModel:
    """Log shares of letter triples for each language, and the value of an unseen triple."""

    languages: list[str]
    shares: dict[str, list[float]]
    unseen: list[float]

    def word(self, word: str) -> tuple[float, ...]:
        """Mean log likelihood of a word's letter triples in each language."""
        padded = f" {word} "
        triples = [self.shares.get(padded[i : i + 3], self.unseen) for i in range(len(padded) - 2)]
        return tuple(sum(x) / len(triples) for x in zip(*triples))


def visible_text(page: str) -> str:
    """Text of a page without markup, scripts, menus and footers.

    An element or comment that is never closed hides nothing but its own tag.
    """
    parts, done, unclosed = [], 0, set()
    opening = _HIDDEN.search(page)
    while opening:
        name, after = (opening[1] or opening[2]).lower(), opening.end()
        # Once a kind has no end left, it isn't searched again: the page is read once for each kind.
        closing = None if name in unclosed else _closing(name).search(page, after)
        if closing:
            parts.append(page[done : opening.start()])
            done = after = closing.end()
        else:
            unclosed.add(name)
        opening = _HIDDEN.search(page, after)
    shown = " ".join([*parts, page[done:]])
    tags_end = shown.rfind(">") + 1  # no tag ends later, so none has to be looked for
    return html.unescape(_TAG.sub(" ", shown[:tags_end]) + shown[tags_end:])


@cache
def _closing(name: str) -> re.Pattern:
    return re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I)


def learn(documents: DataFrame, limit: int = TRAIN_LIMIT) -> LetterModel:
    """Letter triples by language from at most ``limit`` documents with a known ``lang``."""
    for_python_workers(documents.sparkSession)
    known = sampled_rows(documents.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "doc_id", limit)

    def triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counter = counts.setdefault(lang, Counter())
                for word in _WORD.findall(text.lower()):
                    padded = f" {word} "
                    counter.update(padded[i : i + 3] for i in range(len(padded) - 2))
        for lang, counter in counts.items():
            yield rows_out(lang=[lang] * len(counter), triple=list(counter), n=list(counter.values()))

    counted = known.mapInPandas(triples, "lang string, triple string, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    rows = counted.where("n >= 3").toPandas()
    languages = sorted(rows["lang"].unique())
    totals = rows.groupby("lang")["n"].sum()
    kinds = max(1, rows["triple"].nunique())
    log_share = lambda n, lang: math.log((n + 0.5) / (totals[lang] + 0.5 * kinds))
    unseen = [log_share(0, lang) for lang in languages]
    shares: dict[str, list[float]] = {}
    for lang, triple, n in rows.itertuples(index=False):
        shares.setdefault(triple, list(unseen))[languages.index(lang)] = log_share(n, lang)
    return LetterModel(languages, shares, unseen)


def host(url: Column) -> Column:
    """Host of an address in lower case, without its port; empty if there is none."""
    return F.lower(F.regexp_extract(whole(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def declared_language(page: Column) -> Column:
    """Main part of the language that the first ``html`` element declares; empty if none."""
    attributes = F.regexp_extract(whole(page), r"(?i)<html\b([^>]*)", 1)
    return F.lower(F.regexp_extract(attributes, r"""(?i)\slang\s*=\s*["']?([a-z]{2,3})""", 1))


def _softmax(logs: Column) -> Column:
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.transform(powers, lambda x: x / total)


def _summed(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(n)])


def _smoothed(own: Column, wider: Column) -> Column:
    """Shares of ``own`` counts, pulled towards the ``wider`` shares."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, wider, lambda n, p: (n + STRENGTH * p) / (total + STRENGTH))


def identify(pages: DataFrame, model: LetterModel) -> DataFrame:
    """``page_id``, ``lang``, ``confidence``, ``text_lang``, ``declared`` and ``host`` of each page.

    A page without text leans on its markup and host alone; ``text_lang`` is then NULL.  A page
    without an address belongs to the host "".  Repeated rows stay.
    """
    spark = pages.sparkSession
    for_python_workers(spark)
    languages, n = model.languages, len(model.languages)
    if not n:
        raise ValueError("the letter model knows no language")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def text_logs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = PieceCache(shared.value.word)
        for batch in batches:
            out = []
            for page in batch:
                found = [words[w] for w in _WORD.findall(visible_text(page).lower())]
                weight = min(len(found), MOST_WORDS) / len(found) if found else 0.0
                out.append([weight * sum(x) for x in zip(*found)] if found else [0.0] * n)
            yield pd.Series(out)

    address = host(F.col("url"))
    read = pages.select("page_id", address.alias("host"), declared_language(F.col("html")).alias("declared"), text_logs(whole(F.col("html"))).alias("logs"))
    read = materialize(read.withColumn("votes", _softmax(F.col("logs"))), f"{run_dir(spark, 'page_languages')}/pages")

    # Grouped sums of the pages' own votes: by host, then domain, suffix and all from the hosts.
    hosts = read.groupBy("host").agg(_summed("votes", n).alias("own"))
    labels = F.split("host", r"\.")
    hosts = hosts.select("host", "own", F.substring_index("host", ".", -2).alias("domain"), F.element_at(labels, -1).alias("suffix"))
    hosts = materialize(hosts, f"{run_dir(spark, 'page_languages')}/hosts")
    everywhere = hosts.agg(_summed("own", n).alias("s")).first()["s"]
    total = sum(x or 0.0 for x in everywhere)
    overall = F.array(*[F.lit(((x or 0.0) + 1.0) / (total + n)) for x in everywhere])
    suffixes = hosts.groupBy("suffix").agg(_summed("own", n).alias("s")).select("suffix", _smoothed(F.col("s"), overall).alias("of_suffix"))
    domains = hosts.groupBy("domain", "suffix").agg(_summed("own", n).alias("s")).join(suffixes, "suffix")
    domains = domains.select("domain", _smoothed(F.col("s"), F.col("of_suffix")).alias("of_domain"))
    priors = hosts.join(domains, "domain").select("host", _smoothed(F.col("own"), F.col("of_domain")).alias("prior"))

    # How often pages that declare a language are in each one, by their text.
    declared = F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("")
    said = {r.d: r.s for r in read.groupBy(declared.alias("d")).agg(_summed("votes", n).alias("s")).collect()}
    of_language = [sum(s[i] for s in said.values()) for i in range(n)]
    trust = F.lit(None).cast("array<double>")
    for d, s in sorted(said.items()):
        logs = F.array(*[F.lit(math.log((s[i] + 1.0) / (of_language[i] + len(said)))) for i in range(n)])
        trust = F.when(declared == d, logs).otherwise(trust)

    fused = F.zip_with(F.zip_with("logs", trust, lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    shares = read.join(priors, "host").withColumn("shares", _softmax(fused))
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda c: names[(F.array_position(c, F.array_max(c)) - 1).cast("int")]
    no_text = F.forall("logs", lambda x: x == 0.0)
    return shares.select(
        "page_id", best(F.col("shares")).alias("lang"), F.array_max("shares").alias("confidence"),
        F.when(~no_text, best(F.col("votes"))).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), "host",
    )
