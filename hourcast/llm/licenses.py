"""Licences of files: their own notice by text similarity, else the nearest directory's.

A file about as long as a licence is compared with the full texts of licences as a whole.  In
others, passages that speak of a licence are compared with usual notices.  Both take the cosine
of TF-IDF weights; between licences that are almost as similar, the words that tell them apart
decide.  A file without a notice of its own inherits from the licence file in the nearest
directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import for_python_workers, rows_out, spaced, whole
from hourcast.session import materialize, run_dir

#: Lowest cosine at which a passage counts as a licence's notice, and a whole file as its text.
THRESHOLD, WHOLE_THRESHOLD = 0.6, 0.9

#: Licences whose cosines differ by less are told apart by the words in which they differ.
CLOSE = 0.15

#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

#: What licences are called in notices, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "BSL-1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal License", "CC0 1.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "Unlicense": ("Unlicense",),
}

#: Sentences that name a licence.
SENTENCES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This program is distributed under the terms of the {}.",
    "SPDX-License-Identifier: {}",
)

_FREE_SOFTWARE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Usual notices at the top of files that say more than the licence's name.
NOTICES = {
    "AGPL-3.0": _FREE_SOFTWARE.format("program", "Affero General Public License", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": _FREE_SOFTWARE.format("program", "General Public License", "2"),
    "GPL-3.0": _FREE_SOFTWARE.format("program", "General Public License", "3"),
    "LGPL-2.1": _FREE_SOFTWARE.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _FREE_SOFTWARE.format("library", "Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

#: Full texts of up to so many words also stand at the top of source files.
SHORT_WORDS = 400

_HINT = re.compile(r"licen[sc]e|permission (?:is hereby|to use)|redistribut|free software|source code form|unencumbered", re.I)
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"\bv(?:ersion|\.)? ?(?=[0-9])|(?<=[0-9])\.0\b|(?<=gpl)v?(?=[0-9])")


class Template(NamedTuple):
    """A text to compare with: how often it says each word, and the words that a passage can't lack."""

    license: str
    counts: Counter
    needed: frozenset = frozenset()


def words(text: str) -> list[str]:
    """Lower-case words and numbers; ``v2``, ``version 2`` and ``2.0`` are the same number."""
    return _WORD.findall(_VERSION.sub(lambda m: "" if m[0] == ".0" else " ", text.lower().replace("licence", "license")))


def full_texts() -> list[Template]:
    """The full texts of licences that come with the library."""
    texts = {f.stem: f.read_text(encoding="utf-8") for f in Path(__file__).with_name("license_texts").glob("*.txt")}
    # The Affero licence is the GPL under its own name but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)(?<!affero )general\s+public", "Affero General Public", texts["GPL-3.0"])
    return [Template(name, Counter(words(text))) for name, text in sorted(texts.items())]


def notices(texts: list[Template]) -> list[Template]:
    """Sentences with a licence's name, usual notices, and the full texts that are short."""
    common = set(words(" ".join(SENTENCES)))
    named = [
        Template(spdx, Counter(words(sentence.format(name))), frozenset(words(name)) - common)
        for spdx, names in NAMES.items() for name in names for sentence in SENTENCES
    ]
    return named + [Template(spdx, Counter(words(t))) for spdx, t in NOTICES.items()] + [t for t in texts if t.counts.total() <= SHORT_WORDS]


def term_weights(files: DataFrame, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency, over all files, of each word in the templates."""
    vocabulary = sorted({w for t in templates for w in t.counts})
    terms = F.split(F.lower(spaced(F.col("text"))), r"[^a-z0-9.]+|\.(?![0-9])")
    said = files.select(F.explode(F.array_intersect(terms, F.split(F.lit(" ".join(vocabulary)), " "))).alias("word")).groupBy("word").count()
    counts = {r[0]: r[1] for r in said.collect()}  # a row for each template word at most
    n = files.count()
    return {w: 1.0 + math.log((1 + n) / (1 + counts.get(w, 0))) for w in vocabulary}


class Matcher:
    """Finds the licence that a text is, or that a passage of it speaks of."""

    def __init__(self, texts: list[Template], weights: dict[str, float]):
        self._weights, self._other = weights, max(weights.values(), default=1.0)
        self._texts, self._notices = (sorted(map(self._weigh, some), key=lambda x: x[0]) for some in (texts, notices(texts)))

    def _weigh(self, template: Template) -> tuple[int, list[tuple[str, float]], Template]:
        """A template's length in words, and what each word of a passage adds to the cosine with it."""
        norm = math.sqrt(sum((n * self._weights[w]) ** 2 for w, n in template.counts.items()))
        return template.counts.total(), [(w, n * self._weights[w] ** 2 / norm) for w, n in template.counts.items()], template

    def _choose(self, found: list[tuple[float, Counter, Template]]) -> tuple[str | None, float]:
        """Of the most similar templates, the one whose telling words occur as often as it says."""
        top = max((cosine for cosine, _, _ in found), default=0.0)
        close = [f for f in found if f[0] > top - CLOSE]
        if len({t.license for _, _, t in close}) > 1:
            said = [t.counts for _, _, t in close]
            telling = {w for counts in said for w in counts if len({c[w] for c in said}) > 1}
            amiss = lambda own, t: sum(abs(own[w] - t.counts[w]) * self._weights[w] for w in telling)
            close = [min(close, key=lambda f: (amiss(f[1], f[2]), -f[0], f[2].license))]
        return max(((t.license, cosine) for cosine, _, t in close), key=lambda x: x[1], default=(None, 0.0))

    def _compare(self, said: list[str], templates: list, least: float, as_long: bool) -> tuple[str | None, float]:
        """The best template for the start of these words, as many of them as the template has, or for all."""
        own, square, at, found, present = defaultdict(int), 0.0, 0, [], set(said)
        for size, adds, template in templates:
            if not template.needed <= present:
                continue
            for word in said[at:] if not as_long else said[at:size]:
                weight = self._weights.get(word, self._other)
                square += weight * weight * (2 * own[word] + 1)
                own[word] += 1
            at = max(at, size) if as_long else len(said)
            cosine = sum([add * own[w] for w, add in adds if w in own]) / math.sqrt(square or 1.0)
            if cosine >= least and all(w in own for w in template.needed):
                found.append((cosine, Counter(own), template))
        return self._choose(found)

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence and the cosine; None and 0 if nothing in the text is similar enough."""
        if not _HINT.search(text):
            return None, 0.0
        said = words(text)
        as_long = [t for t in self._texts if t[0] <= 2 * len(said) and len(said) <= 2 * t[0]]
        best, seen, longest = self._compare(said, as_long, WHOLE_THRESHOLD, False), set(), self._notices[-1][0]
        if best[0]:
            return best
        for hint in _HINT.finditer(text):
            # A passage begins with the line or sentence of the hint.
            start = max(hint.start() - 300, 0)
            start = max(start, text.rfind("\n", start, hint.start()) + 1, text.rfind(". ", start, hint.start()) + 1)
            if start not in seen:
                seen.add(start)
                best = max(best, self._compare(words(text[start : start + 12 * longest])[:longest], self._notices, THRESHOLD, True), key=lambda x: x[1])
        return best


def directory(path: Column) -> Column:
    """Directory of a path without a slash at its end; empty for the top."""
    return F.regexp_replace(whole(path), r"/?[^/]*$", "")


def scan(files: DataFrame) -> DataFrame:
    """``file`` (the input row), ``license``, ``similarity``, ``origin`` and ``origin_dir``.

    ``files`` has ``path`` and ``text``.  ``origin`` is ``own`` for a notice in the file itself,
    ``inherited`` for that of the nearest directory with a licence file, else ``none`` with a
    NULL licence.  If a directory has several licence files, the most similar one counts, then
    the first by name.  A NULL path belongs to the top directory; NULL text has no notice.
    """
    spark = files.sparkSession
    for_python_workers(spark)
    texts = full_texts()
    shared = spark.sparkContext.broadcast(Matcher(texts, term_weights(files, texts + notices(texts))))

    @F.pandas_udf("license string, similarity double")
    def notice(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.best(t) for t in texts]
            yield rows_out(license=[n for n, _ in found], similarity=[s for _, s in found])

    row = F.struct(*[F.col(f"`{c}`") for c in files.columns])
    found = files.select(row.alias("file"), directory(F.col("path")).alias("dir"), notice(whole(F.col("text"))).alias("n"))
    own = F.col("n.license").isNotNull()

    speaking = files.where(F.col("path").rlike(LICENCE_FILE)).select("path", directory(F.col("path")).alias("dir"), notice(whole(F.col("text"))).alias("n"))
    best_of_dir = speaking.where(own).groupBy("dir").agg(F.min(F.struct((-F.col("n.similarity")).alias("s"), "path", F.col("n.license").alias("license"))).alias("b"))
    of_dir = materialize(best_of_dir.select("dir", "b.license"), f"{run_dir(spark, 'licenses')}/directories")

    # Each directory meets its ancestors once, however many files it holds.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("up")))
    ancestors = files.select(directory(F.col("path")).alias("dir")).distinct().select("dir", F.explode(F.array_distinct(above)).alias("a"))
    nearest = (
        ancestors.select("dir", "a.depth", "a.up").join(of_dir.withColumnRenamed("dir", "up"), "up")
        .groupBy("dir").agg(F.max(F.struct("depth", "up", "license")).alias("near"))
    )
    joined = found.join(nearest, "dir", "left")
    return joined.select(
        "file",
        F.when(own, F.col("n.license")).otherwise(F.col("near.license")).alias("license"),
        F.when(own, F.col("n.similarity")).alias("similarity"),
        F.when(own, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(own, F.col("dir")).otherwise(F.col("near.up")).alias("origin_dir"),
    )
