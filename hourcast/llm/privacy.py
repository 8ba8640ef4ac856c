"""Personal data in texts, and the terms that would give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Removing them is not
enough when a word of the text names the same person: such a word tells which address stood
there.  How much a term reveals is estimated from the corpus: of the texts that have term ``t``,
the share ``p(e | t)`` holds entity ``e``, so ``-log2 p(e | t)`` bits are missing to name it.
That doesn't depend on the size of the corpus.  As few meetings may be chance, a term met in
``k`` different texts of the entity reveals ``1 - 2 ** -k`` at most.  Terms above a first
threshold (one missing bit) are replaced by a general word, those above a second one are removed.
A term that met its entity in one text only is hidden there and nowhere else.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import content_key, for_python_workers, spaced, whole
from hourcast.session import materialize, run_dir

KINDS = ("email", "ip", "card", "phone")

#: Share of a term's texts with the same entity from which it is generalised, and removed.
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.9
#: Places of terms handed on at once.
PLACES_AT_ONCE = 50_000
#: Bits that tell which terms can't be revealing, and how many of them a row holds.
SIEVE_BITS, ROW_BITS = 1 << 25, 1 << 15
#: Words whose bit a task keeps at hand.
CACHED_WORDS = 200_000

#: A match can only begin where a run of local-part characters or digits begins, or where the
#: last match ended, so the look-behinds change no match and keep long runs linear.
_LOCAL = "A-Za-z0-9._%+-"
_EMAIL = re.compile(rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield match.span()
        at = text.find("@", max(at + 1, end))


_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal data, by start, then in the order of ``KINDS``.

    Matches of one kind don't overlap; a match that fails its check is dropped as a whole.
    """
    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def without_personal(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with personal data turned into zeros, so that all other words keep their places."""
    parts, done = [], 0
    for start, end, _ in spans:
        if end > done:
            parts += [text[done : max(done, start)], "0" * (end - max(done, start))]
            done = end
    return "".join(parts) + text[done:]


def terms_of(text: str, spans: list[tuple[int, int, str]]) -> list[str]:
    """The different terms of a text, outside its personal data."""
    return sorted({t.lower() for t in _TERM.findall(without_personal(text, spans))})


_FOUND = "spans array<struct<start:int,end:int,kind:string>>, entities array<string>, terms array<string>"


def find_personal(text: Column) -> Column:
    """A struct with the base spans of a text, its ``entities`` and, if it has any, its ``terms``."""

    @F.pandas_udf(_FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [personal_spans(t) for t in texts]
            yield pd.DataFrame({
                "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans],
                "entities": [sorted({t[a:b] for a, b, _ in s}) for t, s in zip(texts, spans)],
                "terms": [terms_of(t, s) if s else [] for t, s in zip(texts, spans)],
            })

    return found(whole(text))


def _term_counts(documents: DataFrame) -> DataFrame:
    """``term`` and ``n_term``, the number of texts that have it."""

    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([terms_of(t, personal_spans(t)) for t in texts], dtype=object)

    return documents.select(F.explode(terms(whole(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))


def revealing_terms(documents: DataFrame, found: DataFrame, folder: str, least: float) -> DataFrame:
    """``term`` and ``reveals``, from ``least``, with the ``content`` of the only text to hide it in, or NULL for all.

    ``found`` has ``content``, ``entities`` and ``terms`` for every document.  Copies count as
    often as they occur in shares, but as one text where a term met an entity.
    """
    speaking = found.where(F.size("entities") > 0).groupBy("content").agg(
        F.first("entities").alias("entities"), F.first("terms").alias("terms"), F.count("*").alias("copies")
    )
    speaking = materialize(speaking, f"{folder}/speaking")
    if speaking.isEmpty():
        return documents.sparkSession.createDataFrame([], "term string, content string, reveals double")
    entities = speaking.select("content", "copies", F.explode("entities").alias("entity")).withColumn("entity", F.sha2("entity", 256))
    entities = entities.join(entities.groupBy("entity").agg(F.sum("copies").alias("n_entity")), "entity")
    # Term and entity share at most all texts of the entity.  That alone rules out common words,
    # before any pair is made.
    terms = speaking.select("content", F.explode("terms").alias("term")).join(_term_counts(documents), "term")
    likely = terms.join(entities, (terms["content"] == entities["content"]) & (F.col("n_entity") >= least * F.col("n_term")))
    pairs = likely.groupBy("entity", "term", "n_term").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("both"), F.min(terms["content"]).alias("content")
    )
    reveals = F.least(F.col("both") / F.col("n_term"), 1 - F.pow(F.lit(2.0), -F.col("texts")))
    hidden = pairs.select("term", F.when(F.col("texts") == 1, F.col("content")).alias("content"), reveals.alias("reveals"))
    return hidden.where(F.col("reveals") >= least).groupBy("term", "content").agg(F.max("reveals").alias("reveals"))


def _sieve(terms: DataFrame) -> bytes:
    """A bit for each hash value, set if one of the terms has it."""
    bit = F.crc32("term") % SIEVE_BITS
    rows = terms.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits")).collect()
    sieve = bytearray(SIEVE_BITS // 8)
    for r in rows:
        sieve[r.row * ROW_BITS // 8 : (r.row + 1) * ROW_BITS // 8] = r.bits
    return bytes(sieve)


def _term_places(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``content``, ``term``, ``start`` and ``end`` wherever one of ``terms`` occurs; a few others slip through."""
    shared = documents.sparkSession.sparkContext.broadcast(_sieve(terms))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = shared.value

        @lru_cache(maxsize=CACHED_WORDS)
        def may_reveal(word: str) -> int:
            bit = zlib.crc32(word.lower().encode()) % SIEVE_BITS
            return sieve[bit >> 3] >> (bit & 7) & 1

        for batch in batches:
            for content, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                found = [m for m in _TERM.finditer(without_personal(text, personal_spans(text))) if may_reveal(m[0])]
                for i in range(0, len(found), PLACES_AT_ONCE):
                    some = found[i : i + PLACES_AT_ONCE]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([content.as_py()] * len(some), pa.string()), pa.array([m[0].lower() for m in some], pa.string()),
                        pa.array([m.start() for m in some], pa.int32()), pa.array([m.end() for m in some], pa.int32()),
                    ], names=["content", "term", "start", "end"])

    texts = documents.select(content_key(F.col("text")).alias("content"), whole(F.col("text")).alias("text"))
    return texts.mapInArrow(places, "content string, term string, start int, end int")


def find_disclosures(documents: DataFrame, generalise_from: float = GENERALISE_FROM) -> DataFrame:
    """``doc_id``, ``content``, base ``spans`` and ``terms`` for each row of ``documents``.

    ``terms`` holds ``start``, ``end`` and ``reveals`` of revealing terms; NULL if none.  Those that
    met an entity in several texts are found wherever they occur, also in texts without personal data.  ``content`` is a key that equal texts
    share.  NULL texts count as empty and have no spans.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    folder = run_dir(spark, "disclosures")
    found = documents.select("doc_id", content_key(F.col("text")).alias("content"), find_personal(F.col("text")).alias("f"))
    found = materialize(found.select("doc_id", "content", "f.*"), f"{folder}/found")
    telling = materialize(revealing_terms(documents, found, folder, generalise_from), f"{folder}/telling")
    terms = (
        _term_places(documents, telling).join(telling.withColumnRenamed("content", "only"), "term")
        .where("only is null or only = content")
        .groupBy("content", "start", "end").agg(F.max("reveals").alias("reveals"))
        .groupBy("content").agg(F.sort_array(F.collect_list(F.struct("start", "end", "reveals"))).alias("terms"))
    )
    terms = materialize(terms, f"{folder}/terms")
    return found.select("doc_id", "content", "spans").join(terms, "content", "left")


def sanitise(documents: DataFrame, generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM) -> DataFrame:
    """``documents`` with personal data replaced in ``text``; other columns and rows stay.

    An e-mail address becomes ``<EMAIL>``, and so on by kind.  Of revealing terms the weaker
    become ``<TERM>`` and the stronger go.  A NULL text stays NULL.
    """
    terms = find_disclosures(documents, generalise_from).where("terms is not null").select("content", "terms").dropDuplicates(["content"])

    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, extra in batches:
            yield pd.Series([_replace(t, e, remove_from) for t, e in zip(texts, extra)], dtype=object)

    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    joined = documents.select(row, content_key(F.col("text")).alias("content")).join(terms, "content", "left")
    return joined.select(*[clean("doc.text", "terms").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns])


def _replace(text: str | None, terms, remove_from: float) -> str | None:
    if text is None:
        return None
    parts = [(a, b, f"<{k.upper()}>") for a, b, k in personal_spans(text)]
    parts += [(t["start"], t["end"], "" if t["reveals"] >= remove_from else "<TERM>") for t in (terms if terms is not None else [])]
    out, done = [], 0
    for start, end, put in sorted(parts):
        if start >= done:
            out += [text[done:start], put]
        done = max(done, end)
    return "".join(out) + text[done:]
