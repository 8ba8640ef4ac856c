"""Near-duplicates by SimHash fingerprints, linked through anchor points.

A 64-bit fingerprint is compared in two blocks of 31 bits.  Fingerprints that differ in
at most three bits differ in at most one bit on one of the blocks.  On 31 bits the Hamming
code is a perfect covering code: every value lies within one bit of exactly one code word.
The code words are the anchors.  Of two values one bit apart, each lies within two bits of
the other's anchor, so a fingerprint goes to its own anchor (covering radius 1) and to all
anchors within radius plus threshold, 2, and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.text import content_key, for_python_workers, let, whole
from hourcast.session import materialize, run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Bits of a block, a full code length of the Hamming code, and where the blocks start.
BLOCK_BITS = 31
BLOCK_STARTS = (0, 31)

#: Shingle hashes are counted in pieces of this length, which bounds memory for long texts.
_PIECE = 1 << 16


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _PIECE):
        piece = hashes[at : at + _PIECE]
        ones += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``content`` (a key that equal texts share) and ``fp`` for each row."""
    for_python_workers(documents.sparkSession)

    @F.pandas_udf("long")
    def fp(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, width) for x in texts], dtype="int64")

    return documents.select("doc_id", content_key(F.col("text")).alias("content"), fp(whole(F.col("text"))).alias("fp"))


def _block(fp: Column, start: int) -> Column:
    return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def syndrome(block: Column) -> Column:
    """Hamming syndrome of a 31-bit value: 0 for a code word, else the position (from 1) of the wrong bit.

    Bit ``k`` of the syndrome is the parity of all positions that have bit ``k`` set.
    """
    parts = []
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, BLOCK_BITS + 1) if p >> k & 1)
        parts.append(F.shiftleft(F.bit_count(block.bitwiseAND(F.lit(mask))) % 2, k))
    return parts[0] + parts[1] + parts[2] + parts[3] + parts[4]


def _flip(block: Column, position: Column) -> Column:
    """The block with the bit at ``position`` (from 1) changed; unchanged for position 0."""
    mask = F.when(position == 0, F.lit(0).cast("long")).otherwise(F.expr("1L") * F.pow(F.lit(2.0), position - 1).cast("long"))
    return block.bitwiseXOR(mask)


def own_anchor(block: Column) -> Column:
    """The one code word within one bit."""
    return _flip(block, syndrome(block))


def near_anchors(block: Column) -> Column:
    """All code words within two bits.

    A pair of flips at positions ``p`` and ``q`` reaches a code word when ``p XOR q`` equals
    the syndrome; position 0 stands for no flip.
    """

    def reached(s: Column) -> Column:
        position = F.sequence(F.lit(0), F.lit(BLOCK_BITS))
        once = F.filter(position, lambda p: p < p.bitwiseXOR(s))
        return F.when(s == 0, F.array(block)).otherwise(
            F.transform(once, lambda p: _flip(_flip(block, p), p.bitwiseXOR(s)))
        )

    return let(syndrome(block), reached)


def linked_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src`` > ``dst`` between distinct fingerprints ``fp`` at most ``max_bits`` apart.

    Every fingerprint is linked to the smallest partner found at each anchor it is sent to.
    The join is a merge join: each fingerprint goes to dozens of anchors, which Spark's size
    estimates leave out, so it would broadcast the longer side through the driver.
    """
    if max_bits > 3:
        raise ValueError("two blocks with one-bit anchors find partners up to three bits apart")
    blocks = F.array(*[F.struct(F.lit(i).alias("part"), _block(F.col("fp"), s).alias("bits")) for i, s in enumerate(BLOCK_STARTS)])
    parts = fps.select("fp", F.explode(blocks).alias("b"))
    home = parts.select(F.col("fp").alias("dst"), "b.part", own_anchor(F.col("b.bits")).alias("anchor"))
    sent = parts.select(F.col("fp").alias("src"), "b.part", F.explode(near_anchors(F.col("b.bits"))).alias("anchor"))
    close = (F.col("dst") < F.col("src")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return home.join(sent.hint("merge"), ["part", "anchor"]).where(close).select("src", "dst").distinct()


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``content``, ``fp``, ``component`` and ``component_id`` for each row of ``documents``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links, and ``component`` names the group also where
    ids repeat.  NULL and empty texts have fingerprint 0
    and link like any other.  Rows with a NULL ``doc_id`` take part; a component of only such
    rows has a NULL id.  Repeated rows stay as they are.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near_duplicates")
    rows = materialize(fingerprints(documents, width), f"{folder}/fingerprints")
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    groups = connected_components(linked_fingerprints(distinct, max_bits), f"{folder}/components")
    named = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(ids, "component").select("fp", "component", "component_id")
    return rows.join(by_fp, "fp").select("doc_id", "content", "fp", "component", "component_id")


def one_of_each(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates, with its columns unchanged.

    The row with the smallest ``doc_id`` stays (NULL ids last, then by content).
    """
    groups = near_duplicates(documents, width, max_bits)
    chosen = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")).alias("first")
    )
    keep = chosen.select(F.col("first.doc_id").alias("keep_id"), F.col("first.content").alias("keep_content"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    kept = documents.select(row, F.col("doc_id").alias("id"), content_key(F.col("text")).alias("content")).join(
        keep.hint("merge"), F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("content") == F.col("keep_content")), "left_semi"
    )
    return kept.dropDuplicates(["id", "content"]).select("doc.*")
