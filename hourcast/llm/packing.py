"""Packs documents into training sequences, neighbours in content next to each other.

Each text becomes a vector of hashed four-byte grams, a fixed random projection takes it to a
few dimensions, and its place on a Hilbert curve through them is the sort key.  Documents are
range-sorted by that key and laid end to end along the curve, so a sequence holds documents
that resemble each other.  Nothing but the sorted texts is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.bytelevel import byte_level
from hourcast.llm.text import for_python_workers, whole
from hourcast.llm.token_counts import read_file

#: Buckets of the hashed vectors, dimensions they are projected to, and bits of the curve in each.
BUCKETS, DIMENSIONS, BITS = 1 << 12, 4, 15
#: Bytes of text that are hashed at once.
HASHED_BYTES = 4 << 20
#: Tokens of a sequence, and the id that ends each document.
SEQUENCE, END_ID = 2_048, 1
#: Ids handed on at once.
PIECES_AT_ONCE = 1_000_000


def _projection() -> np.ndarray:
    """One fixed direction in the few dimensions for each bucket."""
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def project(texts: list[bytes], directions: np.ndarray) -> np.ndarray:
    """The projected vector of each text, its coordinates near -1 to 1; zero below four bytes."""
    data, ends = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(t) for t in texts])
    counts = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for at in range(0, len(data) - 3, HASHED_BYTES):
        part = data[at : at + HASHED_BYTES + 3].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        bucket = ((grams * np.uint32(2_654_435_761)) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64)
        for i in range(np.searchsorted(ends, at, side="right"), len(texts)):
            first = ends[i] - len(texts[i]) - at
            if first >= len(bucket):
                break
            counts[i] += np.bincount(bucket[max(first, 0) : max(ends[i] - 3 - at, 0)], minlength=BUCKETS)
    # Square roots keep frequent grams from outweighing all others; rows then get length 1.
    vectors = np.sqrt(counts)
    return vectors @ directions / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1) / 4


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (whole numbers below ``2 ** bits``, a row each) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # From the coarsest bit to the finest: undo the turns and flips of the curve's sub-cubes.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            flip = (x[i] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_key(text: Column) -> Column:
    """A text's place on the curve; texts below four bytes share one place."""

    @F.pandas_udf("long")
    def key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        directions, half = _projection(), 1 << (BITS - 1)
        for texts in batches:
            found, some, size = [], [], 0
            for text in texts:
                some.append(text.encode())
                size += len(some[-1]) + BUCKETS
                if size >= HASHED_BYTES:
                    found.append(project(some, directions))
                    some, size = [], 0
            if some:
                found.append(project(some, directions))
            points = np.clip((np.concatenate(found) + 1) * half, 0, 2 * half - 1) if found else np.zeros((0, DIMENSIONS))
            yield pd.Series(hilbert_keys(points))

    return key(whole(text))


def _cut(parts: list[tuple], sizes: list[int], number: int) -> Iterator[tuple]:
    """Lay parts of documents end to end in sequences of these sizes, numbered from ``number``."""
    offset, sizes = 0, list(reversed(sizes))
    for doc_id, start, ids, total in parts:
        while len(ids):
            taken = ids[: sizes[-1] - offset]
            yield doc_id, start, taken, total, number, offset
            start, ids, offset = start + len(taken), ids[len(taken) :], offset + len(taken)
            if offset == sizes[-1]:
                sizes.pop()
                number, offset = number + 1, 0


def in_sequences(documents: Iterator[tuple[int | None, np.ndarray]], size: int, number: int) -> Iterator[tuple]:
    """Pieces of documents in sequences of ``size`` ids: doc_id, start, ids, document's ids, sequence, offset.

    The last ids, too few for a whole sequence, go to shorter ones whose sizes are powers of
    two, so that none needs padding.
    """
    waiting, filled = [], 0
    for doc_id, ids in documents:
        at = 0
        while at < len(ids):
            taken = ids[at : at + size - filled]
            waiting.append((doc_id, at, taken, len(ids)))
            at, filled = at + len(taken), filled + len(taken)
            if filled == size:
                yield from _cut(waiting, [size], number)
                waiting, filled, number = [], 0, number + 1
    yield from _cut(waiting, [1 << k for k in reversed(range(filled.bit_length())) if filled >> k & 1], number)


_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in sequences of ``size`` tokens along the curve.

    A row is a piece: ``doc_id``, ``start`` (ids of its document before it), ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Each document ends with ``end_id``, so a NULL or empty text has that one id.  All sequences
    are full but for a few in each partition, whose sizes are smaller powers of two.  Documents
    are cut only where a sequence is full.  Copies lie side by side; a large group of copies is
    spread over several partitions by a hash of the row.  An empty table has no pieces.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    definition = spark.sparkContext.broadcast(read_file(tokenizer_path))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level(definition.value)

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc_id, np.array([*tokenizer.encode(text.as_py()), end_id], dtype="<u4")

        rows, held = [], 0
        for doc_id, start, ids, total, sequence, offset in in_sequences(encoded(), size, TaskContext.get().partitionId() << 40):
            rows.append((doc_id, start, ids.tobytes(), total, sequence, offset))
            held += len(ids)
            if held >= PIECES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))
    keyed = texts.select("doc_id", "text", curve_key(F.col("text")).alias("key"), F.xxhash64("doc_id", "text").alias("tie"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    along = keyed.repartitionByRange(tasks, "key", "tie").sortWithinPartitions("key", "tie", "doc_id").select("doc_id", "text")
    return along.mapInArrow(lay, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
