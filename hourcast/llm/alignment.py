"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers encode the whole text.  Where a token of either starts with a space at the
same byte, the tokens before it end together; these anchors cut a document into short windows
of token ids.  The same windows occur again and again, so each worker aligns a window once and
remembers it by its ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourcast.llm.bytelevel import byte_level
from hourcast.llm.text import for_python_workers, whole
from hourcast.llm.token_counts import read_file

#: Windows that a worker remembers, and the longest that it does, in bytes of ids.
KNOWN_WINDOWS, KNOWN_BYTES = 500_000, 256
#: Bytes of aligned tokens that are handed on at once.
BYTES_AT_ONCE = 8 << 20


class PieceModel:
    """A SentencePiece model and the bytes of its pieces: a space for U+2581, one byte for ``<0xHH>``."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


#: Marks the ids of the second tokenizer where both lie in one array.
OTHER = np.uint32(1 << 31)


def _shared(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists of numbers (of which there are some) where both hold the same one."""
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    same = other[at] == one
    return np.flatnonzero(same), at[same]


def _by_turns(a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> np.ndarray:
    """The first part of ``a``, the first part of ``b``, the second part of ``a`` and so on."""
    ends_a, ends_b = np.append(starts_a[1:], len(a)), np.append(starts_b[1:], len(b))
    out = np.empty(len(a) + len(b), a.dtype)
    out[np.arange(len(a)) + np.repeat(starts_b, ends_a - starts_a)] = a
    out[np.arange(len(b)) + np.repeat(ends_a, ends_b - starts_b)] = b
    return out


class Aligner:
    """Alignments of windows by their ids, each worked out when it is first met.

    A window's value is its groups as text and its links as packed numbers.
    """

    def __init__(self, one: dict[int, bytes], other: dict[int, bytes]):
        self._known: dict[bytes, tuple[str, bytes]] = {}
        self._sizes = [self._table(t, len) for t in (one, other)]
        self._spaced = [self._table(t, lambda x: x[:1] == b" ") > 0 for t in (one, other)]
        # An id as text after a comma, at the start of a group, between A and B, at the start of a window.
        self._ids = max(map(len, self._sizes))
        self._names = [f"{mark}{i}" for mark in ",;|\n" for i in range(self._ids)]

    @staticmethod
    def _table(tokens: dict[int, bytes], value) -> np.ndarray:
        table = np.zeros(max(tokens) + 1, np.int64)
        table[list(tokens)] = [value(t) for t in tokens.values()]
        return table

    def _learn(self, windows: list[bytes]) -> None:
        """Align these windows, all in one go: laid end to end, both tokenizers still spell the same."""
        ids = np.frombuffer(b"".join(windows), "<u4")
        a, b = ids[ids < OTHER].astype(np.int64), ids[ids >= OTHER].astype(np.int64) - int(OTHER)
        last_a, last_b = _shared(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]))
        links = (a[last_a] << 32 | b[last_b]).tobytes()
        first_a, first_b = (np.append(0, last[:-1] + 1) for last in (last_a, last_b))
        # The last id of a window belongs to B; those of A before it tell where the next one starts.
        ends = np.cumsum(ids < OTHER)[np.cumsum([len(w) // 4 for w in windows]) - 1]
        a[first_a] += self._ids
        a[np.append(0, ends[:-1])] += 2 * self._ids
        b[first_b] += 2 * self._ids
        text = "".join(map(self._names.__getitem__, _by_turns(a, b, first_a, first_b).tolist()))
        cuts = [0, *(8 * np.searchsorted(last_a, ends)).tolist()]
        self._known.update(zip(windows, zip(text[1:].split("\n"), (links[i:k] for i, k in pairwise(cuts)))))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[str, bytes]:
        """Groups and links of two lists of ids that stand for the same bytes, a space first."""
        spaced, starts = [], []
        for ids, sizes, marked in zip((a, b), self._sizes, self._spaced):
            size = sizes[ids]
            spaced.append(np.flatnonzero(marked[ids]))
            starts.append((np.cumsum(size) - size)[spaced[-1]])
        cuts = [at[same] for at, same in zip(spaced, _shared(*starts))]
        ids = _by_turns(a, b | OTHER, *cuts).tobytes()
        windows = [ids[i:k] for i, k in pairwise([*(4 * (cuts[0] + cuts[1])).tolist(), len(ids)])]
        new = set(windows).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WINDOWS:
            self._known.clear()
            new = set(windows)
        if new:
            self._learn(list(new))
        found = [self._known[w] for w in windows]
        for window in new:
            if len(window) > KNOWN_BYTES:
                del self._known[window]
        return ";".join([groups for groups, _ in found]), b"".join([links for _, links in found])


@lru_cache(maxsize=1)
def _tools(definition: str, model: bytes) -> tuple:
    """Both tokenizers and their aligner; a worker keeps them, and the windows it knows, from task to task."""
    a, b = byte_level(definition), piece_model(model)
    return a, b, Aligner(a.tokens, dict(enumerate(b.tokens)))


_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64()))])


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece model (B) fall together in each text.

    A row of ``documents`` gives ``doc_id``, its numbers of tokens ``n_a`` and ``n_b``, its
    ``groups`` and its ``links``.  Groups are the shortest runs of tokens that end together,
    written ``a1,a2|b1;a3|b2,b3`` in ids.  A link is a pair of tokens that end together: A's id
    times 2**32 plus B's.  Both see a space before the text and take special tokens as plain text.

    Texts that are NULL or empty, or that a tokenizer changes (so that its tokens don't spell
    the text), have no tokens.  Repeated rows are kept.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    with open(piece_path, "rb") as f:
        shared = spark.sparkContext.broadcast((read_file(byte_level_path), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_model, b_model, aligner = _tools(*shared.value)
        b_bytes = b_model.tokens
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, b = (doc_id, 0, 0, "", b""), b_model.encode(text) if text else []
                # A spells every text; B may have changed it.
                if b and b"".join([b_bytes[i] for i in b]) == b" " + text.encode():
                    a = np.array(a_model.ordinary(" " + text), "<u4")
                    found = (doc_id, len(a), len(b), *aligner.align(a, np.array(b, "<u4")))
                rows.append(found)
                held += len(found[3]) + len(found[4])
                if held >= BYTES_AT_ONCE:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))
    return texts.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, links = zip(*rows)
    ends = np.cumsum([0, *(len(x) // 8 for x in links)])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), "<i8")))
    return pa.RecordBatch.from_arrays([*(pa.array(c, f.type) for c, f in zip(columns, _ALIGNED)), lists], schema=_ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link``, its ``count`` over all documents, and whether that is the ``best`` of its B token.

    Of two tokens that end together one is the end of the other, so there are no more different
    links than the tokens of both vocabularies have bytes: some hundred thousand, in any corpus.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    same_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    return counted.withColumn("best", F.col("count") == F.max("count").over(same_b))


def weigh_links(links: Column, counted: DataFrame) -> Column:
    """``count_sum`` and ``n_best`` of a document's links, by a table made by ``count_links``."""
    table = counted.toPandas().sort_values("link")
    shared = counted.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("link", "count", "best")])

    @F.pandas_udf("count_sum long, n_best long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        link, count, best = shared.value
        for lists in batches:
            at = [np.searchsorted(link, x) for x in lists]
            yield pd.DataFrame({"count_sum": [int(count[i].sum()) for i in at], "n_best": [int(best[i].sum()) for i in at]}, dtype="int64")

    return weigh(links)
