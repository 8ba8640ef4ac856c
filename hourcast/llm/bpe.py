"""Byte-level BPE over a corpus: repeated words are encoded together, ids return to their places.

Texts are cut into words whose tokens don't depend on their neighbours.  A block of
documents keeps the order of its words as packed numbers into the block's own word list;
only the word lists travel.  They are dealt out by a hash of the word, so that all copies
of a word meet in one task, which remembers the ids of short words up to a bound, and the ids
are joined back to their blocks.  The blocks lie in a bucketed table and are not shuffled again.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.pieces import PieceCache, pieces
from hourcast.llm.text import for_python_workers, whole
from hourcast.session import run_dir

#: How the vocabularies' texts are split before merging: contractions, letters, digits, signs, space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text in a block, and ids handed on at once.
BLOCK_CHARS, IDS_AT_ONCE = 8_000_000, 2_000_000
#: Word lists are dealt to so many tasks at most.
MOST_PARTS = 4_096
#: Words whose ids a task keeps in memory; it starts over when full.
CACHED_WORDS = 200_000


def read_ranks(path: str) -> bytes:
    """A rank file, read where the job is started; workers get its content."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=vocabulary(ranks), special_tokens={})


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, their low bytes first, then the next bytes: this compresses well."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def _block(number: int, doc_ids: list, places: list, codes: list[np.ndarray], words: dict, parts: int) -> dict:
    """One block: documents, their words as codes (frequent ones first) and the words by part."""
    seen = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
    order = np.argsort(-np.bincount(seen, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), dtype=np.uint32)
    rank[order] = np.arange(len(words), dtype=np.uint32)
    in_order = np.array(list(words), dtype=object)[order]
    owner = np.fromiter((xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % parts for w in in_order), dtype=np.uint32, count=len(words))
    lists: list[list[bytes]] = [[] for _ in range(parts)]
    for word, part in zip(in_order, owner):
        lists[part].append(word.encode("utf-8", "surrogatepass"))
    return {
        "block": number, "doc_ids": doc_ids, "places": places, "n_words": [len(c) for c in codes], "codes": _pack(rank[seen]), "owner": _pack(owner),
        # 0xFF is not part of any UTF-8 text.
        "lists": [zstandard.compress(b"\xff".join(x), 3) if x else None for x in lists],
    }


_BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
    ("codes", pa.binary()), ("owner", pa.binary()), ("lists", pa.list_(pa.binary())),
])


def _word_blocks(documents: DataFrame, place: Column, parts: int, block_chars: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, places, codes, words, chars = [], [], [], _Codes(), 0
        for batch in batches:
            for doc_id, text, at in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                first, *rest = pieces(text)
                # Later words start with a visible character and stand for themselves after a
                # space; a line break in front marks a text's first word, which has none.
                codes.append(np.fromiter(map(words.__getitem__, ["\n" + first, *rest]), dtype=np.uint32))
                doc_ids.append(doc_id)
                places.append(at)
                chars += len(text)
                if chars >= block_chars:
                    yield pa.RecordBatch.from_pylist([_block(number, doc_ids, places, codes, words, parts)], schema=_BLOCK)
                    number, doc_ids, places, codes, words, chars = number + 1, [], [], [], _Codes(), 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(number, doc_ids, places, codes, words, parts)], schema=_BLOCK)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"), place.cast("long").alias("place"))
    return texts.mapInArrow(cut, "block long, doc_ids array<long>, places array<long>, n_words array<int>, codes binary, owner binary, lists array<binary>")


def encode(documents: DataFrame, ranks_path: str, pattern: str = PATTERN, block_chars: int = BLOCK_CHARS, place: Column | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, for each row of ``documents``.

    Ids are those of the rank file with the given split pattern, without special tokens.  NULL
    and empty texts have no ids.  Repeated rows and NULL ``doc_id`` are kept as they are.
    Rows come out in any order; a whole number given as ``place`` is returned in a column of that name.
    """
    spark = documents.sparkSession
    for_python_workers(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = min(tasks, MOST_PARTS)

    # A table in buckets of the block number: the join below leaves it where it is.
    name = f"word_blocks_{uuid.uuid4().hex}"
    blocks = _word_blocks(documents, F.lit(None) if place is None else place, parts, block_chars)
    blocks.write.bucketBy(tasks, "block").option("path", f"{run_dir(spark, 'word_blocks')}/blocks").format("parquet").saveAsTable(name)
    blocks = spark.table(name)

    def encode_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(ranks.value, pattern)

        def ids_of(word: str) -> bytes:
            return np.array(bpe.encode_ordinary(word[1:] if word[0] == "\n" else " " + word), dtype="<u4").tobytes()

        known = PieceCache(ids_of, most=CACHED_WORDS)
        for lists in batches:
            out = []
            for block, part, packed in zip(lists["block"], lists["part"], lists["words"]):
                words = zstandard.decompress(packed).split(b"\xff")
                ids = [known[w.decode("utf-8", "surrogatepass")] for w in words]
                out.append((block, part, _pack(np.array([len(x) // 4 for x in ids])), _pack(np.frombuffer(b"".join(ids), dtype="<u4"))))
            yield pd.DataFrame(out, columns=["block", "part", "sizes", "ids"])

    lists = blocks.select("block", F.posexplode("lists").alias("part", "words")).where("words is not null")
    encoded = lists.repartitionById(parts, F.col("part")).mapInPandas(encode_lists, "block long, part int, sizes binary, ids binary")
    by_block = encoded.groupBy("block").agg(F.collect_list(F.struct("part", "sizes", "ids")).alias("encoded"))

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _documents({n: batch.column(n)[i].as_py() for n in batch.schema.names})

    joined = blocks.select("block", "doc_ids", "places", "n_words", "codes", "owner").join(by_block.hint("shuffle_hash"), "block")
    documents_out = joined.mapInArrow(reassemble, "doc_id long, ids array<int>, place long")
    return documents_out.drop("place") if place is None else documents_out


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` for each pair, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _documents(block: dict) -> Iterator[pa.RecordBatch]:
    """The documents of a block with their ids, from its codes and its encoded word lists."""
    owner = _unpack(block["owner"])
    sizes, starts, flat, at = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64), [], 0
    for part in block["encoded"]:
        mine, n = np.flatnonzero(owner == part["part"]), _unpack(part["sizes"]).astype(np.int64)
        sizes[mine], starts[mine] = n, at + np.cumsum(n) - n
        flat.append(_unpack(part["ids"]))
        at += len(flat[-1])
    flat = np.concatenate(flat).astype(np.int32)
    codes, ends = _unpack(block["codes"]), np.cumsum(block["n_words"])
    first, word = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, word + IDS_AT_ONCE // 4, side="right")))
        used = codes[word : ends[last - 1]]
        ids = _gather(flat, starts[used], sizes[used])
        total = np.concatenate([[0], np.cumsum(sizes[used])])
        cuts = total[np.concatenate([[0], ends[first:last] - word])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block["doc_ids"][first:last], pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())), pa.array(block["places"][first:last], pa.int64())],
            names=["doc_id", "ids", "place"],
        )
        first, word = last, int(ends[last - 1])


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """Ids and the bytes that they stand for."""
    return {i: b for b, i in vocabulary(ranks).items()}


def decode(ids: Column, spark, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for, by the table of token bytes.

    A plain function of the batch, like ``id_bytes``: Spark runs both in one Python worker.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def text(lists: pd.Series) -> pd.Series:
        token = token_bytes(ranks.value)
        return pd.Series([b"".join(map(token.__getitem__, x.tolist())) for x in lists], dtype=object)

    return text(ids)


def id_bytes(ids: Column) -> Column:
    """Ids as little-endian unsigned 32-bit integers, one after another."""

    @F.pandas_udf("binary")
    def packed(lists: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(x, dtype="<u4").tobytes() for x in lists], dtype=object)

    return packed(ids)
