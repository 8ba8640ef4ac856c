"""Finds words that repeat periodically within a text, and keeps one period of each such run.

A run is a stretch of words in which each word equals the one ``period`` places before it.
Every run has a Lyndon word as its root, so the longest Lyndon words starting at each place,
for an order of words and for its reverse, are the only candidates.  How far a candidate
repeats to either side is the longest common extension of two places: the depth of their
lowest common ancestor in a suffix tree, of the words for the right side and of the reversed
words for the left.  Trees are built by Ukkonen's algorithm, and their Euler tours answer all
candidates at once in constant time each.

The trees leave out words that no run can hold: in a run of four periods or more, every window
of three words occurs three times or more.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import for_python_workers, whole

#: A run has so many words and so many periods, at least.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Bytes of collapsed text that are handed on at once.
BYTES_AT_ONCE = 8 << 20


def suffix_tree(codes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffix tree of ``codes`` (the last one occurs nowhere else), built by Ukkonen's algorithm.

    Returns for each node but the root its parent, its first code and its suffix (-1 for inner
    nodes), and for each node its depth in words.  Node 0 is the root.
    """
    n, width = len(codes), max(codes) + 1
    start, end, link, depth, suffix = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0]), array("q", [-1])
    child: dict[int, int] = {}
    node = edge = length = waiting = 0
    for i, code in enumerate(codes):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * width + codes[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i), end.append(n), link.append(0), suffix.append(i - waiting + 1), depth.append(n - i + waiting - 1)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                size = end[below] - first
                if length >= size:  # walk down
                    node, edge, length = below, edge + size, length - size
                    continue
                if codes[first + length] == code:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                split = child[key] = len(start)
                start.append(first), end.append(first + length), link.append(0), suffix.append(-1), depth.append(waiting - 1)
                start[below] = first + length
                child[split * width + codes[first + length]] = below
                child[split * width + code] = split + 1
                start.append(i), end.append(n), link.append(0), suffix.append(i - waiting + 1), depth.append(n - i + waiting - 1)
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys, below = np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
    parent, first_code = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    parent[below], first_code[below] = keys // width, keys % width
    return parent, first_code, np.frombuffer(suffix, np.int64), np.frombuffer(depth, np.int64)


class Extensions:
    """How many words from two places on are equal, for many pairs of places at once."""

    def __init__(self, codes: list[int]):
        parent, first_code, suffix, depth = suffix_tree(codes)
        # An Euler tour that visits children in the order of their first codes, so suffixes are sorted.
        order = np.lexsort((-first_code[1:], parent[1:])) + 1
        cuts = np.searchsorted(parent[order], np.arange(len(parent) + 1)).tolist()
        order, tour, stack = order.tolist(), array("q"), [0]
        while stack:
            node = stack.pop()
            tour.append(node)
            stack += order[cuts[node] : cuts[node + 1]]
        tour = np.frombuffer(tour, np.int64)
        leaves = np.flatnonzero(suffix[tour] >= 0)
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[suffix[tour[leaves]]] = np.arange(len(leaves))
        # Between two leaves the tour turns at the parent of the node after the first of them;
        # the least deep turn between two suffixes is their lowest common ancestor.
        self._least = [depth[parent[tour[leaves[:-1] + 1]]].astype(np.int32)]
        while (step := 1 << len(self._least)) <= len(leaves) - 1:
            last = self._least[-1]
            self._least.append(np.minimum(last[: len(last) - step // 2], last[step // 2 :]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words from the places ``one`` and ``other`` on; the two differ everywhere."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return out


def _next_lower(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a lower rank, or the end."""
    found, stack = array("q", bytes(8 * len(ranks))), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            found[stack.pop()] = i
        stack.append(i)
    for i in stack:
        found[i] = len(ranks)
    return np.frombuffer(found, np.int64)


def _recurring(codes: np.ndarray) -> np.ndarray:
    """Places of words that may be in a run, by how often the windows of three words around them occur."""
    places = np.arange(len(codes))
    while len(places) >= MIN_WORDS:
        # Windows that differ may share a number, which can only keep more words.
        c = codes[places].astype(np.uint64)
        windows = (c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + c[2:]
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        often = (counts >= MIN_PERIODS - 1)[inverse] & (places[2:] - places[:-2] == 2)
        held = np.zeros(len(places), bool)
        for k in range(3):
            held[k : len(places) - 2 + k] |= often
        if held.all():
            break
        places = places[held]
    return places if len(places) >= MIN_WORDS else places[:0]


def find_runs(codes: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a text's words given as numbers, by start, then period.

    ``period`` is the smallest one of the run, and no neighbouring word extends the run.
    """
    places = _recurring(codes)
    none = np.zeros((0, 3), np.int64)
    if not len(places):
        return none
    # Words left out become one word each time that occurs nowhere else; 0 ends the text.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    _, kept = np.unique(codes[places], return_inverse=True)
    unique = kept.max() + 2 + np.arange(len(gaps))
    squeezed, at = np.insert(kept + 1, gaps, unique), np.insert(places, gaps, -1)
    n = len(squeezed)
    ahead, behind = Extensions([*squeezed.tolist(), 0]), Extensions([*squeezed[::-1].tolist(), 0])
    ranks = ahead.rank[:n]
    roots = np.concatenate([np.stack([np.arange(n), _next_lower(r.tolist())]) for r in (ranks, -ranks)], axis=1)
    start, after = roots[:, roots[1] < n]
    period = after - start
    right = ahead.common(start, after)
    left = np.zeros(len(start), np.int64)
    inner = start > 0
    left[inner] = behind.common(n - start[inner], n - after[inner])
    length = left + period + right
    found = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.stack([at[(start - left)[found]], length[found], period[found]], axis=1)
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]] if len(runs) else none


def without_repeats(n_words: int, runs: np.ndarray) -> np.ndarray:
    """True for each word to keep: a run loses all words after its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:-1] == 0


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("periods", pa.list_(pa.int64())), ("text", pa.string()),
])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and the collapsed ``text`` of each row of ``documents``.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, by start and then period.  The
    collapsed text holds the words that are left, joined by single spaces.  NULL, empty and
    blank texts have no runs and an empty collapsed text; repeated rows are kept.
    """
    for_python_workers(documents.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_buffer().to_pybytes().split()  # of bytes: at ASCII white space only
                codes = np.fromiter(map(_Codes().__getitem__, words), np.int64, len(words))
                runs = find_runs(codes)
                if len(runs):
                    words = [w for w, keep in zip(words, without_repeats(len(words), runs)) if keep]
                rows.append((doc_id, runs[:, 0], runs[:, 1], runs[:, 2], b" ".join(words)))
                held += len(rows[-1][-1])
                if held >= BYTES_AT_ONCE:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))
    found = texts.mapInArrow(collapse, "doc_id long, starts array<long>, lengths array<long>, periods array<long>, text string")
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), "text")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    columns[-1] = pa.array(columns[-1], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, tuple) else c for c, f in zip(columns, _FOUND)], schema=_FOUND)
