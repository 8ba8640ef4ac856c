"""Alignment of tokenizers, periodic runs and packing against plain versions.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourcast.llm import alignment, bytelevel, packing, periodic
from tests.llm.rows import PROSE, no_documents, odd_documents


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_byte_level_ids_are_those_of_the_library(definition):
    own, exact, plain = bytelevel.ByteLevel(definition), Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    parts = [" ", "  ", "\n", "\t", " ", "\u0085", "\x1c", "the", "Ä", "²", "½", "é", "漢", "😀", "'s", "’", ".", "<|endoftext|>", "\x00"]
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert own.encode(text) == exact.encode(text, add_special_tokens=False).ids
        assert own.ordinary(text) == plain.encode(text, add_special_tokens=False).ids
        assert b"".join(own.tokens[i] for i in own.ordinary(text)) == text.encode()


def plain_alignment(text, a_model, a_bytes, b_model):
    """Groups and links from the byte at which each token ends; None where a tokenizer changes the text."""
    def b_bytes(i):
        byte = re.fullmatch("<0x(..)>", b_model.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else b_model.id_to_piece(i).replace("▁", " ").encode()

    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    if not text or b"".join(map(b_bytes, b)) != b" " + text.encode():
        return None
    ends_a = dict(zip(np.cumsum([len(a_bytes[i]) for i in a]).tolist(), range(1, len(a) + 1)))
    ends_b = dict(zip(np.cumsum([len(b_bytes(i)) for i in b]).tolist(), range(1, len(b) + 1)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        k, m = ends_a[end], ends_b[end]
        groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


def test_alignment_cuts_where_tokens_end_together(spark, definition):
    a_model, b_model = Tokenizer.from_str(definition), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    a_bytes = bytelevel.ByteLevel(definition).tokens
    docs = odd_documents(spark, [(20, "<|endoftext|> is text here </s>"), (21, "naïve café ﬁne ① 漢字"), (22, " led by  spaces")])
    aligned = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).cache()
    counted = alignment.count_links(aligned)
    rows = aligned.withColumn("w", alignment.weigh_links(F.col("links"), counted)).collect()

    texts = [(r.doc_id, plain_alignment(r.text or "", a_model, a_bytes, b_model) or (0, 0, "", [])) for r in docs.collect()]
    count = Counter(link for _, t in texts for link in t[3])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = [(i, *t[:3], sum(count[x] for x in t[3]), sum(count[x] == most[x[1]] for x in t[3])) for i, t in texts]
    found = [(r.doc_id, r.n_a, r.n_b, r.groups, r.w.count_sum, r.w.n_best) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert any(t[0] for _, t in texts)

    empty = alignment.align_tokens(no_documents(spark), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert empty.withColumn("w", alignment.weigh_links(F.col("links"), alignment.count_links(empty))).count() == 0


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            smaller = (p for p in range(1, period) if period % p == 0)
            if length >= max(6, 4 * period) and not any(words[i : i + length - p] == words[i + p : i + length] for p in smaller):
                runs.append((i, length, period))
            i = max(i + 1, j)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(1_500):
        words, size = [], rng.randrange(70)
        while len(words) < size:
            root = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 7))]
            words += (root * rng.randint(1, 8))[: rng.randint(1, 45)]
        assert list(map(tuple, periodic.find_runs(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words)


def test_collapsed_texts_keep_one_period(spark):
    chant = "so we go " * 5 + "so then on"
    docs = odd_documents(spark, [(20, chant), (21, "la la la la la la"), (22, "la la la la la"), (23, "a b a b a b a b b b b b b")])
    found = periodic.collapse_runs(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert [tuple(x) for x in by_id[20].runs] == [(0, 16, 3)] and by_id[20].text == "so we go then on"
    assert by_id[21].text == "la" and by_id[22].text == "la la la la la"
    assert [tuple(x) for x in by_id[23].runs] == [(0, 8, 2), (7, 6, 1)] and by_id[23].text == "a b"
    assert by_id[3].runs == [] and by_id[3].text == by_id[4].text == by_id[5].text == ""
    assert [tuple(x) for x in by_id[7].runs] == [(0, 60_000, 2)] and by_id[7].text == "long words"
    assert periodic.collapse_runs(no_documents(spark)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for n, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.array(list(product(range(1 << bits), repeat=n)))
        keys = packing.hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_give_back_every_document(spark, definition):
    exact = Tokenizer.from_str(definition)
    docs = odd_documents(spark, [(20, "with <|endoftext|> inside"), *((100 + i, f"{PROSE} {i}") for i in range(40))])
    pieces = packing.pack(docs.where("doc_id <> 1"), tokenizer_file("byte_bpe_50k.json"), size=256).toPandas()
    pieces["tokens"] = [np.frombuffer(x, "<u4").tolist() for x in pieces["ids"]]
    pieces["length"] = pieces["tokens"].map(len)
    for r in docs.where("doc_id <> 1").collect():
        mine = pieces[pieces["doc_id"] == r.doc_id].sort_values("start")
        ids = [i for tokens in mine["tokens"] for i in tokens]
        assert ids == exact.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert (mine["start"] == mine["length"].cumsum() - mine["length"]).all() and (mine["doc_tokens"] == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() in {1 << k for k in range(9)}
    assert packing.pack(no_documents(spark), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_similar_documents_share_sequences(spark):
    rng = random.Random(4)
    topics = [[f"{a}{b}{c}" for a in consonants for b in "aeiou" for c in consonants] for consonants in ("bdg", "klm", "rst", "vwz")]
    docs = [(i, " ".join(rng.choices(topics[i % 4], k=120))) for i in range(200)]
    pieces = packing.pack(spark.createDataFrame(docs, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).toPandas()
    topics_of = pieces.assign(topic=pieces["doc_id"] % 4).groupby("sequence_id")["topic"].nunique()
    assert topics_of.mean() < 1.7
