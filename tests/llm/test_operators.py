"""Each corpus operator against a plain version, an exact round trip or held-out rows.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourcast.llm import (
    bpe, language, licenses, mixing, privacy, quality, simhash, token_counts, toxicity, vector_search,
)
from hourcast.llm.components import connected_components
from hourcast.session import materialize, run_dir
from tests.llm.rows import PROSE, no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_and_verdict(spark):
    junk = " ".join(f"word{i}*** |" for i in range(80))
    docs = odd_documents(spark, [(20, junk), (21, "a b c a b c\na b c a b c\n\n  \nz"), (22, PROSE + " fine")])
    scored = quality.score_quality(docs, labels(spark, [(2, 1, 0), (22, 1, 0), (20, 0, 0), (None, 1, 0)])).cache()
    assert scored.count() == docs.count()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in scored.select("doc.text", *names).collect():
        assert tuple(r[n] for n in names) == plain_statistics(r.text)
    kept = {r.doc_id: r.kept for r in scored.select("doc.doc_id", "kept").collect()}
    assert kept[22] and kept[2] and not kept[20] and not kept[3]
    assert quality.score_quality(no_documents(spark), labels(spark, [])).count() == 0


def test_schedule_stays_within_one_block():
    for weights in ({"a": 1}, {"a": 3, "b": 2, "c": 2}, {"a": 700, "b": 1, "c": 299}, {f"s{i}": 1 + i % 7 for i in range(40)}):
        cycle, done = sum(weights.values()), Counter()
        for slot, (source, block) in enumerate(mixing.cycle_slots(weights), 1):
            assert block == done[source]
            done[source] += 1
            assert all(abs(done[s] - slot * w / cycle) < 1 for s, w in weights.items())
        assert done == weights


def test_mix_holds_every_document_at_its_target(spark):
    rows = [(i, "t" * 100, "en", "big" if i % 3 else f"small{i % 2}", 100, 0, "", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, odd_documents(spark).schema)
    weights = {"big": 2, "small0": 1, "small1": 1}
    mixed = mixing.mix(docs, weights, block_chars=1_000).select("doc.doc_id", "group", "epoch", "slot").toPandas()
    assert set(mixed.doc_id) == set(range(600))
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    slots = mixed.drop_duplicates("slot").sort_values("slot")
    assert list(slots.slot) == list(range(len(slots))) and (mixed.groupby("slot").group.nunique() == 1).all()
    for group, w in weights.items():
        done = (slots.group == group).cumsum()
        assert (abs(done - (slots.slot + 1) * w / 4) < 1).all()
    odd = odd_documents(spark)
    assert mixing.in_mix_order(odd).distinct().count() == odd.distinct().count()
    assert mixing.in_mix_order(no_documents(spark)).count() == 0


@pytest.mark.parametrize("cycle", [100_000, 2_500])
def test_every_source_keeps_pace_with_the_mix(spark, monkeypatch, cycle):
    """2,000 sources of one to 400 documents, as one cycle and as several with small sources grouped."""
    monkeypatch.setattr(mixing, "CYCLE", cycle)
    sizes = {f"s{n}": 1 + 800 // (n + 2) for n in range(2_000)}
    rows = [(s, i) for s, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame(rows, "source string, doc_id long").withColumn("text", F.repeat(F.lit("t"), 100))
    mixed = mixing.mix(docs, block_chars=100).select("doc.source", "doc.doc_id", "epoch", "slot").toPandas()
    assert len(mixed[mixed.epoch == 0]) == len(rows) and not mixed.duplicated(["source", "doc_id", "epoch"]).any()
    n_slots, weight = mixed.slot.max() + 1, sum(n**0.9 for n in sizes.values())
    ends = {s: sorted(of.slot) for s, of in mixed.groupby("source")}
    for source, size in sizes.items():
        share = size**0.9 / weight if cycle == 100_000 else len(ends[source]) / n_slots
        for done, slot in enumerate(ends[source], 1):
            # Just before and just after a turn are the points farthest from the target.
            assert done - 1 - share * slot > -1.01 and done - share * (slot + 1) < 1.01, source


def test_a_tiny_source_repeats_only_as_its_weight_says(spark, monkeypatch):
    huge = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("huge").alias("source"), F.repeat(F.lit("t"), 100).alias("text"))
    docs = huge.union(spark.createDataFrame([(-1, "tiny", "t")], huge.schema))
    for cycle in (100_000, 50):
        monkeypatch.setattr(mixing, "CYCLE", cycle)
        mixed = mixing.mix(docs, block_chars=1_000)
        # The weight lifts a source with a two-millionth of the text by 2,000,000 ** 0.1, about 4.3.
        assert 1 <= mixed.where("doc.source = 'tiny'").count() <= 4 and mixed.count() < 20_300


def test_token_ids_keep_the_order_of_the_mix(spark, tmp_path):
    texts = [(1000 + i, f"text number {i}") for i in range(300)]
    mixed = mixing.in_mix_order(odd_documents(spark, texts), block_chars=1_000)
    expected = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(f"{tmp_path}/mix")
    encoded = corpus_pipeline.encode_text(spark, spark.read.parquet(f"{tmp_path}/mix"), "").select("place", "doc_id").collect()
    assert [tuple(r) for r in sorted(encoded, key=lambda r: r.place)] == list(enumerate(expected))


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = odd_documents(spark, [(30, "a<|endoftext|>b <|endoftext|>"), (31, "tabs\t\t x   y \n  z's don't")])
    got = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select("doc.text", "n_bytes", "n_tokens").collect()
    assert len(got) == docs.count()
    for r in got:
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(no_documents(spark), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_token_ids_round_trip(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = bpe.encoder(bpe.read_ranks(path), bpe.PATTERN)
    docs = odd_documents(spark, [(31, "tabs\t\t x   y \n  z's don't\n\n\nend  "), (32, "\n first"), (33, " lead")])
    rows = bpe.encode(docs, path, block_chars=30_000).select("doc_id", "ids", bpe.decode(F.col("ids"), spark, path).alias("b")).collect()
    expected = Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.b)) for r in rows) == expected
    assert bpe.encode(no_documents(spark), path).count() == 0


def test_ids_are_packed_and_decoded_in_one_python_worker(spark):
    """Each stage of Python has a worker of its own per core, which all take memory at once."""
    ids = spark.createDataFrame([([1, 2],)], "ids array<int>")
    both = ids.select(bpe.id_bytes(F.col("ids")), bpe.decode(F.col("ids"), spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    assert both._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1


def test_top_k_equals_brute_force(spark):
    random.seed(3)
    vectors = [(i, [random.choice([0.0, 0.0, random.uniform(-1, 1)]) for _ in range(8)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (None, [1.0] * 8), (0, vectors[0][1])]
    found = vector_search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=5)
    rows = {i: np.floor(256 * np.array(v, dtype="f4").astype("f8")).astype(int) for i, v in vectors[:301]}
    expected = {
        (q, rank, -score, i)
        for q in range(0, 301, 50)
        for rank, (score, i) in enumerate(sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5], 1)
    }
    assert {(r.query_id, r.rank, r.score, r.vec_id) for r in found.collect()} == expected
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and privacy.passes_luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]():
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(patterns).index(s[2])))


def test_personal_spans_equal_plain_patterns():
    random.seed(4)
    for _ in range(20_000):
        text = "".join(random.choice("a@.1+ -25(é_") for _ in range(random.randint(0, 40)))
        assert privacy.personal_spans(text) == plain_spans(text)
    assert privacy.personal_spans("4111 1111 1111 1111, +358 40 123 4567")[0] == (0, 19, "card")
    assert privacy.personal_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def test_revealing_terms_are_hidden(spark):
    filler = ["north", "south", "east", "west", "upper", "lower"]
    notes = [(100 + i, f"{filler[i]} note {i}: zanzibarsson writes from zan@example.com about {filler[-i]} things") for i in range(5)]
    plain = [(200 + i, f"things about a note that someone writes from the {filler[i % 6]} side, number {i}") for i in range(200)]
    docs = odd_documents(spark, notes + plain)
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    for i, _ in notes:
        assert "zanzibarsson" not in cleaned[i] and "example.com" not in cleaned[i] and "<EMAIL>" in cleaned[i] and "things" in cleaned[i]
    assert all(cleaned[i] == text for i, text in plain) and cleaned[3] is None
    assert privacy.sanitise(docs).count() == docs.count()
    assert privacy.sanitise(no_documents(spark)).count() == 0


def test_revealing_terms_are_hidden_wherever_they_occur(spark):
    gap = " ".join(["things about a note"] * 10)
    notes = [(100 + i, f"note {i} from zan@example.com {gap} Zanzibarsson {gap}") for i in range(5)]
    plain = [(200 + i, f"things about a note from someone, number {i}") for i in range(200)]
    docs = odd_documents(spark, [*notes, *plain, (500, f"{gap} zanzibarsson again, ZANZIBARSSON")])
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert not any("zanzibarsson" in (text or "").lower() for text in cleaned.values())
    assert cleaned[500].startswith(gap) and all(cleaned[i] == text for i, text in plain)


def test_terms_of_an_entity_seen_once_are_hidden_beside_it(spark):
    plain = [(1000 + i, f"things about a note from someone, number {i}") for i in range(600)]
    docs = odd_documents(spark, [*plain, (500, "a note from zan@example.com about Zanzibarsson"), (501, "someone about +1 (555) 010-0199, Quillfeather"), (502, "Quillfeather, number 7")])
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert cleaned[500].startswith("a note from <EMAIL> about ") and "Zanz" not in cleaned[500]
    assert "<TERM>" in cleaned[501] and "Quill" not in cleaned[501]
    assert cleaned[502] == "Quillfeather, number 7" and all(cleaned[i] == text for i, text in plain)


def test_revealing_terms_equal_a_plain_recount(spark):
    rng = random.Random(8)
    people = {f"p{i}@example.com": f"surname{chr(97 + i)}" for i in range(12)}
    texts = []
    for i in range(300):
        words = rng.choices([f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh"], k=6)
        if i % 3 == 0:
            address, name = rng.choice(list(people.items()))
            words += [address] * (rng.random() < 0.8) + [name] * (rng.random() < 0.9)
        texts.append(" ".join(words))
    texts += texts[:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    parts = [({w for w in t.split() if "@" in w}, {w for w in t.split() if "@" not in w}) for t in texts]
    expected = {}
    for term in set().union(*(terms for _, terms in parts)):
        having = [i for i, (_, terms) in enumerate(parts) if term in terms]
        for address in people:
            both = [i for i in having if address in parts[i][0]]
            different = {texts[i] for i in both}
            share = min(len(both) / len(having), 1 - 0.5 ** len(different))
            for i in having if len(different) > 1 else both:
                if share >= 0.5:
                    expected[i, term] = max(share, expected.get((i, term), 0))
    found = {(r.doc_id, texts[r.doc_id][t.start : t.end]): t.reveals for r in privacy.find_disclosures(docs).collect() for t in r.terms or []}
    assert len(expected) > 50 and found == pytest.approx(expected)


def test_fingerprints_are_linked_without_a_broadcast(spark, tmp_path):
    fps = materialize(spark.range(100).select(F.xxhash64("id").alias("fp")), f"{tmp_path}/fps")
    plan = simhash.linked_fingerprints(fps)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(500)]
    base = [random.choices(words, k=120) for _ in range(12)]
    copies = [(1000 + i, " ".join(w if random.random() > 0.01 else "new" for w in base[i % 12])) for i in range(120)]
    rows = simhash.near_duplicates(odd_documents(spark, copies)).toPandas()
    fps = rows["fp"].to_numpy()
    close = np.array([[bin(int(a ^ b) & (1 << 64) - 1).count("1") <= 3 for b in fps.tolist()] for a in fps.tolist()])
    group = np.arange(len(fps))
    while True:
        lower = np.array([group[row].min() for row in close])
        if (lower == group).all():
            break
        group = lower
    expected = rows.groupby(group)["doc_id"].transform("min")
    assert rows["component_id"].fillna(-1).tolist() == expected.fillna(-1).tolist()
    kept = simhash.one_of_each(odd_documents(spark, copies))
    assert kept.count() == len(set(group)) and kept.columns == odd_documents(spark).columns
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_anchors_cover_all_pairs_one_bit_apart(spark):
    random.seed(6)
    values = [random.getrandbits(31) for _ in range(200)]
    pairs = [(v, v ^ (1 << b if b < 31 else 0)) for v in values for b in range(32)]
    a = spark.createDataFrame(pairs, "x long, y long")
    met = a.select(F.array_contains(simhash.near_anchors(F.col("y")), simhash.own_anchor(F.col("x"))).alias("met"))
    assert met.where("not met").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 3_000).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst")).unionByName(
        spark.createDataFrame([(9_001, 9_000)], "src long, dst long")
    )
    found = connected_components(links, f"{run_dir(spark, 'test')}/chain").groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in found} == {(0, 3_000), (9_000, 2)}


def test_toxicity_on_held_out_documents(spark):
    random.seed(7)
    calm = ["market", "garden", "letter", "stone", "river", "people", "house", "music"]
    def text(toxic, disguise=False):
        words = random.choices(calm, k=80)
        if toxic:
            for at in random.sample(range(80), 4):
                words[at] = random.choice(["blockheads", "numbskull"])
        out = " ".join(words)
        return out.replace("blockhead", "bl0ckheаd").replace("numbskull", "NUMB5KULL") if disguise else out
    train = [(i, text(i % 2)) for i in range(100, 300)]
    test = [(i, text(i % 2, disguise=True)) for i in range(300, 400)]
    docs = odd_documents(spark, train + test)
    model = toxicity.learn(docs, labels(spark, [(i, 1, i % 2) for i, _ in train] + [(None, 1, 1)]))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).select("doc.doc_id", "score").collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i, _ in test) and got[3] == got[4] == 0
    assert toxicity.score(docs, toxicity.learn(docs, labels(spark, []))).where("score > 0").count() == 0
    assert toxicity.score(no_documents(spark), model).count() == 0


@pytest.mark.parametrize("times", [1, 10])
def test_rare_and_short_toxic_words_are_learned_at_every_size(spark, times):
    """A word of a few toxic documents stays an entry when the label table grows around it."""
    random.seed(9)
    calm = [f"{a}{b}" for a in ("mar", "gar", "let", "sto", "riv") for b in ("ket", "den", "ter", "ne", "er")]
    marks = lambda i: ["numbskull"] * 3 if i % 10 else ["dolt", "zug", "dolt", "zug"]
    texts = [(i, " ".join(random.choices(calm, k=60) + (marks(i // 9) if i % 9 == 0 else []))) for i in range(900 * times)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.learn(docs, labels(spark, [(i, 1, int(i % 9 == 0)) for i, _ in texts]))
    assert set(model.weights) == {toxicity.fold(w)[1:].rstrip() + end for w, end in (("numb", ""), ("dolt", ""), ("zug", " "))}
    heard = spark.createDataFrame([(1, "you dolt zug dolt zug"), (2, "the zugar market"), (3, "market garden")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score(heard, model).orderBy("doc.doc_id").collect()] == [True, False, False]


def test_toxicity_exceptions():
    lexicon = toxicity.Lexicon({toxicity.fold("trash").strip(): 3.0}, frozenset({toxicity.fold("trash can").strip()}), 0.01)
    assert toxicity.density("empty the trash can", lexicon, lexicon.automaton()) == 0
    assert toxicity.density("what trash", lexicon, lexicon.automaton()) > 0


def test_page_language_leans_on_its_host(spark):
    texts = {"en": "the house and the garden with the river", "de": "das haus und der garten mit dem fluss"}
    docs = spark.createDataFrame([(i, t * 3, lang) for i, (lang, t) in enumerate(list(texts.items()) * 5)], "doc_id long, text string, lang string")
    page = lambda lang, text: f"<html lang='{lang}'><nav>the and with</nav><p>{text}</p>"
    rows = [(i, f"https://www.seite.example.org/{i}", page("de", texts["de"])) for i in range(20)]
    rows += [(50, "http://www.seite.example.org/", ""), (51, None, None), (52, "http://x.example.com", page("de", texts["en"] * 9)), (51, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("lang", F.lit("?"))
    got = {r.page_id: r.lang for r in language.identify(pages, language.learn(docs)).collect()}
    assert got[0] == "de" and got[50] == "de" and got[52] == "en" and len(got) == 23


def test_page_text_takes_linear_time():
    assert language.visible_text("a<!-- x --> b <NAV>menu</nav >c<p>d &amp; e</p> 1 < 2").split() == "a b c d & e 1 < 2".split()
    assert language.visible_text("<nav>open <!-- still here <b>bold</b>").split() == ["open", "bold"]
    start = time.process_time()
    for broken in ("<nav>x ", "<!-- x ", "<script ", "< ", "<style>x</style", "<!-- x --> <footer>"):
        language.visible_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 6


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/copying.txt", licenses.NOTICES["GPL-3.0"]), ("a/b/c/x.py", "code"),
        ("a/y.py", PROSE), ("z.py", None), (None, "text"), ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("a/y.py", PROSE),
    ]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string").withColumn("dir", F.lit(1))).collect()
    assert len(found) == len(files)
    got = {r.file.path: (r.license, r.origin) for r in found}
    assert got == {
        "a/LICENSE": ("MIT", "own"), "a/b/copying.txt": ("GPL-3.0", "own"), "a/b/c/x.py": ("GPL-3.0", "inherited"), "a/y.py": ("MIT", "inherited"),
        "z.py": (None, "none"), None: (None, "none"), "a/b/own.py": ("Apache-2.0", "own"),
    }


@pytest.fixture(scope="module")
def licence_of():
    texts = licenses.full_texts()
    weights = {w: 5.0 for t in texts + licenses.notices(texts) for w in t.counts}
    matcher = licenses.Matcher(texts, weights)
    return lambda text: matcher.best(text)[0]


@pytest.mark.parametrize("spdx, text", [
    ("GPL-2.0", "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
                "License as published by\n# the Free Software Foundation; either version 2 of the License\nimport os"),
    ("LGPL-2.1", licenses.NOTICES["LGPL-2.1"] + PROSE), ("AGPL-3.0", licenses.NOTICES["AGPL-3.0"] + PROSE),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"), ("GPL-2.0", "Licensed under the GPLv2."), ("ISC", "Released under the ISC licence"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", PROSE + "\nLicensed under CC BY-NC 4.0."), ("MPL-2.0", "/* " + licenses.NOTICES["MPL-2.0"] + " */"),
    (None, "Licensed under the Example License."), (None, "SPDX-License-Identifier: Example"), (None, "You need a licence to drive."), (None, ""),
])
def test_notices_name_their_licence(licence_of, spdx, text):
    assert licence_of(text) == spdx


def test_whole_licence_files_are_told_apart(licence_of):
    folder = Path(licenses.__file__).with_name("license_texts")
    texts = {f.stem: f.read_text() for f in folder.glob("*.txt")}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "MPL-2.0", "Apache-2.0"} <= set(texts)
    for spdx, text in texts.items():
        assert licence_of("Copyright (c) 2020 Some Body\n\n" + text) == spdx
        if len(text) < 2000:  # short ones also stand above code
            assert licence_of(text + "\n" + 50 * PROSE) == spdx


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_pipeline_stages_take_odd_tables(spark, tmp_path, make):
    docs = make(spark)
    labels(spark, [(2, 1, 0)]).write.parquet(f"{tmp_path}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
            out.write.parquet(f"{tmp_path}/{number}")
            docs = spark.read.parquet(f"{tmp_path}/{number}") if number else docs
