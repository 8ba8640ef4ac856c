"""The corpus operators as batch jobs over landed tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (
    alignment, bpe, language, mixing, packing, privacy, quality, simhash, token_counts, toxicity, vector_search,
)
from hourcast.session import materialize, run_dir
from hourcast.sources.tables import read_table


def _tokenizers() -> str:
    """The folder of tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics, likelihood ratio and verdict for every document."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mix of all sources by target weights."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "epoch", "slot", "place")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), f"{_tokenizers()}/byte_bpe_50k.json")
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans with revealing terms."""
    found = privacy.find_disclosures(read_table(spark, data_dir, "documents"))
    label = lambda s, kind: F.concat_ws(":", kind, s["start"], s["end"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    kinds = F.array(*[F.lit(k) for k in privacy.KINDS])
    terms = F.coalesce("terms", F.lit([]).cast("array<struct<start:int,end:int,reveals:double>>"))
    # Spans sort by start, then by kind in the listed order; terms come last.
    everything = F.sort_array(F.concat(
        F.transform("spans", lambda s: F.struct(s["start"].alias("at"), F.array_position(kinds, s["kind"]).alias("k"), label(s, s["kind"]).alias("text"))),
        F.transform(terms, lambda s: F.struct(s["start"].alias("at"), F.lit(9).cast("long").alias("k"), label(s, F.lit("term")).alias("text"))),
    ))
    return found.select(
        "doc_id",
        *[count(k) for k in privacy.KINDS],
        F.sha2(F.array_join(F.transform("spans", lambda s: label(s, s["kind"])), ","), 256).alias("base_sha256"),
        F.array_join(everything["text"], ",").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn(documents, labels.where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select("doc.doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, its markup and its host."""
    model = language.learn(read_table(spark, data_dir, "documents"))
    return language.identify(read_table(spark, data_dir, "pages"), model)


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document as digests, with the digest of the text they decode to."""
    ranks = f"{_tokenizers()}/byte_bpe_multi_50k.tiktoken"
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.id_bytes(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), spark, ranks), 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document, and how usual its links are."""
    folder = _tokenizers()
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    # The links are read twice, so the documents' alignments are stored; of their text only a digest.
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), run_dir(spark, "aligned_tokens"))
    weighed = stored.withColumn("weight", alignment.weigh_links(F.col("links"), alignment.count_links(stored)))
    n_links = F.size("links").cast("long")
    return weighed.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "weight.n_best", "weight.count_sum", "groups_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens, similar ones together."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), f"{_tokenizers()}/byte_bpe_50k.json")
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
