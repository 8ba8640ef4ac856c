"""From raw documents to token ids: quality rules, near-duplicates, personal data, mix, encoding.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import bpe, mixing, privacy, quality, simhash
from hourcast.session import materialize, run_dir
from hourcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.score_quality(docs, read_table(spark, data_dir, "labels")).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs, width=3, max_bits=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and the terms that reveal it replaced."""
    cleaned = privacy.sanitise(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order of the mix; sources small for their weight repeat."""
    return mixing.in_mix_order(docs)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and its ``place`` in the mix."""
    spare = max(docs.columns, key=len) + "_place"  # longer than any name in the table, so none clashes
    placed = mixing.with_places(docs).select("row.*", F.col("place").alias(spare))
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return bpe.encode(placed, ranks, place=F.col(spare))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
