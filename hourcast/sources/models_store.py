"""Model store: per-series linear models as a Parquet table.

One row per series holds its intercept and coefficient array; the feature names are
stored beside them, so a later job can score without knowing the training code.
A table, rather than one serialised object per model, keeps thousands of shop models
in a few files that load in one distributed read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_models(models: DataFrame, path: str, features: list[str]) -> DataFrame:
    """Write models (as ``fit_linear`` returns them) with their feature names; return them."""
    names = F.array(*[F.lit(f) for f in features])
    models.withColumn("features", names).write.mode("errorifexists").parquet(path)
    return models.sparkSession.read.parquet(path).drop("features")


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Models and the feature names they were fitted on."""
    df = spark.read.parquet(path)
    first = df.select("features").limit(1).collect()
    features = list(first[0]["features"]) if first else []
    return df.drop("features"), features
