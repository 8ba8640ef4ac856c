"""Comparison of linear models over repeated train/test splits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators import models as M
from hourcast.operators.evaluate import r2

TRIALS = 10
RIDGE_ALPHA = 1.0


def compare_linear_models(training: DataFrame, features: list[str], trials: int = TRIALS, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Mean errors of least squares, ridge and the mean baseline per ``location`` and ``model``.

    Trial ``n`` has the split that ``train_test_split`` gives for it.  One pass reduces the
    training rows of all trials to moments, from which every model is solved.  Errors are
    taken per hour and on daily totals.
    """
    keys = ["location", "trial"]
    number = F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial")
    split = M.train_test_split(training.select("location", "times", "sales", *features, number), seed=seed, trial="trial")
    moments = M.series_moments(split.where("not is_test"), keys, [*features, "sales"])
    size = len(features) + 1

    def solve(series: pd.DataFrame) -> pd.DataFrame:
        row = series.iloc[0]
        mean, m2 = np.asarray(row["mean"]), np.asarray(row["m2"]).reshape(size, size)
        fits = {
            "ols": M.solve_linear(int(row["n"]), mean, m2),
            "ridge": M.solve_linear(int(row["n"]), mean, m2, RIDGE_ALPHA),
            "mean": (float(mean[-1]), np.zeros(size - 1)),
        }
        return pd.DataFrame([(row["location"], row["trial"], name, a, b.tolist()) for name, (a, b) in fits.items()])

    models = moments.groupBy(*keys).applyInPandas(solve, "location string, trial int, model string, intercept double, coef array<double>")
    y, error = F.col("sales").cast("double"), F.col("sales") - F.col("prediction")
    scored = split.join(models, keys).withColumn("prediction", M.linear_prediction(features))
    days = scored.groupBy(*keys, "model", "is_test", F.to_date("times")).agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.sum(error).alias("e"), F.sum(error * error).alias("ee")
    )
    trial = days.groupBy(*keys, "model", "is_test").agg(
        (F.sum("ee") / F.sum("n")).alias("hourly_mse"),
        r2(F.sum("ee"), F.sum("yy") - F.sum("y") * F.sum("y") / F.sum("n")).alias("hourly_r2"),
        F.avg(F.col("e") * F.col("e")).alias("daily_mse"),
        r2(F.sum(F.col("e") * F.col("e")), F.var_pop("y") * F.count("*")).alias("daily_r2"),
    )
    mean = lambda metric, test: F.avg(F.when(F.col("is_test") == test, F.col(metric)))
    return trial.groupBy("location", "model").agg(
        *[mean(f"{unit}_{m}", test).alias(f"{unit}_{part}_{m}") for unit in ("hourly", "daily") for part, test, m in (("train", False, "mse"), ("test", True, "mse"), ("test", True, "r2"))]
    )
