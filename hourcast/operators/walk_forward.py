"""Backtest of the linear sales model on days that it had not seen when it was fitted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators import models as M

#: Days before the first forecast, and days that each fit forecasts.
FIRST_DAYS, STEP_DAYS = 28, 4


def models_by_step(rows: DataFrame, features: list[str], label: str = "sales", first_step: int = FIRST_DAYS // STEP_DAYS) -> DataFrame:
    """A linear model for each ``location`` and ``step`` from ``first_step`` on, fitted on earlier steps only.

    Each step's rows are reduced to moments once.  Moments add up, so one pass over a
    location's steps in order of time gives the moments of all rows before each of them.
    """
    size = len(features) + 1

    def solve(steps: pd.DataFrame) -> pd.DataFrame:
        before, fitted = None, []
        for row in steps.sort_values("step").itertuples():
            if row.step >= first_step and before is not None:
                intercept, coef = M.solve_linear(*before)
                fitted.append((row.location, row.step, intercept, coef.tolist()))
            own = (row.n, np.asarray(row.mean), np.asarray(row.m2).reshape(size, size))
            before = own if before is None else M.combine_moments(before, own)
        return pd.DataFrame(fitted, columns=["location", "step", "intercept", "coef"])

    moments = M.series_moments(rows, ["location", "step"], [*features, label])
    return moments.groupBy("location").applyInPandas(solve, "location string, step int, intercept double, coef array<double>")


def walk_forward_backtest(training: DataFrame, features: list[str]) -> DataFrame:
    """Actual and predicted sales per Helsinki date, each from a model of earlier days only.

    From 28 days after a location's first date on, a model is fitted every four days on the rows
    before that midnight and predicts the four days from it.  ``mae`` is the location's mean
    absolute error over all returned dates.
    """
    date = T.local_date("times")
    first = training.groupBy("location").agg(F.min(date).alias("first_date"))
    step = F.floor(F.date_diff("date", "first_date") / STEP_DAYS).cast("int")
    rows = training.withColumn("date", date).join(first, "location").withColumn("step", step)
    models = models_by_step(rows, features)
    scored = M.score_linear(rows.where(F.col("step") >= FIRST_DAYS // STEP_DAYS), models, features, ["location", "step"])
    days = scored.groupBy("location", "date", F.date_add("first_date", F.col("step") * STEP_DAYS).alias("start_date")).agg(
        F.sum("sales").alias("actual"), F.sum("prediction").alias("predicted")
    )
    error = F.abs(F.col("predicted") - F.col("actual"))
    return days.withColumn("mae", F.avg(error).over(Window.partitionBy("location")))
