"""Linear models against a NumPy closed form; split, store and scoring laws."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.operators import models as M
from hourcast.plans import jobs


FEATURES = [
    "temp_vals", "precip_vals", "trend", "const", "si_promo", "pr_promo", "ha_promo", "k_open", "g_open", "hours_open",
    *[f"{kind}{i}" for i in (1, 4, 8, 24, 168) for kind in ("temp_roll", "rain_roll", "temp_lag", "rain_lag")],
    *[f"wd_{d}" for d in range(1, 8)], *[f"m_{m}" for m in range(1, 13)], *[f"h_{h}" for h in range(24)],
]


@pytest.fixture(scope="module")
def training(spark, sf001):
    return jobs.stored_training_table(spark, sf001)


def brute_force(pdf: pd.DataFrame, alpha: float) -> np.ndarray:
    x = pdf[FEATURES].to_numpy(float)
    y = pdf["sales"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    if alpha:
        beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    else:
        beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    return y.mean() + (x - x.mean(0)) @ beta


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_linear_fit_matches_closed_form(spark, training, alpha):
    models = M.fit_linear(training, FEATURES, alpha=alpha)
    got = M.score_linear(training, models, FEATURES).toPandas()
    rows = training.toPandas()
    assert len(got) == len(rows) > 0
    for loc, pdf in rows.groupby("location"):
        expect = pd.Series(brute_force(pdf, alpha), index=pdf["times"].values)
        mine = got[got.location == loc].set_index("times")["prediction"]
        scale = max(1.0, float(np.abs(expect).max()))
        assert np.allclose(mine.loc[expect.index].to_numpy(), expect.to_numpy(), atol=1e-6 * scale)


def test_jobs_fit_all_features(spark, sf001):
    table = jobs.fit_sales_model(spark, sf001).toPandas()
    assert {tuple(sorted(g)) for _, g in table.groupby("location")["feature"]} == {tuple(sorted([*FEATURES, "intercept"]))}


def test_coefficients_have_the_smallest_norm():
    rng = np.random.default_rng(1)
    hour = np.eye(6)[rng.integers(0, 6, 400)]
    x = np.column_stack([hour, 50 * rng.normal(size=400), np.ones(400)])
    x = np.column_stack([x, x[:, 6]])
    y = x @ rng.normal(size=9) + rng.normal(size=400)
    z = np.column_stack([x, y])
    d = z - z.mean(0)
    _, beta = M.solve_linear(len(z), z.mean(0), d.T @ d)
    assert np.allclose(beta, np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0], atol=1e-9)


def test_ols_beats_mean_in_sample(spark, training):
    models = M.fit_linear(training, FEATURES)
    ols = M.score_linear(training, models, FEATURES)
    base = M.mean_baseline(training)
    err = lambda df: df.groupBy("location").agg(F.avg((F.col("sales") - F.col("prediction")) ** 2).alias("mse"))
    o = {r.location: r.mse for r in err(ols).collect()}
    b = {r.location: r.mse for r in err(base).collect()}
    assert o.keys() == b.keys() and all(o[k] <= b[k] + 1e-9 for k in o)


def test_split_is_exact_and_partition_free(spark, training):
    a = M.train_test_split(training, seed=1, trial=1)
    b = M.train_test_split(training.repartition(7), seed=1, trial=1)
    c = M.train_test_split(training, seed=1, trial=2)
    counts = a.groupBy("location").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    assert all(r.t == -(-r.n // 4) for r in counts)
    key = ["location", "times", "is_test"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    assert a.select(key).exceptAll(c.select(key)).count() > 0


def test_coefficients_round_trip(spark, training):
    models = M.fit_linear(training, FEATURES)
    table = M.coefficient_table(models, FEATURES)
    assert table.filter("feature = 'intercept'").count() == models.count()
    back = M.models_from_coefficients(table, FEATURES)
    p1 = M.score_linear(training, models, FEATURES).select("location", "times", F.col("prediction").alias("a"))
    p2 = M.score_linear(training, back, FEATURES).select("location", "times", F.col("prediction").alias("b"))
    assert p1.join(p2, ["location", "times"]).filter("a != b").count() == 0


def test_model_store_predictions_identical(spark, sf001):
    out = jobs.model_store(spark, sf001)
    assert out.count() > 0
    assert out.filter("prediction_saved != prediction_loaded").count() == 0
