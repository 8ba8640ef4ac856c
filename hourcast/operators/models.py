"""Per-series regression: splits, linear fits from distributed moments, scoring.

A linear fit needs only the count, means and centred cross-products of the features
and label of each series.  Each task reduces its rows to those moments per series
(``mapInPandas``), the small partial moments are shuffled by series key, combined
with the parallel-variance formula and solved per series (``applyInPandas`` over a
handful of rows).  Rows never travel to the driver or gather in one task; the solve
sees a (p+1)x(p+1) matrix per series whatever the data size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from hourcast.session import ship_package

DEFAULT_SEED = 1
DEFAULT_TRIAL = 1
TEST_FRACTION = 0.25


def train_test_split(
    df: DataFrame,
    keys: list[str] = ["location"],
    seed: int = DEFAULT_SEED,
    trial: int | str = DEFAULT_TRIAL,
    test_fraction: float = TEST_FRACTION,
    time: str = "times",
) -> DataFrame:
    """Mark exactly ceil(n * test_fraction) rows of each series as test.

    ``trial`` is a number, or the name of a column that holds one; each is split on its own.

    Rows are ranked by a hash of (seed, trial, key, time), so the split depends on those
    values alone, not on partitioning or row order; a new trial gives a new split.
    """
    by_column = isinstance(trial, str)
    h = F.xxhash64(F.lit(seed), F.col(trial) if by_column else F.lit(trial), *[F.col(k) for k in keys], F.col(time))
    series = Window.partitionBy(*keys, *([trial] if by_column else []))
    w = series.orderBy(h, F.col(time))
    n = F.count(F.lit(1)).over(series)
    return df.withColumn("is_test", F.row_number().over(w) <= F.ceil(n * F.lit(test_fraction)))


def _moment_schema(keys_schema: list[Ty.StructField]) -> Ty.StructType:
    return Ty.StructType(
        keys_schema
        + [
            Ty.StructField("n", Ty.LongType()),
            Ty.StructField("mean", Ty.ArrayType(Ty.DoubleType())),
            Ty.StructField("m2", Ty.ArrayType(Ty.DoubleType())),
        ]
    )


def combine_moments(a, b):
    """Merge (n, mean, M2) of two row sets (parallel algorithm for co-moments)."""
    na, ma, Ma = a
    nb, mb, Mb = b
    n = na + nb
    d = mb - ma
    return n, ma + d * (nb / n), Ma + Mb + np.outer(d, d) * (na * nb / n)


def _partial_moments(keys: list[str], cols: list[str]):
    def run(batches):
        acc: dict[tuple, tuple] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for k, g in pdf.groupby(keys, sort=False, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                z = g[cols].to_numpy(dtype=float)
                mu = z.mean(axis=0)
                d = z - mu
                part = (len(z), mu, d.T @ d)
                acc[k] = combine_moments(acc[k], part) if k in acc else part
        rows = [
            (*k, int(n), mu.tolist(), m2.ravel().tolist()) for k, (n, mu, m2) in acc.items()
        ]
        yield pd.DataFrame(rows, columns=[*keys, "n", "mean", "m2"])

    return run


def series_moments(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Count, means and centred cross-product matrix of ``cols`` per series."""
    ship_package(df.sparkSession)
    key_fields = [df.schema[k] for k in keys]
    schema = _moment_schema(key_fields)
    partial = df.select(*keys, *[F.col(c).cast("double") for c in cols]).mapInPandas(
        _partial_moments(keys, cols), schema
    )
    p = len(cols)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for n, mu, m2 in zip(pdf["n"], pdf["mean"], pdf["m2"]):
            part = (int(n), np.asarray(mu, dtype=float), np.asarray(m2, dtype=float).reshape(p, p))
            acc = part if acc is None else combine_moments(acc, part)
        n, mu, m2 = acc
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n=n, mean=mu.tolist(), m2=m2.ravel().tolist())
        return pd.DataFrame([row])

    return partial.groupBy(*keys).applyInPandas(merge, schema)


def solve_linear(n: int, mean: np.ndarray, m2: np.ndarray, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from moments of [features..., label].

    alpha > 0: ridge with the intercept unpenalised, unique solution.
    alpha = 0: least squares with the minimum-norm coefficients for the centred
    features: constant ones get 0, repeated ones share their weight equally.
    """
    p = len(mean) - 1
    C = m2[:p, :p]
    c = m2[:p, p]
    mx, my = mean[:p], mean[p]
    beta = np.zeros(p)
    if alpha > 0:
        beta = np.linalg.solve(C + alpha * np.eye(p), c)
        return float(my - beta @ mx), beta
    scale = np.sqrt(np.maximum(np.diag(C), 0.0) / max(n, 1))
    varying = np.flatnonzero(scale > 1e-10 * np.maximum(1.0, np.abs(mx)))
    if len(varying):
        # Solved for features of equal spread, where it is well conditioned.  What the data
        # leave free is then taken out in the features' own units, for the smallest norm there.
        d = np.sqrt(np.diag(C)[varying])
        values, vectors = np.linalg.eigh(C[np.ix_(varying, varying)] / np.outer(d, d))
        fixed = values > 1e-10 * values[-1]
        b = vectors[:, fixed] @ (vectors[:, fixed].T @ (c[varying] / d) / values[fixed]) / d
        free, _ = np.linalg.qr(vectors[:, ~fixed] / d[:, None])
        beta[varying] = b - free @ (free.T @ b)
    return float(my - beta @ mx), beta


def fit_linear(
    df: DataFrame,
    features: list[str],
    label: str = "sales",
    keys: list[str] = ["location"],
    alpha: float = 0.0,
) -> DataFrame:
    """One linear model per series: keys, ``intercept``, ``coef`` (array, in ``features``
    order) and ``means`` of the features and, last, of the label."""
    moments = series_moments(df, keys, [*features, label])
    key_fields = [df.schema[k] for k in keys]
    schema = Ty.StructType(
        key_fields
        + [
            Ty.StructField("n", Ty.LongType()),
            Ty.StructField("intercept", Ty.DoubleType()),
            Ty.StructField("coef", Ty.ArrayType(Ty.DoubleType())),
            Ty.StructField("means", Ty.ArrayType(Ty.DoubleType())),
        ]
    )
    q = len(features) + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            a, b = solve_linear(
                int(r["n"]), np.asarray(r["mean"]), np.asarray(r["m2"]).reshape(q, q), alpha
            )
            out.append({**{k: r[k] for k in keys}, "n": int(r["n"]), "intercept": a, "coef": b.tolist(), "means": list(r["mean"])})
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return moments.groupBy(*keys).applyInPandas(solve, schema)


def linear_prediction(features: list[str]) -> Column:
    """intercept + sum(coef[i] * feature_i), evaluated in the JVM."""
    terms = [F.col("coef")[i] * F.col(f) for i, f in enumerate(features)]
    total = F.col("intercept")
    for t in terms:
        total = total + t
    return total


def score_linear(df: DataFrame, models: DataFrame, features: list[str], keys: list[str] = ["location"]) -> DataFrame:
    """Rows of series that have a model, with ``prediction``.

    The model table has one small row per series; AQE broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return df.join(models.select(*keys, "intercept", "coef"), keys).withColumn(
        "prediction", linear_prediction(features)
    ).drop("intercept", "coef")


def coefficient_table(models: DataFrame, features: list[str], keys: list[str] = ["location"]) -> DataFrame:
    """Long form: one row per series and feature, plus an 'intercept' row."""
    names = F.array(*[F.lit(f) for f in features])
    per_feature = models.select(*keys, F.posexplode("coef").alias("i", "coefficient")).select(
        *keys, F.element_at(names, F.col("i") + 1).alias("feature"), "coefficient"
    )
    intercept = models.select(*keys, F.lit("intercept").alias("feature"), F.col("intercept").alias("coefficient"))
    return per_feature.unionByName(intercept)


def models_from_coefficients(table: DataFrame, features: list[str], keys: list[str] = ["location"]) -> DataFrame:
    """Wide model rows (intercept, coef array) back from the long coefficient table."""
    pos = {f: i for i, f in enumerate(features)}
    idx = F.element_at(F.create_map(*[x for f, i in pos.items() for x in (F.lit(f), F.lit(i))]), F.col("feature"))
    rows = table.withColumn("_i", idx)
    return rows.groupBy(*keys).agg(
        F.max(F.when(F.col("feature") == "intercept", F.col("coefficient"))).alias("intercept"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_i").isNotNull(), F.struct("_i", "coefficient")))),
            lambda s: s["coefficient"],
        ).alias("coef"),
    )


def mean_baseline(df: DataFrame, label: str = "sales", keys: list[str] = ["location"], fit_on: Column | None = None) -> DataFrame:
    """Each series' mean label (over ``fit_on`` rows if given) as the prediction."""
    src = df if fit_on is None else df.filter(fit_on)
    means = src.groupBy(*keys).agg(F.avg(label).alias("prediction"))
    return df.join(means, keys)
