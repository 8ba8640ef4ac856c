"""Trees against a recursive search of all splits; forests on made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators.forest import follow, forest_predictions, grow

START = dt.datetime(2025, 1, 1)


def plain_tree(codes, label, weight):
    """Predictions for the columns of ``codes``, by trying every cut of every feature."""
    out = np.empty(len(label))

    def spread(rows):
        return (label[rows] * weight[rows]).sum() ** 2 / weight[rows].sum()

    def split(rows):
        mean = np.average(label[rows], weights=weight[rows])
        cuts = [(f, c) for f in range(len(codes)) for c in np.unique(codes[f, rows])[:-1]]
        if not cuts or np.ptp(label[rows]) < 1e-9:
            out[rows] = mean
            return
        f, c = max(cuts, key=lambda x: round(spread(rows[codes[x[0], rows] <= x[1]]) + spread(rows[codes[x[0], rows] > x[1]]), 9))
        split(rows[codes[f, rows] <= c])
        split(rows[codes[f, rows] > c])

    split(np.arange(len(label)))
    return out


def test_tree_equals_a_recursive_search():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = rng.integers(1, 50)
        codes = rng.integers(0, rng.integers(2, 40), (rng.integers(1, 4), n)).astype("u1")
        label, weight = rng.normal(size=n), rng.integers(1, 4, n)
        assert np.allclose(follow(grow(codes, label, weight), codes), plain_tree(codes, label, weight))


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(2)
    rows = []
    for shop, n in (("A", 1_200), ("B", 700), ("one", 1), ("few", 3)):
        for i in range(n):
            x, z = float(rng.integers(0, 24)), float(rng.normal())
            rows.append((shop, START + dt.timedelta(hours=i), x, z, int(10 * (x > 12) * (z > 0) + rng.integers(0, 3)), i % 4 == 0))
    return spark.createDataFrame(rows, "location string, times timestamp, x double, z double, sales long, is_test boolean")


@pytest.mark.parametrize("node_rows", [4_096, 200])
def test_forest_learns_each_series(series, node_rows):
    found = forest_predictions(series, ["x", "z"], trees=12, node_rows=node_rows)
    rows = found.join(series.drop("is_test"), ["location", "times"]).toPandas()
    assert len(rows) == series.count() and rows["is_test"].sum() == series.where("is_test").count()
    for shop in ("A", "B"):
        test, train = (rows[(rows["location"] == shop) & (rows["is_test"] == t)] for t in (True, False))
        mse = ((test["sales"] - test["prediction"]) ** 2).mean()
        assert mse < 0.2 * ((test["sales"] - train["sales"].mean()) ** 2).mean()
    # One row, held out: nothing to learn from.  Three rows: predictions stay within what was seen.
    assert rows[rows["location"] == "one"]["prediction"].isna().all()
    few = rows[rows["location"] == "few"]
    assert few["prediction"].between(few["sales"].min(), few["sales"].max()).all()


def test_held_out_sales_have_no_influence(series):
    changed = series.withColumn("sales", F.when(F.col("is_test"), 10_000).otherwise(F.col("sales")))
    first, second = (forest_predictions(s, ["x", "z"], trees=3, node_rows=200).toPandas().sort_values(["location", "times"]) for s in (series, changed))
    assert np.array_equal(first["prediction"], second["prediction"], equal_nan=True)


def test_no_rows_give_no_predictions(series):
    assert forest_predictions(series.limit(0), ["x", "z"], trees=2).count() == 0


def test_nodes_are_dealt_to_all_tasks(series):
    """They are few bytes, which would otherwise be gathered in one or two tasks that grow all trees."""
    plan = forest_predictions(series.limit(50), ["x", "z"], trees=2)._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
