"""Tree attributions: additivity and agreement with brute-force Shapley values."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from aerocast.operators import series as ops
from aerocast.plans import features as fe
from aerocast.plans import saved_models
from aerocast.plans import tree_shap as ts
from aerocast.sources.tables import Tables
from conftest import data_root


def _model(spark, trees=3, depth=3):
    rows = [(float(i % 7), float((i * 3) % 5), float((i * 11) % 4),
             float(10 * (i % 7) - 4 * ((i * 3) % 5) + ((i * 11) % 4) ** 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    m = RandomForestRegressor(labelCol="y", numTrees=trees, maxDepth=depth, seed=1,
                              featureSubsetStrategy="all").fit(df)
    path = tempfile.mkdtemp(prefix="aerocast-shap-") + "/m"
    m.write().save(path)
    return m, ts.read_trees(spark, path), np.array([[r.a, r.b, r.c] for r in df.collect()])


def test_trees_read_back_predict_like_the_model(spark):
    m, trees, x = _model(spark)
    mine = [np.mean([ts.predict(t, row) for t in trees]) for row in x[:20]]
    theirs = [m.predict(__import__("pyspark.ml.linalg", fromlist=["Vectors"]).Vectors.dense(row)) for row in x[:20]]
    assert np.allclose(mine, theirs)


def test_additive_and_equal_to_brute_force(spark):
    _, trees, x = _model(spark)
    w = [1.0 / len(trees)] * len(trees)
    row, bg = x[3], x[10:40]
    phi = ts.ensemble_shap(trees, w, row, bg)

    def f(v):
        return sum(wi * ts.predict(t, v) for t, wi in zip(trees, w))

    assert math.isclose(phi.sum(), f(row) - np.mean([f(r) for r in bg]), abs_tol=1e-9)
    k = len(row)

    def value(s):
        return np.mean([f(np.where(np.isin(np.arange(k), list(s)), row, r)) for r in bg])

    brute = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            for s in itertools.combinations(others, size):
                wt = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                brute[i] += wt * (value(s + (i,)) - value(s))
    assert np.allclose(phi, brute, atol=1e-9)


def test_distributed_attributions_per_series(spark):
    _, trees, x = _model(spark)
    w = [1.0 / len(trees)] * len(trees)
    rows = spark.createDataFrame([("s1", 1, *map(float, x[0])), ("s2", 2, *map(float, x[1]))],
                                 "city string, row_id long, a double, b double, c double")
    bg = spark.createDataFrame([("s1", *map(float, r)) for r in x[:15]] + [("s2", *map(float, r)) for r in x[15:30]],
                               "city string, a double, b double, c double")
    out = ts.attributions(rows, bg, "city", ["a", "b", "c"], trees, w).collect()
    got = {(r.city, r.feature): r.impact for r in out}
    exp = ts.ensemble_shap(trees, w, x[0], x[:15])
    assert np.allclose([got[("s1", f)] for f in "abc"], exp)


def test_a_series_without_a_row_to_explain_gives_no_rows(spark):
    stump = ts.Tree(np.array([0, -1, -1]), np.array([1.0, 0, 0]), np.array([1, -1, -1]), np.array([2, -1, -1]), np.array([0, 1.0, 5.0]), 0)
    rows = spark.createDataFrame([("s1", 1, 0.0)], "city string, row_id long, a double")
    bg = spark.createDataFrame([("s1", 2.0), ("s2", 0.0)], "city string, a double")
    assert [tuple(r) for r in ts.attributions(rows, bg, "city", ["a"], [stump], [1.0]).collect()] == [("s1", 1, "a", -4.0)]


def test_the_serving_model_is_explained(spark):
    """Impacts of the forecast that is served, against the same row's difference from its background."""
    folder = os.path.join(data_root(), "sf0.001")
    one = ts.attribute_trees(spark, folder, background_rows=1).toPandas()
    assert len(one) and (one.impact == 0).all()  # a row against itself
    two = ts.attribute_trees(spark, folder, background_rows=2).toPandas()
    assert len(set(two.feature)) == 29 and (two[two.feature == "horizon"].impact == 0).all()
    t = Tables(spark, folder)
    model = saved_models.newest_saved(t.saved_models())
    newest = ops.newest_rows(fe.serving_feature_rows(t.readings()), 2).withColumnRenamed("timestamp", "origin_ts").withColumn(
        "horizon", F.lit(12).cast("long"))
    served = saved_models.scored(newest, model, t.saved_trees(), t.saved_layers()).toPandas().sort_values("origin_ts").groupby("city").predicted_aqi
    gap = (served.last() - served.first()) / 2
    assert np.allclose(two.groupby("city").impact.sum().loc[gap.index], gap, atol=1e-9)
