"""Saved trees and networks as data, against a plain walk in Python."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerocast.config import BASE_INPUTS
from aerocast.plans import forecast, registry, saved_models
from aerocast.sources.tables import SAVED_LAYERS_SCHEMA, SAVED_TREES_SCHEMA, Tables
from conftest import data_root


def walked(nodes: dict, z) -> float:
    node = nodes[0]
    while node["feature"] >= 0:
        node = nodes[node["left_node"] if z[node["feature"]] <= node["threshold"] else node["right_node"]]
    return node["value"]


def test_every_kind_of_winner_forecasts_as_a_plain_walk(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = saved_models.serve_saved_models(spark, folder).toPandas()
    ready = forecast.ready_rows(Tables(spark, folder).readings()).toPandas().set_index("city")
    stored = {t: duckdb.sql(f"SELECT * FROM '{folder}/{t}.parquet'").df() for t in ("saved_models", "saved_trees", "saved_layers")}
    trees = {m: [{n["node"]: n for n in t.to_dict("records")} for _, t in g.groupby("tree")]
             for m, g in stored["saved_trees"].groupby("model_id")}
    layers = {m: [(np.stack(u.sort_values("unit").weights), u.sort_values("unit").bias.to_numpy()) for _, u in g.groupby("layer")]
              for m, g in stored["saved_layers"].groupby("model_id")}
    models = stored["saved_models"].set_index("bucket_name")
    assert set(got.algorithm) == {"gradient_boosting", "neural_network", "random_forest"}
    assert len(got) == 72 * len(ready) and not got.duplicated(["city", "horizon"]).any()
    for row in got[got.horizon.isin([1, 24, 25, 48, 49, 72])].itertuples():
        m = models.loc[row.bucket]
        named = {**ready.loc[row.city][BASE_INPUTS], "horizon": row.horizon, f"city_{row.city}": 1.0}
        z = (np.array([float(named.get(f, 0.0)) for f in m.features]) - m.means) / m.scales
        if m.algorithm == "neural_network":
            *hidden, (weights, bias) = layers[m.model_id]
            for w, b in hidden:
                z = np.maximum(w @ z + b, 0)
            raw = (weights @ z + bias)[0]
        else:
            raw = m.intercept + m.tree_weight * sum(walked(t, z) for t in trees[m.model_id])
        assert row.predicted_aqi == pytest.approx(max(raw, 0.0), rel=1e-9)


def nodes(spark, rows):
    return spark.createDataFrame(rows, SAVED_TREES_SCHEMA)


STUMP = [(1, 0, 0, 0, 0.5, 7, 3, 0.0), (1, 0, 7, -1, 0.0, -1, -1, 10.0), (1, 0, 3, 1, 0.0, 9, 8, 0.0),
         (1, 0, 9, -1, 0.0, -1, -1, 20.0), (1, 0, 8, -1, 0.0, -1, -1, 30.0)]


def test_trees_of_any_shape_and_block_size(spark, monkeypatch):
    """A tree with gaps in its node numbers, one that is a single leaf, and repeated rows (all made up)."""
    trees = nodes(spark, [*STUMP, *STUMP, (1, 4, 0, -1, 0.0, -1, -1, 1.0)])
    rows = spark.createDataFrame([(1, 1, [0.5, 0.0]), (2, 1, [0.6, 0.0]), (3, 1, [0.6, 0.1]), (4, 2, [0.0, 0.0])],
                                 "id int, model_id long, z array<double>")
    expected = [(1, 11.0), (2, 21.0), (3, 31.0)]
    assert sorted(map(tuple, saved_models.tree_outputs(rows, trees, ["id"]).collect())) == expected
    monkeypatch.setattr(saved_models, "BROADCAST_NODES", 3)
    assert sorted(map(tuple, saved_models.tree_outputs(rows, trees, ["id"]).collect())) == expected
    assert saved_models.tree_outputs(rows, trees.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize("broken", [STUMP[1:], STUMP[:-1], [*STUMP[:-1], (1, 0, 8, 0, 0.0, 0, 0, 0.0)]])
def test_incomplete_trees_are_errors(broken):
    frame = pd.DataFrame(broken, columns=SAVED_TREES_SCHEMA.fieldNames())
    with pytest.raises(ValueError, match="not complete"):
        saved_models.lay_out(frame)


def test_networks_of_different_depth(spark):
    layers = spark.createDataFrame([
        (1, 1, 1, [1.0, -1.0], 0.0), (1, 1, 0, [1.0, 1.0], 0.5), (1, 2, 0, [2.0, 3.0], 1.0), (2, 1, 0, [1.0, 1.0], -9.0)], SAVED_LAYERS_SCHEMA)
    rows = spark.createDataFrame([(1, 1, [1.0, 2.0]), (2, 2, [1.0, 2.0])], "id int, model_id long, z array<double>")
    made = saved_models.network_outputs(rows, layers, ["id"]).collect()
    assert sorted(map(tuple, made)) == [(1, 8.0), (2, -6.0)]


def test_a_bucket_without_a_saved_model_is_an_error(spark):
    models = Tables(spark, os.path.join(data_root(), "sf0.001")).saved_models()
    with pytest.raises(registry.MissingChampion, match="long"):
        saved_models.newest_saved(models.where(F.col("bucket_name") != "long"))
