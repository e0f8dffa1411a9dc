"""Forecasts by the saved winners of a training run, whatever their kind.

A saved model is data: one row with its inputs and their standardisation, and
either the nodes of its trees or the units of its layers.  Rows to be scored
never leave the JVM and are never shuffled to meet a model:

* trees: every row meets the trees of its model in a broadcast join, and all
  of them go down one level per projection; a leaf leads to itself, so no row
  needs to know how deep its tree is.  The tree outputs are summed per row
  before any exchange.
* networks: a layer is a fold over its inputs that adds each input's weights
  to the sums of all units.

Models are broadcast in blocks of at most ``BROADCAST_NODES`` nodes, so a forest
of any size can be applied.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import BUCKETS, KEY, MAX_HORIZON, TS
from aerocast.functions import scalar as fx
from aerocast.plans import forecast, registry
from aerocast.sources.tables import Tables

#: Tree nodes that one broadcast may hold (28 bytes each).
BROADCAST_NODES = 2_000_000

ROW = [KEY, "origin_ts", "horizon"]
LAYOUT = ("model_id long, tree long, depth int, feature array<int>, threshold array<double>, low array<int>, "
          "high array<int>, value array<double>")


def lay_out(nodes: pd.DataFrame) -> pd.DataFrame:
    """One tree as arrays in the order of its levels, and its depth.

    ``low`` and ``high`` are the places of the children; those of a leaf are its
    own, with a threshold that every input is below.  A missing child or
    a node that two others lead to is an error.
    """
    nodes = nodes.drop_duplicates("node")
    model, tree = int(nodes["model_id"].iloc[0]), int(nodes["tree"].iloc[0])
    place = pd.Series(np.arange(len(nodes)), index=nodes["node"].to_numpy())
    feature = nodes["feature"].to_numpy()
    split = feature >= 0
    children = np.full((2, len(nodes)), -1)
    for side, column in enumerate(("left_node", "right_node")):
        children[side, split] = place.reindex(nodes[column].to_numpy()[split]).fillna(-1)
    levels, level = [], np.array([place.get(0, -1)])
    while len(level):
        if (level < 0).any() or sum(map(len, levels)) + len(level) > len(nodes):
            raise ValueError(f"tree {tree} of model {model} is not complete")
        levels.append(level)
        level = children[:, level[split[level]]].T.ravel()
    order = np.concatenate(levels)
    rank = np.zeros(len(nodes), np.int64)
    rank[order] = np.arange(len(order))
    own, inner = np.arange(len(order)), split[order]
    return pd.DataFrame([{
        "model_id": model, "tree": tree, "depth": len(levels) - 1, "feature": np.where(inner, feature[order], 0),
        "threshold": np.where(inner, nodes["threshold"].to_numpy()[order], np.inf),
        "low": np.where(inner, rank[children[0, order]], own), "high": np.where(inner, rank[children[1, order]], own),
        "value": nodes["value"].to_numpy()[order]}])


def tree_outputs(rows: DataFrame, trees: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``total``, the summed outputs of all trees of each row's ``model_id`` for its inputs ``z``.

    ``trees`` has a row per node.  A row without trees is dropped.
    """
    laid = session.materialise(rows.sparkSession, trees.groupBy("model_id", "tree").applyInPandas(lay_out, LAYOUT), "trees")
    before = Window.orderBy("tree").rowsBetween(Window.unboundedPreceding, -1)
    parts = (laid.groupBy("tree").agg(F.sum(F.size("value")).alias("nodes"), F.max("depth").alias("depth"))
             .withColumn("block", F.floor(F.coalesce(F.sum("nodes").over(before), F.lit(0)) / BROADCAST_NODES))
             .groupBy("block").agg(F.max("depth").alias("depth"), F.min("tree").alias("first"), F.max("tree").alias("last"))).collect()
    outputs = []
    for part in parts:
        chosen = laid.where(F.col("tree").between(part["first"], part["last"]))
        walk = rows.select("model_id", "z", *keys).join(
            F.broadcast(chosen.drop("tree", "depth")), "model_id").withColumn("at", F.lit(0))
        for _ in range(part["depth"]):
            here = F.col("at")
            walk = walk.withColumn("at", F.when(
                F.col("z")[F.col("feature")[here]] <= F.col("threshold")[here], F.col("low")[here]).otherwise(F.col("high")[here]))
        outputs.append(walk.select(*keys, F.col("value")[F.col("at")].alias("output")))
    if not outputs:
        return rows.select(*keys, F.lit(0.0).alias("total")).limit(0)
    every = outputs[0]
    for more in outputs[1:]:
        every = every.unionAll(more)
    return every.groupBy(*keys).agg(F.sum("output").alias("total"))


def packed_layers(layers: DataFrame) -> DataFrame:
    """A row per network: its ``layers`` in order, each with its ``biases`` and, for every input, the ``weights`` to all units."""
    def in_order(value: str, by: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(by).alias("i"), F.col(value).alias("v"))))
        return F.transform(pairs, lambda p: p["v"]).alias(value)

    layers = layers.dropDuplicates(["model_id", "layer", "unit"])
    biases = layers.groupBy("model_id", "layer").agg(in_order("bias", "unit"))
    weights = (layers.select("model_id", "layer", "unit", F.posexplode("weights").alias("input", "weight"))
               .groupBy("model_id", "layer", "input").agg(in_order("weight", "unit"))
               .groupBy("model_id", "layer").agg(in_order("weight", "input")))
    layer = F.struct("layer", F.col("bias").alias("biases"), F.col("weight").alias("weights"))
    return biases.join(weights, ["model_id", "layer"]).groupBy("model_id").agg(F.array_sort(F.collect_list(layer)).alias("layers"))


def network_outputs(rows: DataFrame, layers: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``total``, the output of each row's network for its inputs ``z``; all layers but the last are rectified."""
    networks = session.materialise(rows.sparkSession, packed_layers(layers), "networks")
    count = networks.agg(F.max(F.size("layers"))).first()[0] or 0
    made = rows.select("model_id", F.col("z").alias("x"), *keys).join(F.broadcast(networks), "model_id")
    for i in range(count):
        layer, last = F.col("layers")[i], F.size("layers") - 1
        pairs = F.arrays_zip(F.col("x").alias("x"), layer["weights"].alias("w"))
        sums = F.aggregate(pairs, layer["biases"], lambda total, p: F.zip_with(total, p["w"], lambda t, w: t + w * p["x"]))
        rectified = F.transform(sums, lambda v: F.when(v < 0, 0.0).otherwise(v))
        made = made.withColumn("x", F.when(last < i, F.col("x")).when(last == i, sums).otherwise(rectified))
    return made.select(*keys, F.col("x")[0].alias("total"))


def newest_saved(models: DataFrame) -> dict[str, dict]:
    """The newest saved model of each bucket (a few rows); a bucket without one is an error."""
    newest = models.groupBy("bucket_name").agg(F.max_by(F.struct(*models.columns), F.struct("trained_at", "model_id")).alias("m"))
    found = {r["bucket_name"]: r["m"].asDict() for r in newest.collect()}
    missing = [b for b, _, _ in BUCKETS if b not in found]
    if missing:
        raise registry.MissingChampion(f"no saved model for bucket(s): {', '.join(missing)}")
    return found


def scored(rows: DataFrame, models: dict[str, dict], trees: DataFrame, layers: DataFrame) -> DataFrame:
    """``predicted_aqi`` of every row (``city``, ``origin_ts``, ``horizon``, base inputs) by its bucket's saved model.

    One row per input row, with the model's ``bucket`` and ``algorithm``.
    """
    def own(value: Callable[[dict], Column]) -> Column:
        return forecast.by_bucket({bucket: value(m) for bucket, m in models.items()})

    def inputs(m: dict) -> Column:
        named = registry.model_inputs(m["features"], F.col(KEY), F.col("horizon"))
        return F.array(*[registry.zscore(x, mean, scale) for x, mean, scale in zip(named, m["means"], m["scales"])])

    stored = {r[0] for parts in (trees, layers) for r in parts.select("model_id").distinct().collect()}
    empty = [bucket for bucket, m in models.items() if m["model_id"] not in stored]
    if empty:
        raise registry.MissingChampion(f"the saved model of bucket(s) {', '.join(empty)} has neither trees nor layers")
    ready = rows.select(*ROW, own(lambda m: F.lit(m["model_id"])).alias("model_id"), own(inputs).alias("z"))
    grown = tree_outputs(ready, trees, ROW).withColumn("total", own(
        lambda m: F.lit(m["intercept"]) + F.lit(m["tree_weight"]) * F.col("total")))
    return grown.unionByName(network_outputs(ready, layers, ROW)).select(
        *ROW, fx.horizon_bucket(F.col("horizon")).alias("bucket"), own(lambda m: F.lit(m["algorithm"])).alias("algorithm"),
        fx.clamp_prediction(F.col("total")).alias("predicted_aqi"))


def serve_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 72 hours of every ready city with the saved winner of each bucket."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    models = newest_saved(t.saved_models())
    ready = session.materialise(spark, forecast.ready_rows(t.readings()), "ready")
    rows = ready.withColumn("horizon", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(MAX_HORIZON).cast("bigint"))))
    out = scored(rows, models, t.saved_trees(), t.saved_layers())
    return out.select(KEY, "origin_ts", "horizon", fx.add_hours(F.col("origin_ts"), F.col("horizon")).alias(TS),
                      "bucket", "algorithm", "predicted_aqi")
