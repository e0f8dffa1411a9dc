"""Per-row Shapley attributions of saved tree ensembles (interventional TreeSHAP).

For one row x and one background row r, a tree's prediction as a function
of which inputs come from x (the rest from r) is a sum over leaves.  A leaf
is reached exactly when every split on the path where x and r part ways
takes x's side for the inputs in A and r's side for the inputs in B; its
Shapley contribution is v (|A|-1)! |B|! / (|A|+|B|)! to each input of A and
-v |A|! (|B|-1)! / (|A|+|B|)! to each input of B (Lundberg et al., 2020).
Averaging over the background gives attributions that sum to the row's
prediction minus the mean background prediction.

Trees are read from the saved model (bounded by the model size) and shipped
with the task; rows and background rows meet per series in a co-grouped
``applyInPandas``, so every series is explained in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import BASE_INPUTS, KEY, TS
from aerocast.operators import series as ops
from aerocast.plans import features as fe
from aerocast.plans import registry, saved_models
from aerocast.plans.dataset import complete
from aerocast.sources.tables import Tables


@dataclass
class Tree:
    feature: np.ndarray      # split input per node, -1 for a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    root: int


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """The trees of a saved MLlib random forest or boosted model."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data").collect()
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r["nodeData"])
    trees = []
    for tid in sorted(by_tree):
        rows = by_tree[tid]
        n = max(nd["id"] for nd in rows) + 1
        feat, thr = np.full(n, -1), np.zeros(n)
        left, right, val = np.full(n, -1), np.full(n, -1), np.zeros(n)
        for nd in rows:
            i = nd["id"]
            val[i] = nd["prediction"]
            if nd["leftChild"] >= 0:
                feat[i] = nd["split"]["featureIndex"]
                thr[i] = nd["split"]["leftCategoriesOrThreshold"][0]
                left[i], right[i] = nd["leftChild"], nd["rightChild"]
        children = set(left[left >= 0]) | set(right[right >= 0])
        root = next(i for i in range(n) if i not in children and any(nd["id"] == i for nd in rows))
        trees.append(Tree(feat, thr, left, right, val, root))
    return trees


def predict(tree: Tree, x: np.ndarray) -> float:
    i = tree.root
    while tree.feature[i] >= 0:
        i = tree.left[i] if x[tree.feature[i]] <= tree.threshold[i] else tree.right[i]
    return float(tree.value[i])


@dataclass
class Leaf:
    """A leaf's value and, for each input on the way to it, the range (above ``low``, up to ``high``) that leads there."""
    value: float
    inputs: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def admits(self, x: np.ndarray) -> np.ndarray:
        """Which inputs of each row (last axis) lie in their range; a missing value takes the upper side of each split."""
        at = np.where(np.isnan(x), np.inf, x)[..., self.inputs]
        return (at > self.low) & (at <= self.high)


def leaves(tree: Tree) -> list[Leaf]:
    found, stack = [], [(tree.root, {})]
    while stack:
        i, ranges = stack.pop()
        f = int(tree.feature[i])
        if f < 0:
            low, high = np.array(list(ranges.values()), float).reshape(-1, 2).T
            found.append(Leaf(float(tree.value[i]), np.array(list(ranges), int), low, high))
            continue
        low, high = ranges.get(f, (-np.inf, np.inf))
        stack.append((tree.left[i], {**ranges, f: (low, min(high, tree.threshold[i]))}))
        stack.append((tree.right[i], {**ranges, f: (max(low, tree.threshold[i]), high)}))
    return found


def ensemble_shap(trees: list[Tree], weights: list[float], x: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Mean Shapley values of x over the background rows for a weighted sum of trees.

    Each leaf is judged for all background rows at once: where x alone meets a of
    its ranges and the row alone meets b, and each other range is met by both, the leaf counts.
    """
    out, most = np.zeros(len(x)), max([len(leaf.inputs) for t in trees for leaf in leaves(t)], default=0) + 1
    ours, theirs = np.zeros((2, most, most))
    for a in range(most):
        for b in range(most - a):
            ours[a, b] = factorial(a - 1) * factorial(b) / factorial(a + b) if a else 0
            theirs[a, b] = factorial(a) * factorial(b - 1) / factorial(a + b) if b else 0
    for tree, weight in zip(trees, weights):
        for leaf in leaves(tree):
            own, row = leaf.admits(x), leaf.admits(background)
            reached = (own | row).all(axis=1)
            own_only, row_only = own & ~row[reached], ~own & row[reached]
            a, b = own_only.sum(axis=1), row_only.sum(axis=1)
            np.add.at(out, leaf.inputs, weight * leaf.value * (ours[a, b] @ own_only - theirs[a, b] @ row_only))
    return out / max(len(background), 1)


def attributions(rows: DataFrame, background: DataFrame, key: str, inputs: list[str], trees: list[Tree],
                 weights: list[float]) -> DataFrame:
    """One row per (series, row id, input) with its Shapley value.

    ``rows`` has ``key``, ``row_id`` and the model inputs; ``background`` has
    ``key`` and the inputs.  The trees travel with the function.
    """
    names = list(inputs)

    def explain(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        bg = right[names].to_numpy(dtype=float)
        impacts = [ensemble_shap(trees, weights, x, bg) for x in left[names].to_numpy(dtype=float)]
        # Columns keep their types where a series has a background but no row to explain.
        return left[[key, "row_id"]].loc[left.index.repeat(len(names))].assign(
            feature=np.array(names * len(left), object), impact=np.array(impacts, float).ravel())

    schema = f"{key} string, row_id long, feature string, impact double"
    return rows.groupBy(key).cogroup(background.groupBy(key)).applyInPandas(explain, schema)


def saved_trees(nodes: DataFrame) -> list[Tree]:
    """The trees of one saved model, given by a row per node (bounded by the model's size)."""
    return [Tree(*[t[c].to_numpy() for c in ("feature", "threshold", "left_node", "right_node", "value")], 0)
            for _, t in nodes.dropDuplicates(["tree", "node"]).toPandas().sort_values(["tree", "node"]).groupby("tree")]


def attribute_trees(spark: SparkSession, data_dir: str, bucket: str = "short", horizon: int = 12,
                    background_rows: int = 400) -> DataFrame:
    """Shapley attributions of the saved tree model that serves ``bucket``, for every ready city.

    Each city's newest serving row at ``horizon`` is explained against its
    newest ``background_rows`` serving rows, on standardised inputs.  Returns
    (city, origin_ts, position, feature, impact); a city's impacts add up to its
    forecast minus the mean forecast of the background.
    """
    session.prepare(spark)
    t = Tables(spark, data_dir)
    model = saved_models.newest_saved(t.saved_models())[bucket]
    trees = saved_trees(t.saved_trees().where(F.col("model_id") == model["model_id"]))
    if not trees:
        raise ValueError(f"the saved {model['algorithm']} of bucket {bucket} has no trees")

    def serving() -> DataFrame:  # each side gets its own plan, as co-grouping needs distinct lineages
        return ops.newest_rows(fe.serving_feature_rows(t.readings()), background_rows).withColumn("horizon", F.lit(horizon))

    names = model["features"]
    z = [registry.zscore(x, mean, scale).alias(name) for name, x, mean, scale in zip(
        names, registry.model_inputs(names, F.col(KEY), F.col("horizon")), model["means"], model["scales"])]
    rows = serving().where((F.col("pos") == 1) & complete(BASE_INPUTS)).select(KEY, F.unix_micros(TS).alias("row_id"), *z)
    out = attributions(rows, serving().select(KEY, *z), KEY, names, trees, [model["tree_weight"]] * len(trees))
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature")).cast("int")
    return out.select(KEY, F.timestamp_micros("row_id").alias("origin_ts"), place.alias("position"), "feature", "impact")
