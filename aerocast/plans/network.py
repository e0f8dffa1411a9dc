"""The optional neural-network candidate, trained data-parallel.

Layers 64 and 32 with ReLU and dropout 0.3 / 0.2, one linear output,
squared loss, Adam, batches of 512, up to 30 epochs, early stopping with
patience 3 on a 10% validation split, best weights restored.

Each epoch the current weights (about 4,000 numbers) go to every task;
each partition runs one pass of Adam over its own rows in ``mapInPandas``
and returns its weights and row count; the new weights are the row-weighted
average (federated averaging, McMahan et al., 2017).  Rows never leave
their partition; only weight vectors reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = (64, 32)
DROPOUT = (0.3, 0.2)


@dataclass
class Network:
    weights: list[np.ndarray]   # W1, b1, W2, b2, W3, b3


def _init(k: int, seed: int = 42) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = [k, *LAYERS, 1]
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        out += [rng.uniform(-1, 1, (a, b)) * np.sqrt(6.0 / (a + b)), np.zeros(b)]
    return out


def _forward(w, x, rng=None):
    h, cache = x, []
    for i in range(len(LAYERS)):
        z = h @ w[2 * i] + w[2 * i + 1]
        a = np.maximum(z, 0.0)
        mask = None
        if rng is not None:
            mask = (rng.random(a.shape) >= DROPOUT[i]) / (1.0 - DROPOUT[i])
            a = a * mask
        cache.append((h, z, mask))
        h = a
    return (h @ w[-2] + w[-1])[:, 0], cache, h


def _predict(w, x) -> np.ndarray:
    return _forward(w, x)[0]


def _local_epoch(w, x, y, lr=1e-3, batch=512, seed=0):
    """One pass of Adam over the partition's rows; returns the new weights."""
    rng = np.random.default_rng(seed)
    w = [p.copy() for p in w]
    m = [np.zeros_like(p) for p in w]
    v = [np.zeros_like(p) for p in w]
    order = rng.permutation(len(y))
    for step, start in enumerate(range(0, len(y), batch), start=1):
        idx = order[start:start + batch]
        xb, yb = x[idx], y[idx]
        out, cache, last = _forward(w, xb, rng)
        g_out = (2.0 / len(yb)) * (out - yb)[:, None]
        grads = [None] * len(w)
        grads[-2], grads[-1] = last.T @ g_out, g_out.sum(0)
        g = g_out @ w[-2].T
        for i in reversed(range(len(LAYERS))):
            h, z, mask = cache[i]
            if mask is not None:
                g = g * mask
            g = g * (z > 0)
            grads[2 * i], grads[2 * i + 1] = h.T @ g, g.sum(0)
            g = g @ w[2 * i].T
        for j, gr in enumerate(grads):
            m[j] = 0.9 * m[j] + 0.1 * gr
            v[j] = 0.999 * v[j] + 0.001 * gr * gr
            mh, vh = m[j] / (1 - 0.9 ** step), v[j] / (1 - 0.999 ** step)
            w[j] = w[j] - lr * mh / (np.sqrt(vh) + 1e-7)
    return w


def _flatten(w):
    return np.concatenate([p.ravel() for p in w])


def _unflatten(flat, like):
    out, i = [], 0
    for p in like:
        out.append(flat[i:i + p.size].reshape(p.shape))
        i += p.size
    return out


def fit(spark: SparkSession, train: DataFrame, label: str = "target_aqi", features: str = "features",
        epochs: int = 30, patience: int = 3, seed: int = 42) -> Network:
    """Train on a DataFrame with a vector column ``features`` and ``label``."""
    k = len(train.select(features).first()[0])
    rows = train.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"),
                        (F.abs(F.xxhash64(features, label)) % 10 == 0).alias("val"))
    fit_rows, val_rows = rows.where(~F.col("val")), rows.where(F.col("val"))
    w = _init(k, seed)
    best, best_loss, bad = w, float("inf"), 0
    for epoch in range(epochs):
        flat = spark.sparkContext.broadcast(_flatten(w))
        shapes = [p.shape for p in w]

        def train_part(batches, flat=flat, shapes=shapes, epoch=epoch):
            like = [np.zeros(s) for s in shapes]
            parts = list(batches)
            if not parts:
                return
            pdf = pd.concat(parts)
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            new = _local_epoch(_unflatten(flat.value, like), x, y, seed=seed + epoch)
            yield pd.DataFrame({"n": [len(y)], "w": [_flatten(new).tolist()]})

        parts = fit_rows.mapInPandas(train_part, "n long, w array<double>").collect()
        total = sum(p["n"] for p in parts)
        w = _unflatten(sum(np.array(p["w"]) * p["n"] for p in parts) / total, w)
        loss = mse(spark, Network(w), val_rows)
        if loss < best_loss - 1e-12:
            best, best_loss, bad = w, loss, 0
        else:
            bad += 1
            if bad >= patience:
                break
    return Network(best)


def _predict_udf(net: Network):
    @F.pandas_udf("double")
    def run(x: pd.Series) -> pd.Series:
        return pd.Series(_predict(net.weights, np.stack(x.to_numpy()).astype(float)))
    return run


def mse(spark: SparkSession, net: Network, rows: DataFrame) -> float:
    e = _predict_udf(net)(F.col("x")) - F.col("y")
    r = rows.agg(F.avg(e * e)).first()[0]
    return float("inf") if r is None else float(r)


def predict(net: Network, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``prediction`` (an Arrow-batched pandas UDF over the feature vectors)."""
    return df.withColumn("prediction", _predict_udf(net)(vector_to_array(F.col(features))))


def save(spark: SparkSession, net: Network, path: str) -> None:
    """Write the layer shapes and weights as a one-row Parquet table."""
    shapes = [list(p.shape) for p in net.weights]
    spark.createDataFrame([(shapes, _flatten(net.weights).tolist())], "shapes array<array<int>>, w array<double>") \
        .write.mode("error").parquet(path)


def load(spark: SparkSession, path: str) -> Network:
    r = spark.read.parquet(path).first()
    like = [np.zeros(tuple(s)) for s in r["shapes"]]
    return Network(_unflatten(np.array(r["w"]), like))
