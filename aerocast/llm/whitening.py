"""Whitening: embeddings on their main axes, with unit variance along each.

The covariance of all vectors is summed over the cluster, centred first.  Its
axes come from spectral divide and conquer: the polar factor of the covariance
less a shift is +1 on the axes whose variance exceeds the shift and -1 on the
others, so it gives the projector on either side.  Each side is an invariant
subspace, split again until single axes are left.  Only the sides that hold the
wanted axes are split.  The polar factor is found by dynamically weighted
Halley steps, which use nothing but QR factors (QDWH).

What reaches the driver is bounded by the square of a vector's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.session import materialise

EPS = np.finfo(float).eps
#: Least share of the largest variance that an axis needs to be scaled to one.
LEAST_VARIANCE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: +1 and -1 on its positive and negative axes."""
    x, one = a / np.linalg.norm(a, 2), np.eye(len(a))
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x), 2)
    except np.linalg.LinAlgError:
        low = EPS
    low = min(max(low, EPS), 1.0)
    for _ in range(12):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        s = np.sqrt(1 + d)
        wa = s + np.sqrt(max(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * s), 0)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, one]))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        low, moved = min(low * (wa + wb * low ** 2) / (1 + wc * low ** 2), 1.0), np.linalg.norm(new - x)
        x = new
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def split(v: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the axes of ``v`` with more and with less variance than a shift between them.

    The mean variance lies between the extremes.  Where an axis is so near to it
    that the sides mix, other shifts are tried and the cleanest split is taken.
    """
    size, mean, best = len(v), np.trace(v) / len(v), None
    spread = np.sqrt(max(np.sum(v * v) / size - mean ** 2, 0))
    for step in (0, 0.37, -0.37, 0.11, -0.11, 0.71, -0.71):
        projector = (polar_factor(v - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        upper = int(round(np.trace(projector)))
        if not 0 < upper < size:
            continue
        start = random.standard_normal((size, size))
        for _ in range(2):
            start = np.linalg.qr(np.hstack([projector @ start[:, :upper], start[:, upper:] - projector @ start[:, upper:]]))[0]
        mixed = np.linalg.norm(start[:, :upper].T @ v @ start[:, upper:])
        if best is None or mixed < best[0]:
            best = mixed, start[:, :upper], start[:, upper:]
        if mixed <= 10 * size * EPS * np.linalg.norm(v):
            break
    if best is None:
        raise ArithmeticError("no shift separates the axes")
    return best[1:]


def main_axes(v: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` axes (columns) of the symmetric ``v`` with the most variance, in falling order."""
    random = np.random.default_rng(0)

    def down(basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        inner = basis.T @ v @ basis
        inner = (inner + inner.T) / 2
        across = np.linalg.norm(inner - np.diag(np.diag(inner)))
        if across <= EPS * np.linalg.norm(v):
            return [basis[:, i] for i in np.argsort(-np.diag(inner), kind="stable")[:wanted]]
        upper, lower = split(inner, random)
        found = down(basis @ upper, wanted)
        return found + (down(basis @ lower, wanted - len(found)) if len(found) < wanted else [])

    axes = np.column_stack(down(np.eye(len(v)), min(count, len(v))))
    return axes[:, np.argsort(-np.einsum("ij,ik,kj->j", axes, v, axes), kind="stable")]


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def added(parts: DataFrame) -> np.ndarray:
    """Sum of the partial matrices of all tasks, given by rows (``i``, ``cells``); rows are added up apart from each other."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": part["i"].iloc[:1], "cells": [np.sum(np.stack(part["cells"]), axis=0)]})

    rows = parts.groupBy("i").applyInPandas(add, parts.schema).orderBy("i").toPandas()["cells"]
    return np.stack(rows)


def totals(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum of all vectors, exact for whole numbers."""
    kind = rows.schema[column].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(matrix(b.column(0), size).sum(0) for b in batches)
        if isinstance(sums, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([sums])], ["i", "cells"])

    return added(rows.select(column).mapInArrow(add, f"i long, cells {kind}"))[0]


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all vectors (divisor ``n``), centred on ``mean`` before they are multiplied."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0
        for batch in batches:
            x = matrix(batch.column(0), len(mean)) - mean
            products = products + x.T @ x
        if isinstance(products, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(list(products))], ["i", "cells"])

    return added(rows.select(column).mapInArrow(multiply, "i long, cells array<double>")) / n


def whole_steps(vector: Column, steps: int = 1024, offset: int = 100_000) -> Column:
    """Entries as whole numbers of 1/``steps`` above -``offset``; null if the vector or an entry is null, or one isn't finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset))


def whiten(rows: DataFrame, keep: list[str], vector: str, components: int = 8) -> DataFrame:
    """Every vector of whole numbers (array<long>) on the main axes of all: one row per input row and component.

    Columns: ``keep``; ``component`` from 1 by falling variance; ``n`` vectors; ``deviation``, the sum over entries
    of (n * x - total)^2 (null beyond 64 bits); ``whitened``; ``explained``, the axis's share of the variance; ``identity_error``,
    the largest difference between the covariance of ``whitened`` and the identity.

    Null vectors are dropped, and so are those of another length than most have (the
    longer one if two are as frequent).  Axes without variance are left out, so equal vectors, or none, give
    no rows.  Repeated rows stay and count each; other columns are ignored.
    """
    spark, names = rows.sparkSession, [f"keep{i}" for i in range(len(keep))]
    found = materialise(spark, rows.where(F.col(vector).isNotNull()).select(
        *[F.col(k).alias(n) for k, n in zip(keep, names)], F.col(vector).alias("x")), "vectors")
    usual = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "x"), "deviation long, y array<double>"])
    n, size = (usual["count"], usual["size"]) if usual else (0, 0)
    found = found.where(F.size("x") == size)
    axes, scales, shares = np.zeros((size, 0)), np.zeros(0), np.zeros(0)
    if size:
        total = totals(found, "x", size)
        v = covariance(found, "x", total / n, n)
        if np.trace(v) > 0:
            axes = main_axes(v, components)
            variances = np.einsum("ij,ik,kj->j", axes, v, axes)
            kept = variances > LEAST_VARIANCE * variances[0]
            axes, scales, shares = axes[:, kept], np.sqrt(variances[kept]), variances[kept] / np.trace(v)
    count = len(scales)
    if not count:
        empty = found.select(*names, F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("y")).limit(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(len(names)), size)
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 62
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            y = (x - total / n) @ axes / scales
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], deviation, pa.array(list(y), pa.list_(pa.float64()))], [*names, "deviation", "y"])

    made = materialise(spark, found.select(*names, "x").mapInArrow(project, schema), "whitened") if count else empty
    error = float(np.abs(covariance(made, "y", totals(made, "y", count) / n, n) - np.eye(count)).max()) if count else 0.0
    return made.select(
        *[F.col(i).alias(k) for i, k in zip(names, keep)], F.posexplode("y").alias("place", "whitened"), "deviation").select(
        *keep, (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(s)) for s in shares] or [F.lit(0.0)])[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
