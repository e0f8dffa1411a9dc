"""The daily retraining replayed over the whole history.

Every day's ridge model is trained on what was known that morning: examples
whose label time lies before the day.  The ridge equations are sums over
examples, so those of one day are the running sum of what each label day adds:

1. a row per series and hour holds its inputs and all its labels, written once;
2. tasks add these up to one matrix of products per bucket and label day;
   rows are stored by time, so each task meets few days;
3. the matrices' cells are summed over the days before, one window per cell,
   so the work is spread however long the history is;
4. each day costs one small solve, and days are solved in parallel;
5. a row's predictions for all its horizons differ by one slope, so the day's
   examples are scored without copying rows.

Labels are read as whole arrays, never one by one.

No training row is read again for a later day.  Inputs are centred on typical
values first, so that the products keep their precision.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import BASE_INPUTS, BUCKETS, KEY, TS
from aerocast.plans import dataset as ds
from aerocast.plans import features as fe
from aerocast.plans.reports import configured_cities
from aerocast.sources.tables import Tables

#: Matrices that a task holds before it passes them on (4 kB each).
HELD_MATRICES = 5_000
#: Models (three a day, 300 bytes each) that may be broadcast.
BROADCAST_MODELS = 200_000


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of doubles as rows of a matrix, null as NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def by_day(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each day that rows of the batch start on, counted from 1970, and the places of its rows."""
    day = batch["day"].to_numpy()
    order = np.argsort(day, kind="stable")
    days, starts = np.unique(day[order], return_index=True)
    yield from zip(days.tolist(), np.split(order, starts[1:]))


def day_products(k: int):
    """Per bucket and label day, the sums of products of one, ``k`` inputs, the horizon and the label.

    ``sums`` has the upper triangle by rows; ``ends`` has each input's least value and
    the least of its negative, which tell whether it ever changed.
    """
    triangle = np.triu_indices(k + 3)

    def products(x: np.ndarray, y: np.ndarray, known: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used = known.any(axis=1)
        x, y, known = x[used], y[used], known[used].astype(float)
        y = np.where(known > 0, y, 0.0)
        left, cells = np.column_stack([np.ones(len(x)), x]), np.zeros((k + 3, k + 3))
        cells[:k + 1, :k + 1] = left.T @ (left * known.sum(axis=1)[:, None])
        cells[:k + 1, k + 1], cells[:k + 1, k + 2] = left.T @ (known @ h), left.T @ y.sum(axis=1)
        cells[k + 1, k + 1:] = (known @ (h * h)).sum(), (y @ h).sum()
        return cells[triangle], np.concatenate([x.min(0), (-x).min(0)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array([b for b, _ in held], pa.string()), "date": pa.array([d for _, d in held], pa.int32()).cast(pa.date32()),
                "sums": pa.array([s.tolist() for s, _ in held.values()], pa.list_(pa.float64())),
                "ends": pa.array([e.tolist() for _, e in held.values()], pa.list_(pa.float64()))})

        for batch in batches:
            x, targets, hour = matrix(batch["x"]), matrix(batch["targets"]), batch["hour"].to_numpy()
            for day, at in by_day(batch):
                for bucket, low, high in BUCKETS:
                    h, y = np.arange(low, high + 1), targets[at, low - 1:high]
                    known, ahead = ~np.isnan(y), (hour[at, None] + h) // 24
                    for days in range(low // 24, (23 + high) // 24 + 1):
                        falls = known & (ahead == days)
                        if falls.any():
                            sums, ends = products(x[at], y, falls, h.astype(float))
                            if (bucket, day + days) in held:
                                before = held[bucket, day + days]
                                sums, ends = before[0] + sums, np.minimum(before[1], ends)
                            held[bucket, day + days] = sums, ends
            if len(held) > HELD_MATRICES:
                yield passed_on()
                held.clear()
        yield passed_on()

    return run


def solve_day(sums: np.ndarray, ends: np.ndarray, k: int, alpha: float) -> tuple[int, float, np.ndarray]:
    """Number of examples, constant and one weight for each of the ``k`` inputs and the horizon, on centred inputs."""
    cells = np.zeros((k + 3, k + 3))
    cells[np.triu_indices(k + 3)] = sums
    cells = cells + np.triu(cells, 1).T
    n, total, label = cells[0, 0], cells[0, 1:-1], cells[0, -1]
    mean = total / n
    spread = cells[1:-1, 1:-1] - np.outer(mean, total)
    fixed = np.append(ends[:k] == -ends[k:], n * cells[k + 1, k + 1] == total[-1] ** 2)
    spread[fixed], spread[:, fixed] = 0, 0
    scale = np.where(fixed, 1.0, np.sqrt(np.maximum(np.diag(spread), 0) / n))
    scale[scale == 0] = 1.0
    with_label = np.where(fixed, 0.0, cells[1:-1, -1] - mean * label)
    start, weights = ds.solve_ridge((n, label, np.zeros(k + 1), spread / np.outer(scale, scale), with_label / scale), alpha)
    weights = weights / scale
    return int(n), float(start - weights @ mean), weights


def with_day(rows: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` and ``targets`` of each row, and the ``day`` and ``hour`` it starts on."""
    return rows.select(F.unix_date(F.to_date(TS)).alias("day"), F.hour(TS).alias("hour"), "targets", *columns)


def daily_models(rows: DataFrame, inputs: list[Column], alpha: float = ds.RIDGE_ALPHA) -> DataFrame:
    """A ridge model per bucket and day, of all labels before it: ``bucket``, ``date``, ``train_rows``, ``start``, ``weights``.

    Only days up to the last label day have a model, and only if a label precedes them.
    """
    k = len(inputs)
    parts = with_day(rows, F.array(*inputs).alias("x")).mapInArrow(
        day_products(k), "bucket string, date date, sums array<double>, ends array<double>")
    cells = parts.select("bucket", "date", F.posexplode(F.concat("sums", "ends")).alias("cell", "x")).groupBy(
        "bucket", "date", "cell").agg(F.sum("x").alias("total"), F.min("x").alias("least"))
    so_far = Window.partitionBy("bucket", "cell").orderBy("date")
    size = (k + 3) * (k + 4) // 2
    running = cells.select(
        "bucket", "date", "cell", F.lead("date").over(so_far).alias("next"),
        F.when(F.col("cell") < size, F.sum("total").over(so_far)).otherwise(F.min("least").over(so_far)).alias("x"))
    days = running.where(F.col("next").isNotNull()).groupBy("bucket", "date", "next").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cell", "x"))), lambda c: c["x"]).alias("cells"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solved = [solve_day(np.asarray(c[:size]), np.asarray(c[size:]), k, alpha) for c in batch["cells"]]
            yield pd.DataFrame({"bucket": batch["bucket"], "date": batch["date"], "next": batch["next"],
                                "train_rows": [s[0] for s in solved], "start": [s[1] for s in solved],
                                "weights": [s[2].tolist() for s in solved]})

    models = days.mapInPandas(solve, "bucket string, date date, next date, train_rows long, start double, weights array<double>")
    # A model serves from the day after its last label day to the next label day.
    return models.withColumn("date", F.explode(F.sequence(F.date_add("date", 1), F.col("next")))).drop("next")


def squared_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket and day: labels of the day's rows, and the squared errors of the day's model and of the row's own AQI."""
    found: dict = defaultdict(lambda: np.zeros(3))
    for batch in batches:
        targets, levels, slopes, aqi = matrix(batch["targets"]), matrix(batch["levels"]), matrix(batch["slopes"]), batch["aqi"].to_numpy()
        for day, at in by_day(batch):
            for i, (bucket, low, high) in enumerate(BUCKETS):
                y, level, slope = targets[at, low - 1:high], levels[at, i, None], slopes[at, i, None]
                known = ~np.isnan(y)
                if known.any() and not np.isnan(level).all():
                    guess = np.maximum(level + slope * np.arange(low, high + 1), 0.0)
                    found[bucket, day] += known.sum(), ((guess - y)[known] ** 2).sum(), ((aqi[at, None] - y)[known] ** 2).sum()
    n, error, naive = np.array(list(found.values())).reshape(-1, 3).T
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array([b for b, _ in found], pa.string()), "date": pa.array([d for _, d in found], pa.int32()).cast(pa.date32()),
        "n": pa.array(n.astype(np.int64)), "error": pa.array(error), "naive": pa.array(naive)})


def replay(readings: DataFrame, slugs: list[str], alpha: float = ds.RIDGE_ALPHA) -> DataFrame:
    """Errors of each bucket's and day's model on the examples that start on the day, and of the row's own AQI as forecast."""
    spark = readings.sparkSession
    rows = fe.training_features_with_targets(readings).where(ds.complete(BASE_INPUTS))
    rows = session.materialise(spark, rows.repartitionByRange(
        max(spark.sparkContext.defaultParallelism * 4, 8), TS, KEY), "complete-rows")
    named = ds.model_input_columns(slugs)[:-1]
    typical = rows.agg(*[F.avg(x).alias(name) for name, x in named]).first()
    inputs = [x - F.lit(float(typical[name] or 0)) for name, x in named]

    models = session.materialise(spark, daily_models(rows, inputs, alpha), "daily-models")
    few = models.count() <= BROADCAST_MODELS
    # One row per day with the models of all buckets; a bucket without one has no start.
    served = models.groupBy("date").pivot("bucket", [b for b, _, _ in BUCKETS]).agg(
        F.first("train_rows").alias("train_rows"), F.first("start").alias("start"), F.first("weights").alias("weights"))
    tested = rows.join(F.broadcast(served) if few else served, F.to_date(TS) == F.col("date"))

    def level(bucket: str) -> Column:
        return reduce(lambda total, i: total + F.col(f"{bucket}_weights")[i] * inputs[i], range(len(inputs)), F.col(f"{bucket}_start"))

    levels = F.array(*[level(b) for b, _, _ in BUCKETS]).alias("levels")
    slopes = F.array(*[F.col(f"{b}_weights")[len(inputs)] for b, _, _ in BUCKETS]).alias("slopes")
    errors = with_day(tested, F.col("aqi").cast("double").alias("aqi"), levels, slopes).mapInArrow(
        squared_errors, "bucket string, date date, n long, error double, naive double")
    scores = errors.groupBy("bucket", "date").agg(
        F.sum("n").alias("test_rows"), F.sum("error").alias("error"), F.sum("naive").alias("naive")).join(
        models.select("bucket", "date", "train_rows"), ["bucket", "date"])
    return scores.select(
        "bucket", "date", "train_rows", "test_rows", F.sqrt(F.col("error") / F.col("test_rows")).alias("rmse"),
        F.sqrt(F.col("naive") / F.col("test_rows")).alias("naive_rmse"),
        F.when(F.col("naive") > 0, 1 - F.col("error") / F.col("naive")).alias("skill"))


def replay_daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ridge model, trained only on what was known then, against a naive forecast."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    return replay(t.readings(), configured_cities(t.registry()))
