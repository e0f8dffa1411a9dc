"""The model registry: resolving champions and choosing winners.

A registry row describes one trained model of one horizon bucket: its
algorithm, where it is saved, its input order, the standardisation of each
input and, for linear models, the coefficients.  The newest version of each
bucket serves.  Champion rows are bounded by the number of buckets, so they
are read on the driver and compiled into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import ALGORITHM_ORDER, BASE_INPUTS, BUCKETS, KEY
from aerocast.sources.tables import Tables

CHAMPION_COLUMNS = ["bucket_name", "version", "algorithm", "model_path", "features", "means", "scales",
                    "coefficients", "intercept", "trained_at"]


class MissingChampion(RuntimeError):
    """A horizon bucket has no registered model."""


@dataclass(frozen=True)
class Champion:
    bucket: str
    version: int
    algorithm: str
    model_path: str
    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float] | None
    intercept: float | None

    @property
    def is_linear(self) -> bool:
        return self.coefficients is not None and self.intercept is not None


def newest_per_bucket(registry: DataFrame) -> DataFrame:
    """The highest version of every bucket (a ``max_by`` aggregation)."""
    row = F.struct(*[F.col(c) for c in CHAMPION_COLUMNS])
    return registry.groupBy("bucket_name").agg(F.max_by(row, F.col("version")).alias("r")).select("r.*")


def resolve_champions(registry: DataFrame) -> dict[str, Champion]:
    """The serving model of each bucket; a bucket without a model is an error."""
    rows = {r["bucket_name"]: r for r in newest_per_bucket(registry).collect()}
    missing = [b for b, _, _ in BUCKETS if b not in rows]
    if missing:
        raise MissingChampion(f"no registered model for bucket(s): {', '.join(missing)}")
    out = {}
    for b, _, _ in BUCKETS:
        r = rows[b]
        out[b] = Champion(b, r["version"], r["algorithm"], r["model_path"], list(r["features"]),
                          list(r["means"]), list(r["scales"]),
                          None if r["coefficients"] is None else list(r["coefficients"]), r["intercept"])
    return out


def model_inputs(features: list[str], key: Column, horizon: Column) -> list[Column]:
    """Column expressions for each named model input, in order.

    Base inputs are columns of the feature matrix; ``city_<slug>`` is 1.0 for
    that series and 0.0 otherwise; ``horizon`` is the forecast horizon.
    """
    out = []
    for f in features:
        if f in BASE_INPUTS:
            out.append(F.col(f).cast("double"))
        elif f == "horizon":
            out.append(horizon.cast("double"))
        elif f.startswith("city_"):
            out.append(F.when(key == F.lit(f[len("city_"):]), 1.0).otherwise(0.0))
        else:
            raise ValueError(f"unknown model input {f!r}")
    return out


def zscore(x: Column, mean: float, scale: float) -> Column:
    """(x - mean) / scale; a zero scale is read as 1 (a constant input)."""
    return (x - F.lit(float(mean))) / F.lit(float(scale) if scale else 1.0)


def standardised(champion: Champion, inputs: list[Column]) -> list[Column]:
    """Z-scores of each input with the champion's stored means and scales."""
    return [zscore(x, m, s) for x, m, s in zip(inputs, champion.means, champion.scales)]


def linear_prediction(champion: Champion, key: Column, horizon: Column) -> Column:
    """Raw (unclamped) prediction of a linear champion as one expression."""
    if not champion.is_linear:
        raise ValueError(f"{champion.bucket} champion ({champion.algorithm}) is not linear")
    z = standardised(champion, model_inputs(champion.features, key, horizon))
    expr = F.lit(float(champion.intercept))
    for c, zi in zip(champion.coefficients, z):
        expr = expr + F.lit(float(c)) * zi
    return expr


def load_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model of each horizon bucket; fails if a bucket has none."""
    session.prepare(spark)
    reg = Tables(spark, data_dir).registry()
    resolve_champions(reg)
    return newest_per_bucket(reg).select(*CHAMPION_COLUMNS)


LOAD_CHAMPIONS_SQL = """
SELECT bucket_name, version, algorithm, model_path, features, means, scales, coefficients, intercept, trained_at
FROM (SELECT *, row_number() OVER (PARTITION BY bucket_name ORDER BY version DESC) AS rn FROM model_registry)
WHERE rn = 1
"""


def algorithm_rank(algorithm: Column) -> Column:
    order = F.array(*[F.lit(a) for a in ALGORITHM_ORDER])
    pos = F.array_position(order, algorithm)
    return F.when(pos > 0, pos).otherwise(F.lit(len(ALGORITHM_ORDER) + 1))


def best_by_rmse(candidates: DataFrame, group: str) -> DataFrame:
    """Lowest RMSE per group; ties go to the algorithm order, then the higher version."""
    order = F.struct(F.col("metrics.rmse").alias("rmse"), algorithm_rank(F.col("algorithm")).alias("a"),
                     (-F.col("version")).alias("v"))
    row = F.struct("version", "algorithm", "metrics")
    return (candidates.where(F.col("metrics.rmse").isNotNull()).groupBy(group)
            .agg(F.min_by(row, order).alias("w"))
            .select(group, "w.version", "w.algorithm", F.col("w.metrics.rmse").alias("rmse"),
                    F.col("w.metrics.mae").alias("mae"), F.col("w.metrics.r2").alias("r2")))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket, the registered model with the lowest holdout RMSE."""
    session.prepare(spark)
    return best_by_rmse(Tables(spark, data_dir).registry(), "bucket_name")


SELECT_CHAMPION_SQL = """
SELECT bucket_name, version, algorithm, rmse, mae, r2 FROM (
  SELECT bucket_name, version, algorithm, metrics.rmse AS rmse, metrics.mae AS mae, metrics.r2 AS r2,
    row_number() OVER (PARTITION BY bucket_name ORDER BY metrics.rmse,
      CASE algorithm WHEN 'ridge' THEN 1 WHEN 'random_forest' THEN 2 WHEN 'gradient_boosting' THEN 3
                     WHEN 'neural_network' THEN 4 ELSE 5 END, version DESC) AS rn
  FROM model_registry WHERE metrics.rmse IS NOT NULL)
WHERE rn = 1
"""

__all__ = ["Champion", "MissingChampion", "resolve_champions", "linear_prediction", "KEY"]
