"""Declared schemas and readers for the stored tables.

Readers never infer a schema.  Stored doubles may hold NaN where a value is
missing; every reader turns NaN into NULL so that averages, counts and
comparisons treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.config import MEASURES

D, L, S, TSX = T.DoubleType(), T.LongType(), T.StringType(), T.TimestampType()

READINGS_SCHEMA = T.StructType(
    [T.StructField("timestamp", TSX), T.StructField("city", S)]
    + [T.StructField(m, D) for m in MEASURES]
    + [T.StructField(c, L) for c in ("hour", "day_of_week", "day_of_month", "month")]
    + [T.StructField("aqi_change_rate", D), T.StructField("ingested_at", TSX)]
)
CITIES_SCHEMA = T.StructType([
    T.StructField("city", S), T.StructField("display_name", S),
    T.StructField("lat", D), T.StructField("lon", D),
])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("response_id", L), T.StructField("city", S), T.StructField("feed", S),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", TSX), T.StructField("body", S),
])
POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", L), T.StructField("city", S), T.StructField("fetched_at", TSX),
    T.StructField("pollutant_json", S), T.StructField("weather_json", S),
])
FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", L), T.StructField("city", S), T.StructField("origin_ts", TSX),
    T.StructField("horizon", L), T.StructField("model_version", L),
    T.StructField("predicted_aqi", D), T.StructField("issued_at", TSX),
])
METRICS_TYPE = T.StructType([
    T.StructField("rmse", D), T.StructField("mae", D), T.StructField("r2", D),
])
REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", L), T.StructField("bucket_name", S), T.StructField("version", L),
    T.StructField("algorithm", S), T.StructField("model_path", S),
    T.StructField("features", T.ArrayType(S)), T.StructField("means", T.ArrayType(D)),
    T.StructField("scales", T.ArrayType(D)), T.StructField("coefficients", T.ArrayType(D)),
    T.StructField("intercept", D), T.StructField("metrics", METRICS_TYPE),
    T.StructField("trained_at", TSX),
])
SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", L), T.StructField("bucket_name", S), T.StructField("algorithm", S),
    T.StructField("features", T.ArrayType(S)), T.StructField("means", T.ArrayType(D)),
    T.StructField("scales", T.ArrayType(D)), T.StructField("intercept", D), T.StructField("tree_weight", D),
    T.StructField("trained_at", TSX),
])
SAVED_TREES_SCHEMA = T.StructType([
    T.StructField("model_id", L), T.StructField("tree", L), T.StructField("node", L), T.StructField("feature", L),
    T.StructField("threshold", D), T.StructField("left_node", L), T.StructField("right_node", L),
    T.StructField("value", D),
])
SAVED_LAYERS_SCHEMA = T.StructType([
    T.StructField("model_id", L), T.StructField("layer", L), T.StructField("unit", L),
    T.StructField("weights", T.ArrayType(D)), T.StructField("bias", D),
])


def nan_to_null(c: Column) -> Column:
    """NULL where the double is NaN, the value otherwise."""
    return F.nanvl(c, F.lit(None).cast("double"))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def normalise_readings(df: DataFrame) -> DataFrame:
    """NaN to NULL in every double column; nothing else changes."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored observation table, NaN read as NULL."""
    return normalise_readings(_read(spark, path, READINGS_SCHEMA))


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CITIES_SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Landed history responses as they are; some were landed twice.  Remove copies after parsing, so that no body is shuffled."""
    return _read(spark, path, ARCHIVE_SCHEMA)


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed live polls as they are; some were delivered twice.  Remove copies after parsing, as for responses."""
    return _read(spark, path, POLLS_SCHEMA)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Issued forecasts, once per forecast id (repeated rows are identical)."""
    return _read(spark, path, FORECASTS_SCHEMA).dropDuplicates(["forecast_id"])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, REGISTRY_SCHEMA)


class Tables:
    """Paths of one data folder, and readers for its tables."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.path("readings"))

    def cities(self) -> DataFrame:
        return read_cities(self.spark, self.path("cities"))

    def archive(self) -> DataFrame:
        return read_archive(self.spark, self.path("archive_responses"))

    def polls(self) -> DataFrame:
        return read_polls(self.spark, self.path("live_polls"))

    def forecasts(self) -> DataFrame:
        return read_forecasts(self.spark, self.path("issued_forecasts"))

    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("model_registry"))

    def saved_models(self) -> DataFrame:
        return _read(self.spark, self.path("saved_models"), SAVED_MODELS_SCHEMA)

    def saved_trees(self) -> DataFrame:
        return _read(self.spark, self.path("saved_trees"), SAVED_TREES_SCHEMA)

    def saved_layers(self) -> DataFrame:
        return _read(self.spark, self.path("saved_layers"), SAVED_LAYERS_SCHEMA)
