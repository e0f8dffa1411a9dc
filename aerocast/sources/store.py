"""The observation store: a base table plus append-only loads.

Loads never rewrite stored rows.  Each load is written to its own folder
under the store's append path.  A row of a stream also names its poll and a
revision: when a late poll changes what an appended row should say, a later
load repeats the row with a higher revision, and readers take the highest.
Rows of the base table are never revised.  Keys are kept unique by
anti-joining every load against the store before writing; that is safe for
one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.sources.tables import READINGS_SCHEMA, normalise_readings

STORED_FIELDS = READINGS_SCHEMA.fieldNames()
LOAD_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("poll_id", T.LongType()), T.StructField("revision", T.LongType())])


class ObservationStore:
    def __init__(self, spark: SparkSession, base_path: str, append_path: str):
        self.spark = spark
        self.base_path = base_path
        self.append_path = append_path.rstrip("/")
        empty = spark.createDataFrame([], READINGS_SCHEMA)
        empty.write.mode("ignore").parquet(f"{self.append_path}/load-initial")

    def loads(self, but: str | None = None) -> DataFrame:
        """Appended rows as they stand, with ``poll_id`` and ``revision`` (both null for batch loads); ``but`` leaves one load out."""
        rows = self.spark.read.schema(LOAD_SCHEMA).parquet(f"{self.append_path}/load-*")
        if but:
            rows = rows.where(~F.contains(F.col("_metadata.file_path"), F.lit(f"/{but}/")))
        # City and time stay grouping keys in the result, so a later filter on them reaches the files.
        others = [c for c in LOAD_SCHEMA.fieldNames() if c not in ("city", "timestamp")]
        newest = F.max_by(F.struct(*others), F.coalesce("revision", F.lit(-1))).alias("row")
        return normalise_readings(rows.groupBy("city", "timestamp").agg(newest).select("city", "timestamp", "row.*").select(
            *LOAD_SCHEMA.fieldNames()))

    def appended(self) -> DataFrame:
        return self.loads().select(*STORED_FIELDS)

    def base(self) -> DataFrame:
        return normalise_readings(self.spark.read.schema(READINGS_SCHEMA).parquet(self.base_path))

    def read(self) -> DataFrame:
        """Every stored row, NaN read as NULL."""
        return self.base().unionByName(self.appended())

    def keys_between(self, lo, hi) -> DataFrame:
        """Stored (city, timestamp, aqi) whose time lies in [lo, hi]; the time
        filter reaches the Parquet scan of both parts."""
        r = self.read().select("city", "timestamp", "aqi")
        return r.where(F.col("timestamp").between(lo, hi)) if lo is not None else r.limit(0)

    def append(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as one new load and return them as written."""
        path = f"{self.append_path}/load-{uuid.uuid4().hex}"
        rows.select(*STORED_FIELDS).write.mode("error").parquet(path)
        return self.spark.read.schema(READINGS_SCHEMA).parquet(path)

    def append_batch(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a stream batch's rows as its load ``name``; a retry of the batch replaces what a failed attempt left."""
        path = f"{self.append_path}/{name}"
        rows.select(*LOAD_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(LOAD_SCHEMA).parquet(path)
