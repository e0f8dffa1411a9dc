"""Spells of unhealthy air, and whether the issued forecasts warned of them.

A spell is an unbroken run of hours above the alert threshold on a city's
filled hourly grid.  Forecasts reach their spell by an equality join on city
and hour, so neither a long spell nor a busy city is compared row by row; what
they add is counted per run first, which combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import ALERT_THRESHOLD, KEY, TRAINING, TS
from aerocast.functions import scalar as fx
from aerocast.operators import series as ops
from aerocast.plans import features as fe
from aerocast.sources.tables import FORECASTS_SCHEMA, Tables, nan_to_null


def spell_hours(grid: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Hours of ``grid`` (``city``, ``timestamp``, ``aqi``; one row per hour) above ``threshold``, with ``start_ts`` of their spell.

    A missing hour, or one without a value, ends a spell.
    """
    above = grid.where(F.col("aqi") > threshold)
    # In a run, each hour is as far from the first one as its place in the city's list.
    place = F.row_number().over(Window.partitionBy(KEY).orderBy(TS))
    marked = above.withColumn("run", fx.add_hours(F.col(TS), -place))
    return marked.withColumn("start_ts", F.min(TS).over(Window.partitionBy(KEY, "run"))).drop("run")


def warned(hours: DataFrame, forecasts: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row per spell of ``hours`` with the forecasts of its hours that were issued before it began.

    ``runs`` and ``warning_runs`` count forecast origins, so repeated rows add nothing;
    a missing prediction never warns.
    """
    spells = hours.groupBy(KEY, "start_ts").agg(
        F.max(TS).alias("end_ts"), F.count(F.lit(1)).cast("bigint").alias("hours"), F.max("aqi").alias("peak_aqi"))
    known = forecasts.select(KEY, fx.add_hours(F.col("origin_ts"), F.col("horizon")).alias(TS), "origin_ts", "issued_at",
                             (nan_to_null(F.col("predicted_aqi")) > threshold).alias("warns"))
    runs = known.join(hours.select(KEY, TS, "start_ts"), [KEY, TS]).where(F.col("issued_at") < F.col("start_ts")).groupBy(
        KEY, "start_ts", "origin_ts").agg(F.min(F.when(F.col("warns"), F.col("issued_at"))).alias("warned_at"))
    counts = runs.groupBy(KEY, "start_ts").agg(
        F.count(F.lit(1)).alias("runs"), F.count("warned_at").alias("warning_runs"), F.min("warned_at").alias("first_warning"))
    lead = F.floor((F.unix_micros("start_ts") - F.unix_micros("first_warning")) / 60_000_000).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return spells.join(counts, [KEY, "start_ts"], "left").select(
        KEY, "start_ts", "end_ts", "hours", "peak_aqi", F.coalesce("runs", zero).alias("runs"),
        F.coalesce("warning_runs", zero).alias("warning_runs"), "first_warning", lead.alias("lead_minutes"))


def episode_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every observed spell of unhealthy air, which forecasts warned of it and how long before it began."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    grid = ops.forward_fill(ops.hourly_grid(t.readings(), ["aqi"]), ["aqi"], TRAINING.fill_limit)
    hours = session.materialise(spark, spell_hours(grid.select(KEY, TS, "aqi")), "spell-hours")
    return warned(hours, spark.read.schema(FORECASTS_SCHEMA).parquet(t.path("issued_forecasts")))


EPISODE_WARNINGS_SQL = f"""
WITH filled AS ({fe.FORWARD_FILL_LIMITED_SQL}),
marked AS (SELECT city, timestamp, aqi, coalesce(aqi > 150, false) AS bad,
  count(*) FILTER (WHERE NOT coalesce(aqi > 150, false)) OVER (PARTITION BY city ORDER BY timestamp) AS spell FROM filled),
spells AS (SELECT city, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS hours, max(aqi) AS peak_aqi
  FROM marked WHERE bad GROUP BY city, spell),
f AS (SELECT s.city, s.start_ts, i.origin_ts, i.issued_at,
    i.predicted_aqi > 150 AND CAST(i.predicted_aqi AS VARCHAR) NOT IN ('nan', '-nan') AS warns
  FROM spells s JOIN issued_forecasts i ON i.city = s.city AND i.issued_at < s.start_ts
    AND i.origin_ts + i.horizon * INTERVAL 1 HOUR BETWEEN s.start_ts AND s.end_ts)
SELECT s.city, s.start_ts, s.end_ts, s.hours, s.peak_aqi, count(DISTINCT f.origin_ts) AS runs,
  count(DISTINCT f.origin_ts) FILTER (WHERE f.warns) AS warning_runs, min(f.issued_at) FILTER (WHERE f.warns) AS first_warning,
  CAST(floor((epoch_us(s.start_ts) - epoch_us(min(f.issued_at) FILTER (WHERE f.warns))) / 60000000.0) AS BIGINT) AS lead_minutes
FROM spells s LEFT JOIN f ON f.city = s.city AND f.start_ts = s.start_ts
GROUP BY s.city, s.start_ts, s.end_ts, s.hours, s.peak_aqi
"""
