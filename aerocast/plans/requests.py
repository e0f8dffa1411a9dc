"""Which hours of history are still missing, and the provider requests that would fill them.

Held hours are kept as one bit per hour of a day, so one aggregation per city,
feed and date covers stored readings and landed responses alike, however
often an hour was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import FEED_FIELDS, KEY, TS
from aerocast.plans import backfill
from aerocast.sources.tables import Tables


def held_hours(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """``city``, ``feed`` and ``time`` of hours that need no request; an hour may come up repeatedly.

    A stored reading with an AQI covers both feeds.  A usable response covers
    its own feed; air quality also needs an AQI value.
    """
    both = F.explode(F.array(*[F.lit(feed) for feed in FEED_FIELDS])).alias("feed")
    held = readings.where(F.col("aqi").isNotNull()).select(KEY, both, F.date_trunc("hour", TS).alias("time"))
    for feed in FEED_FIELDS:
        valid = backfill.checked_responses(archive, feed).where(F.col("reason").isNull())
        rows = backfill.exploded(valid, feed).where(F.col("time") == F.date_trunc("hour", "time"))
        if feed == "air_quality":
            rows = rows.where(F.col("us_aqi").isNotNull())
        held = held.unionByName(rows.select(KEY, F.lit(feed).alias("feed"), "time"))
    return held


def requests(cities: DataFrame, held: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """One row per unbroken run of dates with missing hours in the ``days`` before ``as_of``, per city and feed."""
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    date: Column = F.to_date("time")
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("time"))
    found = held.where((F.col("time") >= F.lit(first)) & (F.col("time") < F.lit(as_of))).groupBy(KEY, "feed", date.alias("date")).agg(
        F.bit_count(F.bit_or(hour_bit)).alias("hours"))
    wanted = cities.select(KEY, "lat", "lon", F.explode(F.array(*[F.lit(feed) for feed in FEED_FIELDS])).alias("feed")).select(
        "*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    missing = wanted.join(found, [KEY, "feed", "date"], "left").withColumn("missing", 24 - F.coalesce("hours", F.lit(0))).where(
        F.col("missing") > 0)
    # In a run, each date is as far from the first one as its place among the dates with missing hours.
    place = F.row_number().over(Window.partitionBy(KEY, "feed").orderBy("date"))
    return missing.withColumn("run", F.date_sub("date", place)).groupBy(KEY, "feed", "lat", "lon", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("missing").cast("bigint").alias("missing_hours")).select(
        KEY, "feed", "start_date", "end_date", "lat", "lon", "missing_hours")


def plan_history_requests(spark: SparkSession, data_dir: str, as_of: dt.date = backfill.AS_OF) -> DataFrame:
    """The requests that would fill every hour missing from the year before ``as_of``."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    return requests(t.cities(), held_hours(t.readings(), t.archive()), as_of, backfill.RANGE_DAYS)


PLAN_HISTORY_REQUESTS_SQL = f"""
WITH wanted AS (SELECT city, lat, lon, feed, hour FROM cities, (VALUES ('air_quality'), ('weather')) f(feed),
  generate_series(TIMESTAMP '2026-03-01' - INTERVAL 365 DAY, TIMESTAMP '2026-02-28 23:00:00', INTERVAL 1 HOUR) g(hour)),
held AS (
  SELECT DISTINCT city, f.feed, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour FROM readings, (VALUES ('air_quality'), ('weather')) f(feed)
    WHERE aqi IS NOT NULL AND NOT isnan(aqi)
  UNION SELECT city, 'air_quality', CAST(time AS TIMESTAMP) FROM ({backfill.SCAN_POLLUTANT_PAYLOADS_SQL}) WHERE us_aqi IS NOT NULL
  UNION SELECT city, 'weather', CAST(time AS TIMESTAMP) FROM ({backfill.SCAN_WEATHER_PAYLOADS_SQL})),
days AS (SELECT city, feed, lat, lon, CAST(hour AS DATE) AS date, count(*) AS missing FROM wanted ANTI JOIN held USING (city, feed, hour) GROUP BY ALL),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, feed ORDER BY date) AS INTEGER) AS run FROM days)
SELECT city, feed, min(date) AS start_date, max(date) AS end_date, lat, lon, CAST(sum(missing) AS BIGINT) AS missing_hours
FROM runs GROUP BY city, feed, lat, lon, run
"""
