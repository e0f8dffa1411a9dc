"""Reports over the stored observation table: coverage, trends, profiles,
correlations, newest readings and the city dimension.

All of them are aggregations that combine map-side before the shuffle, so
a city holding a large share of the rows does not land in one task.  Small
per-city results are joined back without a hint: adaptive execution sees
their real size at run time and broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerocast import session
from aerocast.config import KEY, MEASURES, SERVING_HISTORY_ROWS, TS
from aerocast.functions import scalar as fx
from aerocast.operators import series as ops
from aerocast.sources.tables import READINGS_SCHEMA, Tables

CORRELATED_MEASURES = ["pm25", "pm10", "o3", "no2", "so2", "co", "temperature", "humidity", "wind_speed"]


def configured_cities(registry: DataFrame) -> list[str]:
    """City slugs named by ``city_<slug>`` inputs of the newest registered model, in order.

    The list is bounded by the model's input count, so it is read on the driver.
    """
    row = registry.orderBy(F.col("trained_at").desc(), F.col("model_id")).select("features").first()
    if row is None:
        return []
    return [f[len("city_"):] for f in row["features"] if f.startswith("city_")]


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored table under its declared schema, NaN read as NULL."""
    session.prepare(spark)
    return Tables(spark, data_dir).readings().select(*READINGS_SCHEMA.fieldNames())


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cities, time range, missing AQI and off-hour readings of the table."""
    session.prepare(spark)
    r = Tables(spark, data_dir).readings()
    return r.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("cities"),
        F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"),
        F.count_if(F.col("aqi").isNull()).alias("missing_aqi"),
        F.count_if(F.col(TS) != F.date_trunc("hour", F.col(TS))).alias("off_hour"))


TABLE_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT city) AS cities, min(timestamp) AS first_ts,
  max(timestamp) AS last_ts, count(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS missing_aqi,
  count(*) FILTER (WHERE timestamp <> date_trunc('hour', timestamp)) AS off_hour
FROM readings
"""


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's readings numbered in time order."""
    session.prepare(spark)
    r = Tables(spark, data_dir).readings().select(KEY, TS)
    return ops.sequence_numbers(r).select(KEY, TS, "seq")


ORDER_SERIES_SQL = """
SELECT city, timestamp, row_number() OVER (PARTITION BY city ORDER BY timestamp) AS seq FROM readings
"""


def tail_per_series(spark: SparkSession, data_dir: str, n: int = SERVING_HISTORY_ROWS) -> DataFrame:
    """The newest ``n`` readings of each city, numbered from the newest."""
    session.prepare(spark)
    r = Tables(spark, data_dir).readings().select(KEY, TS, "aqi")
    return ops.newest_rows(r, n).select(KEY, TS, F.col("pos").cast("bigint").alias("pos"), "aqi")


TAIL_PER_SERIES_SQL = """
SELECT city, timestamp, pos, aqi FROM (
  SELECT city, timestamp, CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi,
    row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS pos FROM readings)
WHERE pos <= 2024
"""


def trailing(readings: DataFrame, days: int = 30) -> DataFrame:
    """Rows at or after each city's newest time minus ``days`` days (an instant)."""
    since = readings.groupBy(KEY).agg((F.max(TS) - F.make_dt_interval(F.lit(days))).alias("_since"))
    return ops.from_times(readings, since)


def trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's readings from its newest time minus 30 days onward."""
    session.prepare(spark)
    return trailing(Tables(spark, data_dir).readings().select(KEY, TS, "aqi"))


TRAILING_DAYS_SQL = """
SELECT city, timestamp, CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi
FROM (SELECT *, max(timestamp) OVER (PARTITION BY city) AS newest FROM readings)
WHERE timestamp >= newest - INTERVAL 30 DAY
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI per city and UTC date over the last 30 days, absent dates empty."""
    session.prepare(spark)
    rows = trailing(Tables(spark, data_dir).readings().select(KEY, TS, "aqi"))
    daily = rows.groupBy(KEY, F.to_date(TS).alias("date")).agg(
        F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("readings"))
    return ops.date_calendar(daily).select(KEY, "date", "mean_aqi", F.coalesce("readings", F.lit(0)).alias("readings"))


DAILY_TREND_SQL = """
WITH k AS (
  SELECT city, CAST(timestamp AS DATE) AS date, CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi
  FROM (SELECT *, max(timestamp) OVER (PARTITION BY city) AS newest FROM readings)
  WHERE timestamp >= newest - INTERVAL 30 DAY),
d AS (SELECT city, date, avg(aqi) AS mean_aqi, count(*) AS readings FROM k GROUP BY city, date),
s AS (SELECT city, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM d GROUP BY city)
SELECT s.city, s.date, d.mean_aqi, coalesce(d.readings, 0) AS readings FROM s LEFT JOIN d USING (city, date)
"""


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTC date of each city's span with its reading count."""
    session.prepare(spark)
    r = Tables(spark, data_dir).readings()
    daily = r.groupBy(KEY, F.to_date(TS).alias("date")).agg(F.count(F.lit(1)).alias("readings"))
    out = ops.date_calendar(daily)
    n = F.coalesce(F.col("readings"), F.lit(0)).cast("bigint")
    return out.select(KEY, "date", n.alias("readings"), (n > 0).alias("present"))


DAILY_CALENDAR_SQL = """
WITH d AS (SELECT city, CAST(timestamp AS DATE) AS date, count(*) AS readings FROM readings GROUP BY ALL),
s AS (SELECT city, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM d GROUP BY city)
SELECT s.city, s.date, coalesce(d.readings, 0) AS readings, coalesce(d.readings, 0) > 0 AS present
FROM s LEFT JOIN d USING (city, date)
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI by stored hour of day for each city."""
    session.prepare(spark)
    r = Tables(spark, data_dir).readings()
    return r.groupBy(KEY, "hour").agg(F.avg("aqi").alias("mean_aqi"),
                                      F.count(F.lit(1)).alias("readings"))


HOUR_OF_DAY_PROFILE_SQL = """
SELECT city, hour, avg(CASE WHEN isnan(aqi) THEN NULL ELSE aqi END) AS mean_aqi, count(*) AS readings
FROM readings GROUP BY city, hour
"""


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of AQI with nine measures per city, ranked ascending.

    Pairwise complete: each measure uses the rows where both it and AQI are
    present.  The co-moments come from ``regr_*`` aggregates, so a constant
    side gives NULL rather than a division error.
    """
    session.prepare(spark)
    r = Tables(spark, data_dir).readings()
    aggs = []
    for m in CORRELATED_MEASURES:
        y, x = F.col("aqi"), F.col(m)
        corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs.append(F.struct(F.lit(m).alias("measure"), corr.alias("corr"),
                             F.regr_count(y, x).alias("pairs")).alias(m))
    wide = r.groupBy(KEY).agg(*aggs)
    long = wide.select(KEY, F.explode(F.array(*[F.col(m) for m in CORRELATED_MEASURES])).alias("c"))
    order = F.array_position(F.array(*[F.lit(m) for m in CORRELATED_MEASURES]), F.col("c.measure"))
    w = Window.partitionBy(KEY).orderBy(F.col("c.corr").asc_nulls_last(), order)
    return long.select(KEY, F.col("c.measure").alias("measure"), F.col("c.corr").alias("corr"),
                       F.col("c.pairs").alias("pairs"), F.row_number().over(w).cast("int").alias("rank"))


def _corr_sql() -> str:
    parts = []
    for i, m in enumerate(CORRELATED_MEASURES, start=1):
        parts.append(
            f"SELECT city, '{m}' AS measure, {i} AS ord, "
            f"regr_sxy(a, {m}) / NULLIF(sqrt(regr_sxx(a, {m}) * regr_syy(a, {m})), 0) AS corr, "
            f"regr_count(a, {m}) AS pairs FROM n GROUP BY city")
    cols = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in CORRELATED_MEASURES)
    return (f"WITH n AS (SELECT city, CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS a, {cols} "
            f"FROM readings), c AS ({' UNION ALL '.join(parts)}) "
            "SELECT city, measure, corr, pairs, CAST(row_number() OVER (PARTITION BY city "
            "ORDER BY corr ASC NULLS LAST, ord) AS INTEGER) AS rank FROM c")


DRIVER_CORRELATIONS_SQL = _corr_sql()


def latest_rows(readings: DataFrame) -> DataFrame:
    """The newest raw row per city (even with missing AQI), by ``max_by``."""
    row = F.struct(*[F.col(c) for c in [TS] + MEASURES])
    return readings.groupBy(KEY).agg(F.max_by(row, F.col(TS)).alias("r")).select(KEY, "r.*")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw reading of every city with its band."""
    session.prepare(spark)
    out = latest_rows(Tables(spark, data_dir).readings())
    return out.select(KEY, TS, *MEASURES, fx.band(F.col("aqi")).alias("band"))


def _band_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR isnan({v}) OR {v} < 0 THEN NULL WHEN {v} <= 50 THEN 'Good' "
            f"WHEN {v} <= 100 THEN 'Moderate' WHEN {v} <= 150 THEN 'Unhealthy for Sensitive Groups' "
            f"WHEN {v} <= 200 THEN 'Unhealthy' WHEN {v} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END")


LATEST_SNAPSHOT_SQL = (
    "SELECT city, timestamp, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
    + f", {_band_sql('aqi')} AS band FROM (SELECT *, row_number() OVER (PARTITION BY city "
    "ORDER BY timestamp DESC) AS rn FROM readings) WHERE rn = 1")


def enrich_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and coordinates of every city with readings, and its count."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    counts = t.readings().groupBy(KEY).agg(F.count(F.lit(1)).alias("readings"))
    return counts.join(t.cities(), KEY, "left").select(KEY, "display_name", "lat", "lon", "readings")


ENRICH_ENTITIES_SQL = """
SELECT r.city, c.display_name, c.lat, c.lon, r.readings
FROM (SELECT city, count(*) AS readings FROM readings GROUP BY city) r LEFT JOIN cities c USING (city)
"""


def find_city_by_name(cities: DataFrame, display_name: str) -> DataFrame:
    """Cities whose display name equals ``display_name`` after trimming white space."""
    return cities.where(F.trim(F.col("display_name")) == F.lit(display_name.strip()))


def entity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per configured city for every city with readings."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    slugs = configured_cities(t.registry())
    cities = t.readings().select(KEY).distinct()
    pairs = cities.select(KEY, F.explode(F.array(*[F.lit(s) for s in slugs])).alias("slug"))
    return pairs.select(KEY, F.concat(F.lit("city_"), F.col("slug")).alias("indicator"),
                        F.when(F.col(KEY) == F.col("slug"), 1.0).otherwise(0.0).alias("value"))


def filter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured cities with readings, their row counts and time span."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    slugs = configured_cities(t.registry())
    r = t.readings().where(F.col(KEY).isin(slugs))
    return r.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_ts"),
                              F.max(TS).alias("last_ts"))


_CONFIGURED_SQL = """
WITH newest AS (SELECT features FROM model_registry ORDER BY trained_at DESC, model_id LIMIT 1),
conf AS (SELECT substr(f, 6) AS slug, i FROM (SELECT unnest(features) AS f,
           generate_subscripts(features, 1) AS i FROM newest) WHERE f LIKE 'city\\_%' ESCAPE '\\')
"""

ENTITY_INDICATORS_SQL = _CONFIGURED_SQL + """
SELECT r.city, 'city_' || conf.slug AS indicator, CASE WHEN r.city = conf.slug THEN 1.0 ELSE 0.0 END AS value
FROM (SELECT DISTINCT city FROM readings) r, conf
"""

FILTER_ENTITIES_SQL = _CONFIGURED_SQL + """
SELECT city, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM readings WHERE city IN (SELECT slug FROM conf) GROUP BY city
"""


def home_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured city's newest reading, display name and band."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    slugs = configured_cities(t.registry())
    newest = latest_rows(t.readings().where(F.col(KEY).isin(slugs)))
    out = newest.join(t.cities().select(KEY, "display_name"), KEY, "left")
    return out.select(KEY, "display_name", TS, "aqi", fx.band(F.col("aqi")).alias("band"))


HOME_OVERVIEW_SQL = _CONFIGURED_SQL + f"""
, n AS (SELECT city, timestamp, CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi FROM (
   SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS rn FROM readings
   WHERE city IN (SELECT slug FROM conf)) WHERE rn = 1)
SELECT n.city, c.display_name, n.timestamp, n.aqi, {_band_sql('n.aqi')} AS band
FROM n LEFT JOIN cities c USING (city)
"""
