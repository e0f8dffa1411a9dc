"""Feature matrices under the training and the serving policy.

Training: hourly grid over the whole history, each measure carried forward
at most three hours, lags and a 24-hour rolling mean (at least six values)
on the filled AQI, calendar and cyclical fields from the grid time.

Serving: the newest 2,024 readings per series only, filled forward without
limit and then backward, a rolling mean of at least one value, and the
derived columns filled again, so the newest row is complete as soon as the
series is 169 hours long.

The grid, fills, lags, rolling mean and leads of one policy share a single
exchange on the series key and a single sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import (BASE_INPUTS, BUCKETS, FILLED, KEY, LAG_COLUMNS, LAG_HOURS, MAX_HORIZON,
                             ROLLING_COLUMN, SERVING, TRAINING, TS, FeaturePolicy)
from aerocast.functions import scalar as fx
from aerocast.operators import series as ops
from aerocast.sources.tables import Tables


def grid(readings: DataFrame, align: str = "floor") -> DataFrame:
    return ops.hourly_grid(readings, FILLED, align)


def filled_grid(readings: DataFrame, policy: FeaturePolicy, align: str = "floor") -> DataFrame:
    """The policy's grid with its fill applied to the stored columns."""
    if policy.history_rows is not None:
        readings = ops.newest_rows(readings, policy.history_rows).drop("pos")
    g = ops.forward_fill(grid(readings, align), FILLED, policy.fill_limit)
    if policy.backfill:
        g = ops.fill_leading(g, FILLED)
    return g


def with_time_fields(df: DataFrame) -> DataFrame:
    """Calendar and cyclical fields derived from the grid time (UTC, Monday = 0)."""
    cal = fx.calendar(F.col(TS))
    df = df.withColumns(cal)
    return df.withColumns(fx.cyclical(F.col("hour"), F.col("month"), F.col("day_of_week")))


def features(readings: DataFrame, policy: FeaturePolicy, align: str = "floor") -> DataFrame:
    """The 24 base model inputs per series and grid hour (plus calendar fields)."""
    g = filled_grid(readings, policy, align)
    g = g.withColumns(ops.lags("aqi", LAG_HOURS))
    g = g.withColumn(ROLLING_COLUMN, ops.rolling_mean("aqi", policy.rolling_min))
    g = with_time_fields(g)
    if policy.fill_derived:
        derived = LAG_COLUMNS + [ROLLING_COLUMN]
        g = ops.fill_leading(ops.forward_fill(g, derived, None), derived)
    return g


def training_feature_rows(readings: DataFrame) -> DataFrame:
    return features(readings, TRAINING).select(KEY, TS, *BASE_INPUTS)


def serving_feature_rows(readings: DataFrame) -> DataFrame:
    return features(readings, SERVING).select(KEY, TS, *BASE_INPUTS)


def training_features_with_targets(readings: DataFrame) -> DataFrame:
    """Training inputs plus ``targets``: the filled AQI 1..72 grid rows ahead."""
    f = features(readings, TRAINING)
    return f.withColumn("targets", ops.leads_array("aqi", MAX_HORIZON)).select(
        KEY, TS, *BASE_INPUTS, "targets")


def training_features_with_label_sums(readings: DataFrame) -> DataFrame:
    """Training inputs plus ``sums``: per horizon bucket, the ``lead_sums`` of the filled AQI."""
    f = features(readings, TRAINING)
    return f.select(KEY, TS, *BASE_INPUTS, F.array(*[
        F.struct(F.lit(b).alias("bucket"), *[c.alias(n) for n, c in ops.lead_sums("aqi", low, high).items()])
        for b, low, high in BUCKETS]).alias("sums"))


# --------------------------------------------------------------------------- jobs

def hourly_grid(spark: SparkSession, data_dir: str, align: str = "floor") -> DataFrame:
    """Each city's readings on a regular hourly grid, gap hours empty."""
    session.prepare(spark)
    return grid(Tables(spark, data_dir).readings(), align).select(KEY, TS, "source_ts", *FILLED)


def forward_fill_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training fill: carry each measure forward at most three grid hours."""
    session.prepare(spark)
    return filled_grid(Tables(spark, data_dir).readings(), TRAINING).select(KEY, TS, *FILLED)


def _unlimited(readings: DataFrame) -> DataFrame:
    return ops.forward_fill(grid(readings), FILLED, None)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving fill: carry each measure forward without limit."""
    session.prepare(spark)
    return _unlimited(Tables(spark, data_dir).readings()).select(KEY, TS, *FILLED)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the unlimited forward fill, fill leading gaps from the first known value."""
    session.prepare(spark)
    g = ops.fill_leading(_unlimited(Tables(spark, data_dir).readings()), FILLED)
    return g.select(KEY, TS, *FILLED)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled AQI 6, 24, 48 and 168 hours earlier under the training fill."""
    session.prepare(spark)
    g = filled_grid(Tables(spark, data_dir).readings(), TRAINING)
    return g.select(KEY, TS, *[c.alias(n) for n, c in ops.lags("aqi", LAG_HOURS).items()])


def rolling_mean(spark: SparkSession, data_dir: str, min_periods: int = 6) -> DataFrame:
    """Mean filled AQI over the current and previous 23 grid hours."""
    session.prepare(spark)
    g = filled_grid(Tables(spark, data_dir).readings(), TRAINING)
    return g.select(KEY, TS, ops.rolling_mean("aqi", min_periods).alias(ROLLING_COLUMN))


def future_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled AQI 1 to 72 grid hours ahead, as one array per grid row."""
    session.prepare(spark)
    g = filled_grid(Tables(spark, data_dir).readings(), TRAINING)
    return g.select(KEY, TS, ops.leads_array("aqi", MAX_HORIZON).alias("targets"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday = 0), day of month and month of each grid hour."""
    session.prepare(spark)
    g = grid(Tables(spark, data_dir).readings())
    return g.select(KEY, TS, *[c.alias(n) for n, c in fx.calendar(F.col(TS)).items()])


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour, month and weekday of each grid hour."""
    session.prepare(spark)
    g = with_time_fields(grid(Tables(spark, data_dir).readings()))
    return g.select(KEY, TS, *["hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos"])


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 base model inputs per city and grid hour under the training policy."""
    session.prepare(spark)
    return training_feature_rows(Tables(spark, data_dir).readings())


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 base model inputs per city and grid hour under the serving policy."""
    session.prepare(spark)
    return serving_feature_rows(Tables(spark, data_dir).readings())


def newest_serving_rows(readings: DataFrame) -> DataFrame:
    """Per city, the newest serving row, its grid size and its missing inputs."""
    f = serving_feature_rows(readings)
    row = F.struct(*[F.col(c) for c in [TS] + BASE_INPUTS])
    newest = f.groupBy(KEY).agg(F.max_by(row, F.col(TS)).alias("r"),
                                F.count(F.lit(1)).alias("grid_rows"))
    missing = F.filter(F.array(*[F.when(F.col(f"r.{c}").isNull(), F.lit(c)) for c in BASE_INPUTS]),
                       lambda x: x.isNotNull())
    return newest.select(KEY, F.col(f"r.{TS}").alias("origin_ts"), "grid_rows",
                         *[F.col(f"r.{c}").alias(c) for c in BASE_INPUTS],
                         missing.alias("missing"))


def forecast_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the model inputs still missing on the newest serving row."""
    session.prepare(spark)
    n = newest_serving_rows(Tables(spark, data_dir).readings())
    return n.select(KEY, "origin_ts", "grid_rows", "missing",
                    (F.size("missing") == 0).alias("ready"))


def latest_valid_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast page's current AQI: last known AQI on each serving grid."""
    session.prepare(spark)
    readings = ops.newest_rows(Tables(spark, data_dir).readings(), SERVING.history_rows).drop("pos")
    g = ops.hourly_grid(readings, ["aqi"])
    known = F.when(F.col("aqi").isNotNull(), F.col(TS))
    out = g.groupBy(KEY).agg(F.max(TS).alias("last_ts"), F.max(known).alias("aqi_ts"),
                             F.max_by(F.col("aqi"), known).alias("aqi"))
    return out.select(KEY, "last_ts", "aqi_ts", "aqi", fx.band(F.col("aqi")).alias("band"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the feature jobs
# return; the tests compare each job with its statement.

def _grid_sql(tail: int | None = None) -> str:
    nan = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FILLED)
    src = "readings"
    if tail is not None:
        src = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC)"
               f" AS _pos FROM readings) WHERE _pos <= {tail})")
    cols = ", ".join(FILLED)
    return f"""
r AS (SELECT city, timestamp, {nan} FROM {src}),
a AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT city, date_trunc('hour', timestamp) AS ts, timestamp AS source_ts, {cols},
          row_number() OVER (PARTITION BY city, date_trunc('hour', timestamp) ORDER BY timestamp) AS _rn
        FROM r) WHERE _rn = 1),
s AS (SELECT city, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM a GROUP BY city),
g AS (SELECT s.city, s.ts AS timestamp, a.source_ts, {", ".join("a." + c for c in FILLED)}
      FROM s LEFT JOIN a USING (city, ts))"""


_W = "PARTITION BY city ORDER BY timestamp"


def _ffill_sql(src: str, columns, limit: int | None) -> str:
    frame = "UNBOUNDED PRECEDING" if limit is None else f"{limit} PRECEDING"
    cols = ", ".join(f"last_value({c} IGNORE NULLS) OVER ({_W} ROWS BETWEEN {frame} AND CURRENT ROW) AS {c}"
                     for c in columns)
    return f"SELECT * REPLACE ({cols}) FROM {src}"


def _bfill_sql(src: str, columns) -> str:
    cols = ", ".join(
        f"coalesce({c}, first_value({c} IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND "
        f"UNBOUNDED FOLLOWING)) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({cols}) FROM {src}"


def _derived_sql(src: str, rolling_min: int) -> str:
    lag_cols = ", ".join(f"lag(aqi, {k}) OVER ({_W}) AS aqi_lag_{k}h" for k in LAG_HOURS)
    w24 = f"({_W} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
    cal = ("CAST(hour(timestamp) AS BIGINT) AS hour, CAST(isodow(timestamp) - 1 AS BIGINT) AS day_of_week, "
           "CAST(day(timestamp) AS BIGINT) AS day_of_month, CAST(month(timestamp) AS BIGINT) AS month")
    return (f"SELECT *, {lag_cols}, CASE WHEN count(aqi) OVER {w24} >= {rolling_min} "
            f"THEN avg(aqi) OVER {w24} END AS {ROLLING_COLUMN}, {cal} FROM {src}")


_CYCLICAL_SQL = ("sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, "
                 "sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos, "
                 "sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos")


def _features_sql(serving: bool) -> str:
    derived = LAG_COLUMNS + [ROLLING_COLUMN]
    if serving:
        body = (f"WITH {_grid_sql(SERVING.history_rows)}, "
                f"f1 AS ({_ffill_sql('g', FILLED, None)}), f2 AS ({_bfill_sql('f1', FILLED)}), "
                f"d AS ({_derived_sql('f2', 1)}), "
                f"d2 AS ({_ffill_sql('d', derived, None)}), d3 AS ({_bfill_sql('d2', derived)}) ")
        last = "d3"
    else:
        body = (f"WITH {_grid_sql()}, f1 AS ({_ffill_sql('g', FILLED, 3)}), "
                f"d AS ({_derived_sql('f1', 6)}) ")
        last = "d"
    cols = ", ".join(["city", "timestamp"] + FILLED + ["day_of_month"] + derived)
    return body + f"SELECT {cols}, {_CYCLICAL_SQL} FROM {last}"


HOURLY_GRID_SQL = f"WITH {_grid_sql()} SELECT city, timestamp, source_ts, {', '.join(FILLED)} FROM g"
FORWARD_FILL_LIMITED_SQL = (f"WITH {_grid_sql()} SELECT city, timestamp, {', '.join(FILLED)} "
                            f"FROM ({_ffill_sql('g', FILLED, 3)})")
FORWARD_FILL_SQL = (f"WITH {_grid_sql()} SELECT city, timestamp, {', '.join(FILLED)} "
                    f"FROM ({_ffill_sql('g', FILLED, None)})")
BACKWARD_FILL_SQL = (f"WITH {_grid_sql()}, f1 AS ({_ffill_sql('g', FILLED, None)}) "
                     f"SELECT city, timestamp, {', '.join(FILLED)} FROM ({_bfill_sql('f1', FILLED)})")
LAG_FEATURES_SQL = (f"WITH {_grid_sql()}, f1 AS ({_ffill_sql('g', FILLED, 3)}) SELECT city, timestamp, "
                    + ", ".join(f"lag(aqi, {k}) OVER ({_W}) AS aqi_lag_{k}h" for k in LAG_HOURS) + " FROM f1")
ROLLING_MEAN_SQL = (f"WITH {_grid_sql()}, f1 AS ({_ffill_sql('g', FILLED, 3)}) SELECT city, timestamp, "
                    f"CASE WHEN count(aqi) OVER w >= 6 THEN avg(aqi) OVER w END AS {ROLLING_COLUMN} FROM f1 "
                    f"WINDOW w AS ({_W} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)")
FUTURE_TARGETS_SQL = (f"WITH {_grid_sql()}, f1 AS ({_ffill_sql('g', FILLED, 3)}) SELECT city, timestamp, ["
                      + ", ".join(f"lead(aqi, {h}) OVER ({_W})" for h in range(1, MAX_HORIZON + 1))
                      + "]::DOUBLE[] AS targets FROM f1")
CALENDAR_FEATURES_SQL = (f"WITH {_grid_sql()} SELECT city, timestamp, CAST(hour(timestamp) AS BIGINT) AS hour, "
                         "CAST(isodow(timestamp) - 1 AS BIGINT) AS day_of_week, "
                         "CAST(day(timestamp) AS BIGINT) AS day_of_month, "
                         "CAST(month(timestamp) AS BIGINT) AS month FROM g")
CYCLICAL_FEATURES_SQL = (f"WITH {_grid_sql()}, c AS (SELECT city, timestamp, hour(timestamp) AS hour, "
                         "month(timestamp) AS month, isodow(timestamp) - 1 AS day_of_week FROM g) "
                         f"SELECT city, timestamp, {_CYCLICAL_SQL} FROM c")
TRAINING_FEATURES_SQL = _features_sql(serving=False)
SERVING_FEATURES_SQL = _features_sql(serving=True)
FORECAST_READINESS_SQL = (
    f"WITH sf AS ({SERVING_FEATURES_SQL}), n AS (SELECT *, row_number() OVER (PARTITION BY city "
    "ORDER BY timestamp DESC) AS _rn, count(*) OVER (PARTITION BY city) AS grid_rows FROM sf) "
    "SELECT city, timestamp AS origin_ts, grid_rows, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in BASE_INPUTS)
    + "], lambda x: x IS NOT NULL) AS missing, len(list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in BASE_INPUTS)
    + "], lambda x: x IS NOT NULL)) = 0 AS ready FROM n WHERE _rn = 1")
LATEST_VALID_READING_SQL = (
    f"WITH {_grid_sql(SERVING.history_rows)}, l AS (SELECT city, max(timestamp) AS last_ts, "
    "max(timestamp) FILTER (WHERE aqi IS NOT NULL) AS aqi_ts, "
    "arg_max(aqi, timestamp) FILTER (WHERE aqi IS NOT NULL) AS aqi FROM g GROUP BY city) "
    "SELECT city, last_ts, aqi_ts, aqi, CASE WHEN aqi IS NULL OR aqi < 0 THEN NULL WHEN aqi <= 50 THEN 'Good' "
    "WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' "
    "WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band FROM l")
