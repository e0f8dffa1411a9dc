"""Reports over issued forecasts: bands, buckets, labels, alerts and scoring.

Issued forecasts are stored one row per (run, horizon).  Repeated rows are
identical copies, so every report reads them once per ``forecast_id``; that
de-duplication is an aggregation with map-side combining and is safe under
skew.  Scoring joins forecasts to stored readings on (city, target hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerocast import session
from aerocast.config import ALERT_THRESHOLD, BUCKETS
from aerocast.functions import scalar as fx
from aerocast.sources.tables import Tables


def with_clamped(df: DataFrame) -> DataFrame:
    """Add ``prediction`` (clamped) and ``target_ts``; drop rows with no prediction."""
    return (df.where(F.col("predicted_aqi").isNotNull())
            .withColumn("prediction", fx.clamp_prediction(F.col("predicted_aqi")))
            .withColumn("target_ts", fx.add_hours(F.col("origin_ts"), F.col("horizon"))))


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band every issued prediction under the continuous and the literal policy."""
    session.prepare(spark)
    v = F.col("predicted_aqi")
    return Tables(spark, data_dir).forecasts().select(
        "forecast_id", v.alias("value"), fx.band(v).alias("band"),
        fx.band_colour(v).alias("colour"), fx.band_literal(v).alias("band_literal"))


CLASSIFY_BANDS_SQL = """
SELECT forecast_id, value,
  CASE WHEN value IS NULL OR (CAST(value AS VARCHAR) IN ('nan', '-nan')) OR value < 0 THEN NULL
       WHEN value <= 50 THEN 'Good' WHEN value <= 100 THEN 'Moderate'
       WHEN value <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN value <= 200 THEN 'Unhealthy'
       WHEN value <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band,
  CASE WHEN value IS NULL OR (CAST(value AS VARCHAR) IN ('nan', '-nan')) OR value < 0 THEN NULL
       WHEN value <= 50 THEN '#00e400' WHEN value <= 100 THEN '#ffff00'
       WHEN value <= 150 THEN '#ff7e00' WHEN value <= 200 THEN '#ff0000'
       WHEN value <= 300 THEN '#8f3f97' ELSE '#7e0023' END AS colour,
  CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN 'Hazardous'
       WHEN value BETWEEN 0 AND 50 THEN 'Good' WHEN value BETWEEN 51 AND 100 THEN 'Moderate'
       WHEN value BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
       WHEN value BETWEEN 151 AND 200 THEN 'Unhealthy'
       WHEN value BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band_literal
FROM (SELECT DISTINCT forecast_id, predicted_aqi AS value FROM issued_forecasts)
"""


def horizon_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issued horizon with its model bucket and the number of forecasts at it."""
    session.prepare(spark)
    return (Tables(spark, data_dir).forecasts().groupBy("horizon")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("horizon", fx.horizon_bucket(F.col("horizon")).alias("bucket"), "rows"))


HORIZON_BUCKET_SQL = """
SELECT horizon,
  CASE WHEN horizon BETWEEN 1 AND 24 THEN 'short' WHEN horizon BETWEEN 25 AND 48 THEN 'medium'
       ELSE 'long' END AS bucket,
  count(DISTINCT forecast_id) AS rows
FROM issued_forecasts GROUP BY horizon
"""


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issued prediction floored at zero, and whether the floor changed it."""
    session.prepare(spark)
    raw = F.col("predicted_aqi")
    clamped = fx.clamp_prediction(raw)
    return Tables(spark, data_dir).forecasts().select(
        "forecast_id", raw.alias("raw"), clamped.alias("clamped"),
        ((~clamped.eqNullSafe(raw)) | F.coalesce(F.isnan(raw), F.lit(False))).alias("changed"))


CLAMP_PREDICTIONS_SQL = """
SELECT forecast_id, raw, clamped,
  (clamped IS DISTINCT FROM raw) OR coalesce((CAST(raw AS VARCHAR) IN ('nan', '-nan')), false) AS changed
FROM (
  SELECT forecast_id, raw,
    CASE WHEN raw IS NULL THEN NULL WHEN (CAST(raw AS VARCHAR) IN ('nan', '-nan')) OR raw <= 0 THEN 0.0 ELSE raw END AS clamped
  FROM (SELECT DISTINCT forecast_id, predicted_aqi AS raw FROM issued_forecasts))
"""


def forecast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target instant of each issued row and its lead time in whole minutes."""
    session.prepare(spark)
    t = fx.add_hours(F.col("origin_ts"), F.col("horizon"))
    lead = F.floor((F.unix_micros(t) - F.unix_micros(F.col("issued_at"))) / F.lit(60_000_000))
    return Tables(spark, data_dir).forecasts().select(
        "forecast_id", "city", t.alias("timestamp"), lead.cast("bigint").alias("lead_minutes"))


FORECAST_TIMESTAMPS_SQL = """
SELECT forecast_id, city, origin_ts + horizon * INTERVAL 1 HOUR AS timestamp,
  CAST(floor((epoch_us(origin_ts + horizon * INTERVAL 1 HOUR) - epoch_us(issued_at)) / 60000000.0) AS BIGINT)
    AS lead_minutes
FROM (SELECT DISTINCT * FROM issued_forecasts)
"""


def format_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of issued forecasts: time labels and rounded values."""
    session.prepare(spark)
    df = with_clamped(Tables(spark, data_dir).forecasts())
    p, t = F.col("prediction"), F.col("target_ts")
    return df.select("forecast_id", fx.time_label(t).alias("time_label"),
                     fx.alert_label(t).alias("alert_label"),
                     F.bround(p, 1).alias("value_1dp"), fx.whole_number_text(p).alias("value_0dp"))


def threshold_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued forecast hours whose clamped prediction is strictly above the alert threshold."""
    session.prepare(spark)
    df = with_clamped(Tables(spark, data_dir).forecasts())
    return (df.where(F.col("prediction") > ALERT_THRESHOLD)
            .select("forecast_id", "city", "origin_ts", "horizon",
                    F.col("target_ts").alias("timestamp"), "prediction"))


_CLAMPED_SQL = """
WITH c AS (
  SELECT *, CASE WHEN predicted_aqi IS NULL THEN NULL
                 WHEN (CAST(predicted_aqi AS VARCHAR) IN ('nan', '-nan')) OR predicted_aqi <= 0 THEN 0.0 ELSE predicted_aqi END AS prediction
  FROM (SELECT DISTINCT * FROM issued_forecasts)),
f AS (SELECT *, origin_ts + horizon * INTERVAL 1 HOUR AS target_ts FROM c WHERE prediction IS NOT NULL)
"""

THRESHOLD_EXCEEDANCES_SQL = _CLAMPED_SQL + """
SELECT forecast_id, city, origin_ts, horizon, target_ts AS timestamp, prediction FROM f WHERE prediction > 150
"""


def runs_daily_outlook(df: DataFrame, run_keys: list[str]) -> DataFrame:
    """Mean clamped prediction per run and 24-hour range, banded before rounding.

    ``df`` has ``run_keys``, ``horizon`` and ``prediction``.  Days are horizon
    ranges 1-24, 25-48 and 49-72, not calendar days.
    """
    day = (F.when(F.col("horizon").between(1, 24), 1)
           .when(F.col("horizon").between(25, 48), 2)
           .when(F.col("horizon").between(49, 72), 3))
    out = (df.withColumn("day", day.cast("int")).where(F.col("day").isNotNull())
           .groupBy(*run_keys, "day").agg(F.avg("prediction").alias("mean_aqi")))
    return out.withColumn("band", fx.band(F.col("mean_aqi")))


def daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three 24-hour outlooks of every issued forecast run."""
    session.prepare(spark)
    df = with_clamped(Tables(spark, data_dir).forecasts())
    out = runs_daily_outlook(df, ["city", "origin_ts"])
    return out.select("city", "origin_ts", "day", "mean_aqi", "band",
                      F.bround("mean_aqi", 0).cast("bigint").alias("shown"))


DAILY_OUTLOOK_SQL = _CLAMPED_SQL + """
SELECT city, origin_ts, day, mean_aqi,
  CASE WHEN mean_aqi <= 50 THEN 'Good' WHEN mean_aqi <= 100 THEN 'Moderate'
       WHEN mean_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN mean_aqi <= 200 THEN 'Unhealthy'
       WHEN mean_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band,
  CAST(round_even(mean_aqi, 0) AS BIGINT) AS shown
FROM (
  SELECT city, origin_ts, CAST(day AS INTEGER) AS day, avg(prediction) AS mean_aqi
  FROM (SELECT city, origin_ts, prediction,
          CASE WHEN horizon BETWEEN 1 AND 24 THEN 1 WHEN horizon BETWEEN 25 AND 48 THEN 2
               WHEN horizon BETWEEN 49 AND 72 THEN 3 END AS day FROM f)
  WHERE day IS NOT NULL GROUP BY ALL)
"""


def peak_per_run(df: DataFrame, run_keys: list[str]) -> DataFrame:
    """Highest prediction above the threshold per run (ties to the smallest
    horizon), with its band and the number of distinct horizons above it.

    Runs with no hour above the threshold give no row.  The peak is a
    ``min_by`` aggregation, so a run never has to be sorted or collected.
    """
    above = df.where(F.col("prediction") > ALERT_THRESHOLD)
    peak = F.min_by(F.struct("horizon", "target_ts", "prediction"),
                    F.struct((-F.col("prediction")).alias("p"), F.col("horizon").alias("h")))
    out = above.groupBy(*run_keys).agg(peak.alias("peak"),
                                       F.count_distinct("horizon").alias("exceed_hours"))
    return out.select(*run_keys, F.col("peak.horizon").alias("horizon"),
                      F.col("peak.target_ts").alias("timestamp"),
                      F.col("peak.prediction").alias("peak_aqi"),
                      fx.band(F.col("peak.prediction")).alias("band"), "exceed_hours")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak predicted hour above the alert threshold of every issued run."""
    session.prepare(spark)
    df = with_clamped(Tables(spark, data_dir).forecasts())
    return peak_per_run(df, ["city", "origin_ts"])


ALERT_HISTORY_SQL = _CLAMPED_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY city, origin_ts ORDER BY prediction DESC, horizon) AS rn,
          count(DISTINCT horizon) OVER (PARTITION BY city, origin_ts) AS exceed_hours
        FROM f WHERE prediction > 150)
SELECT city, origin_ts, horizon, target_ts AS timestamp, prediction AS peak_aqi,
  CASE WHEN prediction <= 200 THEN 'Unhealthy' WHEN prediction <= 300 THEN 'Very Unhealthy'
       ELSE 'Hazardous' END AS band, exceed_hours
FROM r WHERE rn = 1
"""


def scored_pairs(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Clamped issued predictions joined to the stored AQI at their target hour.

    The stored side is pruned to the columns and the time range the forecasts
    need before the join, so the scan reads three columns of the target days.
    """
    f = with_clamped(forecasts)
    bounds = f.agg(F.min("target_ts").alias("lo"), F.max("target_ts").alias("hi")).first()
    r = readings.select("city", F.col("timestamp").alias("target_ts"), F.col("aqi").alias("outcome"))
    if bounds["lo"] is not None:
        r = r.where(F.col("target_ts").between(bounds["lo"], bounds["hi"]))
    r = r.where(F.col("outcome").isNotNull())
    return (f.join(r, ["city", "target_ts"], "inner")
            .withColumn("bucket", fx.horizon_bucket(F.col("horizon")))
            .withColumn("e", F.col("prediction") - F.col("outcome")))


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of issued forecasts against later readings, per bucket."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    pairs = scored_pairs(t.forecasts(), t.readings())
    return pairs.groupBy("bucket").agg(*fx.regression_scores(F.col("e"), F.col("outcome")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scores per model version and horizon bucket."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    pairs = scored_pairs(t.forecasts(), t.readings())
    return pairs.groupBy("model_version", "bucket").agg(
        *fx.regression_scores(F.col("e"), F.col("outcome")))


_PAIRS_SQL = _CLAMPED_SQL + """
, p AS (
  SELECT f.model_version, f.prediction, r.aqi AS outcome, f.prediction - r.aqi AS e,
    CASE WHEN f.horizon BETWEEN 1 AND 24 THEN 'short' WHEN f.horizon BETWEEN 25 AND 48 THEN 'medium'
         ELSE 'long' END AS bucket
  FROM f JOIN (SELECT city, timestamp, CASE WHEN (CAST(aqi AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE aqi END AS aqi FROM readings) r
    ON r.city = f.city AND r.timestamp = f.target_ts
  WHERE r.aqi IS NOT NULL)
"""
_SCORES_SQL = """count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN var_pop(outcome) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg(e * e) / var_pop(outcome) END AS r2"""

FORECAST_VERIFICATION_SQL = _PAIRS_SQL + f"SELECT bucket, {_SCORES_SQL} FROM p GROUP BY bucket"
REGRESSION_METRICS_SQL = (_PAIRS_SQL + f"SELECT model_version, bucket, {_SCORES_SQL} "
                          "FROM p GROUP BY model_version, bucket")


FORMAT_FORECAST_SQL = _CLAMPED_SQL + """
SELECT forecast_id, strftime(target_ts, '%Y-%m-%d %H:%M UTC') AS time_label,
  strftime(target_ts, '%a %b %d, %H:%M UTC') AS alert_label, round_even(prediction, 1) AS value_1dp,
  CAST(CAST(round_even(prediction, 0) AS BIGINT) AS VARCHAR) AS value_0dp
FROM f
"""
