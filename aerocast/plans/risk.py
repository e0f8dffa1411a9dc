"""How far the fresh forecast may be off, judged by how far earlier forecasts were.

Every issued forecast whose hour has since been observed gives one error.  For
each forecast hour ahead, the errors at that horizon turn the fresh prediction
into a range and a chance of unhealthy air.

The ranks are exact, yet no task sorts all errors of a horizon: equal errors
are counted first, counts per narrow slice of values are summed up in order,
and errors are ranked only within their slice.  The fresh forecasts' limits are
ranked in the same slices, so no forecast is compared with single errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import ALERT_THRESHOLD, KEY, TS
from aerocast.operators import series as ops
from aerocast.plans import features as fe
from aerocast.plans import forecast, issued
from aerocast.sources.tables import Tables

#: Slices of values per AQI point.
SLICES = 16


def past_errors(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """``horizon`` and ``error`` (outcome minus prediction) of every issued forecast whose hour was observed."""
    made = issued.with_clamped(forecasts).select(KEY, F.col("target_ts").alias(TS), "horizon", "prediction")
    lo, hi = made.agg(F.min(TS), F.max(TS)).first()
    if lo is not None:
        readings = readings.where((F.col(TS) >= F.date_trunc("hour", F.lit(lo))) & (F.col(TS) < F.lit(hi) + F.expr("INTERVAL 1 HOUR")))
    observed = ops.attach_to_hours(readings, ["aqi"]).where(F.col("aqi").isNotNull())
    return made.join(observed, [KEY, TS]).select("horizon", (F.col("aqi") - F.col("prediction")).alias("error"))


def ranked(values: DataFrame) -> DataFrame:
    """Add ``upto`` and ``past_cases`` to rows of ``horizon``, ``value`` and ``cases``: the cases at the
    horizon with this value or a lower one, and all of them."""
    values = values.withColumn("slice", F.floor(F.col("value") * SLICES))
    slices = values.groupBy("horizon", "slice").agg(F.sum("cases").alias("inside"))
    lower = Window.partitionBy("horizon").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("horizon", "slice", F.coalesce(F.sum("inside").over(lower), F.lit(0)).alias("before"),
                           F.sum("inside").over(Window.partitionBy("horizon")).alias("past_cases"))
    within = Window.partitionBy("horizon", "slice").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return values.withColumn("within", F.sum("cases").over(within)).join(slices, ["horizon", "slice"]).withColumn(
        "upto", F.col("before") + F.col("within")).drop("slice", "within", "before")


def with_risk(fresh: DataFrame, errors: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """``fresh`` forecasts (``city``, ``horizon``, ``predicted_aqi``) with the range that held 90% of earlier outcomes.

    ``low`` and ``high`` add the errors ranked ceil(n / 20) and ceil(19 n / 20) of the horizon's n
    ``past_cases``, floored at zero; ``unhealthy_chance`` is the share of errors that would lift the
    prediction above ``threshold``.  All three are NULL at a horizon without past cases.
    """
    counted = errors.groupBy("horizon", F.col("error").alias("value")).agg(F.count(F.lit(1)).alias("cases"))
    limits = fresh.select("horizon", (F.lit(threshold) - F.col("predicted_aqi")).alias("value"), F.lit(0).cast("bigint").alias("cases"), KEY)
    ranks = session.materialise(fresh.sparkSession, ranked(counted.withColumn(KEY, F.lit(None).cast("string")).unionByName(limits)), "error-ranks")

    def error_number(twentieths: int) -> Column:
        return F.min(F.when(F.col("upto") * 20 >= F.col("past_cases") * twentieths, F.col("value")))

    spread = ranks.where(F.col("cases") > 0).groupBy("horizon").agg(
        error_number(1).alias("low_error"), error_number(19).alias("high_error"), F.max("past_cases").alias("past_cases"))
    chance = ranks.where(F.col("cases") == 0).select(
        KEY, "horizon", F.try_divide(F.col("past_cases") - F.col("upto"), F.col("past_cases")).alias("unhealthy_chance"))
    floored = lambda error: F.when(F.col(error).isNotNull(), F.greatest(F.col("predicted_aqi") + F.col(error), F.lit(0.0)))
    return fresh.join(spread, "horizon", "left").join(chance, [KEY, "horizon"], "left").select(
        *fresh.columns, floored("low_error").alias("low"), floored("high_error").alias("high"), "unhealthy_chance",
        F.coalesce("past_cases", F.lit(0)).cast("bigint").alias("past_cases"))


def forecast_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fresh 72-hour forecast with a 90% range and the chance of unhealthy air for every hour."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    fresh = forecast.forecast_all_series(spark, data_dir).select(KEY, "origin_ts", "horizon", TS, "predicted_aqi")
    return with_risk(fresh, past_errors(t.forecasts(), t.readings()))


FORECAST_RISK_SQL = f"""
WITH fresh AS ({forecast.FORECAST_ALL_SERIES_SQL}), observed AS ({fe.HOURLY_GRID_SQL}),
made AS (SELECT city, horizon, origin_ts + horizon * INTERVAL 1 HOUR AS timestamp,
  CASE WHEN CAST(predicted_aqi AS VARCHAR) IN ('nan', '-nan') OR predicted_aqi <= 0 THEN 0.0 ELSE predicted_aqi END AS prediction
  FROM (SELECT DISTINCT * FROM issued_forecasts) WHERE predicted_aqi IS NOT NULL),
past AS (SELECT horizon, list_sort(list(aqi - prediction)) AS errors FROM made JOIN observed USING (city, timestamp)
  WHERE aqi IS NOT NULL GROUP BY horizon)
SELECT f.city, f.origin_ts, f.horizon, f.timestamp, f.predicted_aqi,
  CASE WHEN p.errors IS NOT NULL THEN greatest(f.predicted_aqi + p.errors[(len(p.errors) + 19) // 20], 0.0) END AS low,
  CASE WHEN p.errors IS NOT NULL THEN greatest(f.predicted_aqi + p.errors[(19 * len(p.errors) + 19) // 20], 0.0) END AS high,
  len(list_filter(p.errors, lambda e: f.predicted_aqi + e > 150)) / len(p.errors) AS unhealthy_chance,
  coalesce(len(p.errors), 0) AS past_cases
FROM fresh f LEFT JOIN past p USING (horizon)
"""
