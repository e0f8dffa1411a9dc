"""72-hour forecasts for every ready series, and the reports built on them.

A forecast is direct, not recursive: each ready series' newest serving row
is repeated for horizons 1-72, the bucket of each horizon picks its champion,
and the champion's prediction is floored at zero.  Linear champions compile
to one column expression per bucket; tree champions are loaded from their
saved MLlib model and applied with ``transform``.  Forecast rows are written
to a table keyed by series and origin before reports read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import BASE_INPUTS, BUCKETS, KEY, MAX_HORIZON, TS
from aerocast.functions import scalar as fx
from aerocast.plans import features as fe
from aerocast.plans import issued, registry
from aerocast.sources.tables import Tables

FORECAST_COLUMNS = [KEY, "origin_ts", "horizon", TS, "bucket", "model_version", "predicted_aqi"]


def ready_rows(readings: DataFrame) -> DataFrame:
    """The newest serving row of every series whose inputs are all present."""
    return fe.newest_serving_rows(readings).where(F.size("missing") == 0).drop("missing")


def by_bucket(values: dict[str, Column]) -> Column:
    """The value of the bucket that the row's ``horizon`` belongs to."""
    expr = None
    for name, lo, hi in BUCKETS:
        cond = F.col("horizon").between(lo, hi)
        expr = F.when(cond, values[name]) if expr is None else expr.when(cond, values[name])
    return expr


def _tree_predictions(rows: DataFrame, champions: dict[str, registry.Champion]) -> DataFrame:
    """Raw predictions from saved tree models, one ``transform`` per bucket."""
    from aerocast.plans import models

    parts = []
    for name, lo, hi in BUCKETS:
        ch = champions[name]
        part = rows.where(F.col("horizon").between(lo, hi))
        if ch.is_linear:
            part = part.withColumn("raw", registry.linear_prediction(ch, F.col(KEY), F.col("horizon")))
        else:
            part = models.apply_saved_model(part, ch, "raw")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_frame(readings: DataFrame, champions: dict[str, registry.Champion]) -> DataFrame:
    """Forecast rows for horizons 1-72 of every ready series (not yet written)."""
    rows = ready_rows(readings).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(MAX_HORIZON))))
    rows = rows.withColumn("horizon", F.col("horizon").cast("bigint"))
    if all(c.is_linear for c in champions.values()):
        raw = by_bucket({b: registry.linear_prediction(c, F.col(KEY), F.col("horizon"))
                          for b, c in champions.items()})
        rows = rows.withColumn("raw", raw)
    else:
        rows = _tree_predictions(rows, champions)
    version = by_bucket({b: F.lit(c.version).cast("bigint") for b, c in champions.items()})
    return rows.select(
        KEY, "origin_ts", "horizon", fx.add_hours(F.col("origin_ts"), F.col("horizon")).alias(TS),
        fx.horizon_bucket(F.col("horizon")).alias("bucket"), version.alias("model_version"),
        fx.clamp_prediction(F.col("raw")).alias("predicted_aqi"))


def write_forecasts(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write forecast rows (clustered by series) and read them back."""
    df.repartition(KEY).sortWithinPartitions(KEY, "origin_ts", "horizon").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def forecast_all_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the next 72 hours of every ready city with each bucket's newest model."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    champions = registry.resolve_champions(t.registry())
    df = forecast_frame(t.readings(), champions)
    path = out_dir or f"{session.run_dir(spark, 'forecasts')}/forecasts"
    return write_forecasts(spark, df, path).select(*FORECAST_COLUMNS)


def forecast_outlook_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fresh forecast per city over horizons 1-24, 25-48 and 49-72, banded."""
    f = forecast_all_series(spark, data_dir).withColumnRenamed("predicted_aqi", "prediction")
    return issued.runs_daily_outlook(f, [KEY]).select(KEY, "day", "mean_aqi", "band")


def peak_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the highest forecast hour above the alert threshold, or no row."""
    f = (forecast_all_series(spark, data_dir).withColumnRenamed("predicted_aqi", "prediction")
         .withColumnRenamed(TS, "target_ts"))
    out = issued.peak_per_run(f, [KEY])
    return out.select(KEY, "horizon", TS, F.col("peak_aqi").alias("predicted_aqi"), "band")


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: current reading, three daily outlooks and the peak alert.

    One row per forecast city.  The current reading is the last known AQI on
    the serving grid; outlook and alert come from the fresh forecast.
    """
    f = forecast_all_series(spark, data_dir)
    current = fe.latest_valid_reading(spark, data_dir)
    pred = f.withColumnRenamed("predicted_aqi", "prediction")
    outlook = issued.runs_daily_outlook(pred, [KEY])
    days = outlook.groupBy(KEY).agg(*[
        F.max_by(F.struct(F.bround("mean_aqi", 0).cast("bigint").alias("shown"), "mean_aqi", "band"),
                 F.when(F.col("day") == d, F.lit(1))).alias(f"day{d}") for d in (1, 2, 3)])
    peak = issued.peak_per_run(pred.withColumnRenamed(TS, "target_ts"), [KEY]).select(
        KEY, F.col("horizon").alias("alert_horizon"), F.col(TS).alias("alert_timestamp"),
        F.col("peak_aqi").alias("alert_aqi"), F.col("band").alias("alert_band"),
        F.col("exceed_hours").alias("alert_hours"))
    origin = f.groupBy(KEY).agg(F.max("origin_ts").alias("origin_ts"))
    out = (origin.join(current, KEY, "left").join(days, KEY, "left").join(peak, KEY, "left"))
    return out.select(
        KEY, "origin_ts", F.col("aqi").alias("current_aqi"), F.col("band").alias("current_band"),
        *[F.col(f"day{d}.{c}").alias(f"day{d}_{c}") for d in (1, 2, 3) for c in ("mean_aqi", "shown", "band")],
        "alert_horizon", "alert_timestamp", "alert_aqi", "alert_band",
        F.coalesce(F.col("alert_hours"), F.lit(0)).alias("alert_hours"))


def _forecast_sql() -> str:
    x = ", ".join(
        [f"'{c}', {c}" for c in BASE_INPUTS])
    return f"""
WITH sf AS ({fe.SERVING_FEATURES_SQL}),
n AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS _rn
      FROM sf) WHERE _rn = 1 AND {' AND '.join(f'{c} IS NOT NULL' for c in BASE_INPUTS)}),
ch AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY bucket_name ORDER BY version DESC)
       AS _rn FROM model_registry) WHERE _rn = 1),
h AS (SELECT n.*, CAST(hh AS BIGINT) AS horizon,
        CASE WHEN hh BETWEEN 1 AND 24 THEN 'short' WHEN hh BETWEEN 25 AND 48 THEN 'medium' ELSE 'long' END AS bucket,
        MAP {{{x.replace("', ", "': ")}}} AS xm
      FROM n, range(1, {MAX_HORIZON + 1}) AS r(hh)),
s AS (SELECT h.city, h.timestamp AS origin_ts, h.horizon, h.bucket, ch.version AS model_version,
        ch.intercept + list_sum(list_transform(range(1, len(ch.features) + 1), lambda i:
          ch.coefficients[i] * ((CASE WHEN ch.features[i] = 'horizon' THEN h.horizon::DOUBLE
                                      WHEN ch.features[i] LIKE 'city\\_%' ESCAPE '\\'
                                        THEN CASE WHEN ch.features[i] = 'city_' || h.city THEN 1.0 ELSE 0.0 END
                                      ELSE h.xm[ch.features[i]] END) - ch.means[i])
          / CASE WHEN ch.scales[i] = 0 THEN 1.0 ELSE ch.scales[i] END)) AS raw
      FROM h JOIN ch ON ch.bucket_name = h.bucket)
SELECT city, origin_ts, horizon, origin_ts + horizon * INTERVAL 1 HOUR AS timestamp, bucket, model_version,
  CASE WHEN raw IS NULL THEN NULL WHEN isnan(raw) OR raw <= 0 THEN 0.0 ELSE raw END AS predicted_aqi
FROM s
"""


FORECAST_ALL_SERIES_SQL = _forecast_sql()
FORECAST_OUTLOOK_LIVE_SQL = f"""
WITH fc AS ({FORECAST_ALL_SERIES_SQL}),
o AS (SELECT city, CAST(CASE WHEN horizon <= 24 THEN 1 WHEN horizon <= 48 THEN 2 ELSE 3 END AS INTEGER) AS day,
        avg(predicted_aqi) AS mean_aqi FROM fc GROUP BY ALL)
SELECT city, day, mean_aqi, CASE WHEN mean_aqi <= 50 THEN 'Good' WHEN mean_aqi <= 100 THEN 'Moderate'
  WHEN mean_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN mean_aqi <= 200 THEN 'Unhealthy'
  WHEN mean_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band FROM o
"""
PEAK_ALERT_SQL = f"""
WITH fc AS ({FORECAST_ALL_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY predicted_aqi DESC, horizon) AS rn
      FROM fc WHERE predicted_aqi > 150)
SELECT city, horizon, timestamp, predicted_aqi, CASE WHEN predicted_aqi <= 200 THEN 'Unhealthy'
  WHEN predicted_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band FROM r WHERE rn = 1
"""
