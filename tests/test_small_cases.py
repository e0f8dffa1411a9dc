"""Worked examples for the operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from aerocast.config import FILLED
from aerocast.functions import scalar as fx
from aerocast.operators import series as ops
from aerocast.plans import reports
from aerocast.sources import payloads as pl

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def readings(spark, rows):
    """rows: (city, timestamp, aqi); the other stored measures are NULL."""
    return spark.createDataFrame(rows, "city string, timestamp timestamp, aqi double").select(
        "city", "timestamp", *[F.lit(None).cast("double").alias(c) for c in FILLED if c != "aqi"],
        "aqi").select("city", "timestamp", *FILLED)


def column(df, name, order="timestamp"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_current_hour_position(spark):
    df = spark.createDataFrame([(["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
                                 dt.datetime(2024, 1, 1, 1, 17)),
                                (["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
                                 dt.datetime(2024, 1, 1, 9, 0)), ([], dt.datetime(2024, 1, 1))],
                               "time array<string>, polled timestamp")
    got = df.select(pl.hour_position(F.col("time"), pl.current_hour_label(F.col("polled"))).alias("p")).collect()
    assert [r.p for r in got] == [1, 2, None]


def test_change_rate_after_dropping_missing(spark):
    df = readings(spark, [("a", T0 + i * H, v) for i, v in enumerate([10.0, None, 25.0, 20.0])])
    out = df.where(F.col("aqi").isNotNull()).withColumn("d", ops.previous_difference("aqi"))
    assert column(out, "d") == [0.0, 15.0, -5.0]


def test_grid_alignment_floor_and_exact(spark):
    df = readings(spark, [("a", T0, 10.0), ("a", T0 + H, 20.0),
                          ("a", T0 + 2 * H + dt.timedelta(minutes=17), 90.0)])
    assert column(ops.hourly_grid(df, FILLED, "floor"), "aqi") == [10.0, 20.0, 90.0]
    assert column(ops.hourly_grid(df, FILLED, "exact"), "aqi") == [10.0, 20.0]


def test_earliest_reading_of_the_hour_wins(spark):
    df = readings(spark, [("a", T0 + dt.timedelta(minutes=40), 1.0), ("a", T0 + dt.timedelta(minutes=5), 2.0)])
    g = ops.hourly_grid(df, FILLED)
    assert column(g, "aqi") == [2.0]


def test_limited_fill_keeps_long_gaps_and_grid_calendar(spark):
    df = readings(spark, [("a", T0, 10.0), ("a", T0 + 5 * H, 60.0)])
    g = ops.forward_fill(ops.hourly_grid(df, FILLED), FILLED, 3).withColumns(fx.calendar(F.col("timestamp")))
    assert column(g, "aqi") == [10.0, 10.0, 10.0, 10.0, None, 60.0]
    assert column(g, "hour") == [0, 1, 2, 3, 4, 5]


def test_values_never_cross_series(spark):
    df = readings(spark, [("a", T0, 1.0), ("b", T0 + H, None), ("b", T0 + 2 * H, 3.0)])
    g = ops.forward_fill(ops.hourly_grid(df, FILLED), FILLED, None).where("city = 'b'")
    assert column(g, "aqi") == [None, 3.0]


def test_unlimited_fill_then_leading_fill(spark):
    df = readings(spark, [("a", T0 + i * H, v) for i, v in enumerate([None, 5.0, None, 7.0])])
    g = ops.fill_leading(ops.forward_fill(ops.hourly_grid(df, FILLED), FILLED, None), FILLED)
    assert column(g, "aqi") == [5.0, 5.0, 5.0, 7.0]


def test_rolling_mean_minimum_count(spark):
    df = readings(spark, [("a", T0 + i * H, float(i + 1)) for i in range(30)])
    out = df.withColumn("m", ops.rolling_mean("aqi", 6))
    vals = column(out, "m")
    assert vals[:5] == [None] * 5 and vals[5] == 3.5 and vals[23] == 12.5 and vals[29] == 18.5


def test_sequence_numbers_independent_of_order(spark):
    rows = [("a", T0 + dt.timedelta(minutes=7 * i)) for i in range(50)] + [("b", T0 + i * H) for i in range(5)]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp")
    a = {(r.city, r.timestamp): r.seq for r in ops.sequence_numbers(df).collect()}
    b = {(r.city, r.timestamp): r.seq for r in ops.sequence_numbers(df.orderBy(F.rand(7)).repartition(5)).collect()}
    assert a == b
    assert sorted(v for (c, _), v in a.items() if c == "a") == list(range(1, 51))


@pytest.mark.parametrize("policy,values,expected", [
    ("literal", [50, 50.5, 51, 501, -1, None], ["Good", "Hazardous", "Moderate", "Hazardous", "Hazardous", "Hazardous"]),
    ("continuous", [50, 50.5, 51, 501, -1, None], ["Good", "Moderate", "Moderate", "Hazardous", None, None]),
])
def test_bands(spark, policy, values, expected):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    f = fx.band_literal if policy == "literal" else fx.band
    assert [r.b for r in df.select(f(F.col("v")).alias("b")).collect()] == expected


def test_nan_band_and_clamp(spark):
    df = spark.createDataFrame([(-3.0,), (float("nan"),), (620.0,), (None,)], "v double")
    out = df.select(fx.clamp_prediction(F.col("v")).alias("c"), fx.band(F.col("v")).alias("b")).collect()
    assert [r.c for r in out] == [0.0, 0.0, 620.0, None]
    assert out[1].b is None


def test_horizon_bucket(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 24, 25, 48, 49, 73]], "h long")
    got = [r.b for r in df.select(fx.horizon_bucket(F.col("h")).alias("b")).collect()]
    assert got == ["long", "short", "short", "medium", "medium", "long", "long"]


def test_regression_scores(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = df.agg(*fx.regression_scores(F.col("p") - F.col("y"), F.col("y"))).first()
    assert r.rmse == pytest.approx(1.154701, abs=1e-6) and r.mae == pytest.approx(0.666667, abs=1e-6)
    assert r.r2 == pytest.approx(-1.0)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert const.agg(*fx.regression_scores(F.col("p") - F.col("y"), F.col("y"))).first().r2 == 1.0


def test_peak_alert_ties_to_smallest_horizon(spark):
    from aerocast.plans.issued import peak_per_run

    df = spark.createDataFrame([("a", h, float(v), T0 + h * H) for h, v in zip([1, 2, 3, 4], [150, 180, 180, 120])],
                               "city string, horizon long, prediction double, target_ts timestamp")
    r = peak_per_run(df, ["city"]).first()
    assert (r.horizon, r.peak_aqi, r.band, r.exceed_hours) == (2, 180.0, "Unhealthy", 2)


def test_pairwise_pearson(spark):
    df = spark.createDataFrame([(1.0, 1.0, 4.0), (2.0, 3.0, 4.0), (3.0, 2.0, 4.0), (None, 9.0, 4.0),
                                (7.0, None, 4.0)], "y double, x double, c double")
    y, x, c = F.col("y"), F.col("x"), F.col("c")
    r = df.agg(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("r"),
               F.try_divide(F.regr_sxy(y, c), F.sqrt(F.regr_sxx(y, c) * F.regr_syy(y, c))).alias("k")).first()
    assert r.r == pytest.approx(0.5) and r.k is None


def test_daily_calendar_keeps_absent_dates_empty(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 15.0), ("a", dt.date(2024, 1, 3), 40.0)],
                               "city string, date date, mean_aqi double")
    assert column(ops.date_calendar(df), "mean_aqi", "date") == [15.0, None, 40.0]


def test_newest_rows_numbering(spark):
    df = spark.createDataFrame([("a", T0 + i * H) for i in range(10)], "city string, timestamp timestamp")
    out = ops.newest_rows(df, 3).orderBy("pos").collect()
    assert [(r.pos, r.timestamp) for r in out] == [(1, T0 + 9 * H), (2, T0 + 8 * H), (3, T0 + 7 * H)]


def test_number_reading(spark):
    df = spark.createDataFrame([("12.5",), ("n/a",), ("NaN",), (None,), ("Infinity",), ("7",)], "e string")
    assert [r.v for r in df.select(pl.to_number(F.col("e")).alias("v")).collect()] == [12.5, None, None, None,
                                                                                          None, 7.0]
    assert math.isclose(12.5, 12.5)


def test_daily_trend_counts_absent_dates_as_zero(spark):
    work = tempfile.mkdtemp(prefix="aerocast-trend-")
    rows = [(T0, "a", 10.0), (T0 + 5 * H, "a", 20.0), (T0 + 50 * H, "a", None), (T0 - 24 * 40 * H, "a", 5.0), (T0, "b", 7.0)]
    spark.createDataFrame(rows, "timestamp timestamp, city string, aqi double").write.parquet(f"{work}/readings.parquet")
    day = T0.date()
    assert sorted((r.city, r.date, r.mean_aqi, r.readings) for r in reports.daily_trend(spark, work).collect()) == [
        ("a", day, 15.0, 2), ("a", day + dt.timedelta(1), None, 0), ("a", day + dt.timedelta(2), None, 1), ("b", day, 7.0, 1)]


def test_newest_rows_of_a_busy_series_over_many_partitions(spark):
    df = spark.range(5000, numPartitions=50).select(
        F.when(F.col("id") < 4000, "busy").otherwise("calm").alias("city"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 97).alias("timestamp"), "id")
    got = {(r.city, r.pos): r.id for r in ops.newest_rows(df, 300).collect()}
    assert got == {(c, k + 1): last - k for c, last in (("busy", 3999), ("calm", 4999)) for k in range(300)}
