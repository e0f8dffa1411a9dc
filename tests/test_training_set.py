"""Supervised examples, the time split, standardisation and the ridge fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.config import BASE_INPUTS, FILLED, MEASURES
from aerocast.operators import series as ops
from aerocast.plans import features as fe

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def complete_series(spark, hours, city="a"):
    """An invented, complete hourly series: every measure present every hour."""
    rows = [(T0 + i * H, city, *[float(10 + (i * (k + 3)) % 17) for k in range(len(MEASURES))], 0.0, 0, 0, 1, 1,
             float(i % 5), None) for i in range(hours)]
    schema = ("timestamp timestamp, city string, " + ", ".join(f"{m} double" for m in MEASURES)
              + ", aqi_change_rate_raw double, hour bigint, day_of_week bigint, day_of_month bigint, month bigint,"
                " aqi_change_rate double, ingested_at timestamp")
    return spark.createDataFrame(rows, schema).drop("aqi_change_rate_raw")


def test_readiness_needs_169_grid_rows(spark):
    short = fe.newest_serving_rows(complete_series(spark, 168)).first()
    ready = fe.newest_serving_rows(complete_series(spark, 169)).first()
    assert "aqi_lag_168h" in short.missing and ready.missing == []


def test_training_features_use_no_later_readings(spark):
    full = complete_series(spark, 240)
    cut = full.where(F.col("timestamp") < T0 + 200 * H)
    a = {r.timestamp: tuple(r[c] for c in BASE_INPUTS) for r in fe.training_feature_rows(full).collect()}
    b = {r.timestamp: tuple(r[c] for c in BASE_INPUTS) for r in fe.training_feature_rows(cut).collect()}
    assert all(a[t] == b[t] for t in b)
    assert FILLED[0] == "aqi"


def test_sums_of_later_values_skip_missing_ones(spark):
    values = [3.0, None, 5.0, 7.0, None, None, 11.0]
    rows = spark.createDataFrame([("a", T0 + i * H, v) for i, v in enumerate(values)], "city string, timestamp timestamp, aqi double")
    found = rows.select("timestamp", *[c.alias(n) for n, c in ops.lead_sums("aqi", 2, 3).items()]).orderBy("timestamp").collect()
    for i, r in enumerate(found):
        later = [(h, values[i + h]) for h in (2, 3) if i + h < len(values) and values[i + h] is not None]
        assert r.n == len(later) and (r.sum_y or 0) == sum(y for _, y in later)
        if later:
            assert (r.sum_h, r.sum_hh) == (sum(h for h, _ in later), sum(h * h for h, _ in later))
            assert r.sum_hy == pytest.approx(sum(h * y for h, y in later), abs=1e-6)
