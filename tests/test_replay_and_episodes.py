"""The replayed retraining against a fit from scratch for each day, and worked cases of unhealthy spells."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from aerocast.plans import episodes
from test_training_set import H, T0


def grid(spark, values, city="a"):
    return spark.createDataFrame([(city, T0 + i * H, v) for i, v in enumerate(values) if v != "gap"],
                                 "city string, timestamp timestamp, aqi double")


def forecasts(spark, rows):
    """Rows of (city, origin hour, horizon, predicted, issued hour), counted from T0."""
    return spark.createDataFrame([(c, T0 + o * H, h, p, T0 + dt.timedelta(hours=i)) for c, o, h, p, i in rows],
                                 "city string, origin_ts timestamp, horizon long, predicted_aqi double, issued_at timestamp")


def test_spells_end_at_low_missing_and_absent_hours(spark):
    hours = episodes.spell_hours(grid(spark, [151.0, 160.0, 150.0, 170.0, None, 180.0, "gap", 190.0]).union(
        grid(spark, [200.0, 210.0, 220.0], "b")))
    found = episodes.warned(hours, forecasts(spark, [("a", -5, 1, 1.0, -5)])).orderBy("city", "start_ts").collect()
    assert [(r.city, r.start_ts, r.end_ts, r.hours, r.peak_aqi) for r in found] == [
        ("a", T0, T0 + H, 2, 160.0), ("a", T0 + 3 * H, T0 + 3 * H, 1, 170.0), ("a", T0 + 5 * H, T0 + 5 * H, 1, 180.0),
        ("a", T0 + 7 * H, T0 + 7 * H, 1, 190.0), ("b", T0, T0 + 2 * H, 3, 220.0)]  # b is above throughout
    assert {(r.runs, r.warning_runs, r.first_warning, r.lead_minutes) for r in found} == {(0, 0, None, None)}


def test_only_forecasts_issued_before_the_spell_warn(spark):
    hours = episodes.spell_hours(grid(spark, [10.0, 10.0, 160.0, 170.0]))
    rows = [("a", -9, 11, 150.0, -8), ("a", -5, 7, 151.0, -4.51), ("a", -5, 7, 151.0, -4.51), ("a", -5, 8, 999.0, -4.5),
            ("a", -3, 5, float("nan"), -3), ("a", -2, 4, None, -2), ("a", 2, 1, 400.0, 2), ("a", -7, 9, 100.0, 2), ("b", -5, 7, 400.0, -5),
            ("a", -5, 9, 900.0, -5)]
    found = episodes.warned(hours, forecasts(spark, rows)).first()
    assert (found.runs, found.warning_runs, found.first_warning) == (4, 1, T0 + dt.timedelta(hours=-4.51))
    assert found.lead_minutes == 390


def test_no_spells_without_unhealthy_hours(spark):
    hours = episodes.spell_hours(grid(spark, [10.0, None]))
    assert episodes.warned(hours, forecasts(spark, [("a", 0, 1, 400.0, 0)])).collect() == []
