"""Worked cases of forecast ranges and of missing-history requests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from aerocast.plans import requests, risk

DAY = dt.date(2026, 1, 10)


def test_ranges_equal_sorted_errors(spark):
    rng = np.random.default_rng(5)
    errors = {1: np.round(rng.normal(0, 40, 333), 1), 2: np.repeat(7.25, 50), 3: np.array([-500.0])}
    past = spark.createDataFrame([(h, float(e)) for h, values in errors.items() for e in values], "horizon long, error double")
    cases = [(c, h, p) for c, p in (("a", 0.0), ("b", 149.5), ("c", 142.75), ("d", 900.0)) for h in (1, 2, 3, 4)]
    found = risk.with_risk(spark.createDataFrame(cases, "city string, horizon long, predicted_aqi double"), past).collect()
    assert len(found) == len(cases)
    for r in found:
        e = np.sort(errors.get(r.horizon, []))
        n = len(e)
        assert r.past_cases == n
        if n == 0:
            assert (r.low, r.high, r.unhealthy_chance) == (None, None, None)
            continue
        assert r.low == max(r.predicted_aqi + e[math.ceil(n / 20) - 1], 0)
        assert r.high == max(r.predicted_aqi + e[math.ceil(19 * n / 20) - 1], 0)
        assert r.unhealthy_chance == pytest.approx(np.mean(r.predicted_aqi + e > 150))


def test_no_past_forecasts_leave_the_range_open(spark):
    fresh = spark.createDataFrame([("a", 1, 10.0)], "city string, horizon long, predicted_aqi double")
    r = risk.with_risk(fresh, spark.createDataFrame([], "horizon long, error double")).first()
    assert (r.low, r.high, r.unhealthy_chance, r.past_cases) == (None, None, None, 0)


def test_runs_of_dates_become_requests(spark):
    cities = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "city string, lat double, lon double")
    hours = [dt.datetime(2026, 1, d, h) for d in range(5, 10) for h in range(24)]
    lacking = {dt.datetime(2026, 1, 5, 3), dt.datetime(2026, 1, 6, 0), dt.datetime(2026, 1, 6, 23), dt.datetime(2026, 1, 9, 12)}
    held = [("a", "air_quality", t) for t in hours if t not in lacking] * 2 + [("a", "weather", t) for t in hours]
    found = requests.requests(cities, spark.createDataFrame(held, "city string, feed string, time timestamp"), DAY, 5)
    date = lambda day: dt.date(2026, 1, day)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "air_quality", date(5), date(6), 1.0, 2.0, 3), ("a", "air_quality", date(9), date(9), 1.0, 2.0, 1),
        ("b", "air_quality", date(5), date(9), 3.0, 4.0, 120), ("b", "weather", date(5), date(9), 3.0, 4.0, 120)]
