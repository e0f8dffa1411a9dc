"""Physical plans: filters and column pruning reach the scan, the serving
history is limited before the shuffle, aggregations combine map-side, and
relational jobs run no Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from aerocast.plans import  features, issued, reports
from aerocast.sources import store
from conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_configured_city_filter_reaches_the_scan(spark):
    assert "In(city" in plan(reports.filter_entities(spark, os.path.join(data_root(), "sf0.001")))


def test_serving_history_uses_a_window_group_limit(spark):
    assert "WindowGroupLimit" in plan(reports.tail_per_series(spark, os.path.join(data_root(), "sf0.001")))


def test_scoring_reads_only_the_target_time_range(spark):
    df = issued.forecast_verification(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()  # the final adaptive plan lists every scan
    p = plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p


def test_profile_prunes_columns_and_combines_map_side(spark):
    p = plan(reports.hour_of_day_profile(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<city:string,aqi:double,hour:bigint>" in p
    assert p.count("HashAggregate") >= 2


def test_feature_jobs_run_no_python(spark):
    d = os.path.join(data_root(), "sf0.001")
    for job in (features.training_features, features.serving_features, reports.daily_trend):
        assert "Python" not in plan(job(spark, d))


def shuffled_columns(p: str) -> str:
    """What the plan's exchanges carry, as the output of the nodes below them."""
    lines = p.splitlines()
    return "\n".join(below for line, below in zip(lines, lines[1:]) if "Exchange" in line)


def test_a_time_range_reaches_the_base_table_and_the_loads(spark, tmp_path):
    s = store.ObservationStore(spark, os.path.join(data_root(), "sf0.001", "readings.parquet"), str(tmp_path / "loads"))
    s.append(s.base().limit(5))
    p = plan(s.keys_between(dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 2)))
    assert p.count("GreaterThanOrEqual(timestamp") == p.count("FileScan") == 2
