"""Shared fixtures: one Spark session, the test-data folder and a DuckDB
connection with the tables registered as views."""

from __future__ import annotations

import os
import time
import tempfile

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["cities", "readings", "archive_responses", "live_polls", "issued_forecasts", "model_registry"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[*]").appName("aerocast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "12g")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getConf().get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerocast-test-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
