"""Session settings and the shared work folder.

Every job works in UTC.  Jobs that write (appends, checkpoints, published
models, issued forecasts) put their files under the folder that the cluster
names in ``spark.checkpoint.dir``; a new run folder is taken per run so that
concurrent runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "aerocast",
                  shuffle_partitions: int = 8, driver_memory: str = "12g") -> SparkSession:
    """A session with the settings the pipeline expects (for local runs and tests)."""
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on.

    * UTC session time zone: calendar fields, date truncation and label
      parsing are defined in UTC.
    * A window group limit large enough for the serving history, so that
      ``row_number() <= 2024`` per series is applied before the shuffle.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    base = tempfile.mkdtemp(prefix="aerocast-")
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/aerocast/{job}-{uuid.uuid4().hex[:12]}"


def materialise(spark: SparkSession, df, name: str = "table"):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where one expensive result feeds several passes (training sets,
    micro-batch inputs).  The plan runs once, the lineage is cut, later
    filters reach the Parquet scan, and the table survives the loss of an
    executor.
    """
    path = f"{run_dir(spark, name)}/data"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
