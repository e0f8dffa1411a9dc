"""Structured Streaming ingest of landed live polls.

``readStream`` over the landed poll files (declared schema) feeds a
``foreachBatch`` sink.  Each micro-batch:

1. keeps one row per poll id and parses both feeds;
2. writes rejected polls with their reason to the quarantine table;
3. drops polls whose (city, timestamp) the base table has, and those that a
   poll with a lower id has claimed;
4. computes each new row's AQI change against the previous reading of its
   city, and again that of the appended row that follows it;
5. appends new and changed rows to the store as the batch's load, with a
   higher revision, and updates the newest reading of each city.

The final rows are the same for any batching and order of arrival, because a
late poll revises what it changes.  A batch only depends on the polls and on
the loads before it, and all it writes has names of its own, so a retry after
a failure at any step simply does the batch again.

Previous readings come from the two days before the batch's first new row and
from the newest reading of each city, which is kept as state.  Only a city whose
late poll is older than that has its history read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerocast import session
from aerocast.config import KEY, TS
from aerocast.plans import live
from aerocast.sources.store import ObservationStore
from aerocast.sources.tables import POLLS_SCHEMA, Tables


#: How long before a batch's first new row the store is searched for previous readings.
RECENT = dt.timedelta(days=2)


class LiveIngest:
    """One streaming ingest of polls into an observation store.

    ``work`` is the job's folder in the shared location: the query
    checkpoint, the quarantine table, the batch candidates and the state
    table live under it.  Re-running with the same ``work`` and store
    resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, polls_glob: str, cities: DataFrame, store: ObservationStore,
                 work: str):
        self.spark = spark
        self.polls_glob = polls_glob
        self.cities = cities
        self.store = store
        self.work = work.rstrip("/")
        self.state_path = f"{self.work}/state"
        self.counts_path = f"{self.work}/batch_counts"

    # -- state -----------------------------------------------------------------
    @cached_property
    def run_id(self) -> str:
        """The name of this checkpoint's loads, kept in the work folder; the first caller chooses it."""
        path = f"{self.work}/run"
        self.spark.createDataFrame([(uuid.uuid4().hex,)], "id string").write.mode("ignore").parquet(path)
        return self.spark.read.schema("id string").parquet(path).first().id

    def _init_state(self) -> None:
        newest = (self.store.read().groupBy(KEY)
                  .agg(F.max_by(F.struct(F.col(TS).alias("ts"), "aqi"), F.col(TS)).alias("s"))
                  .select(KEY, "s.ts", "s.aqi"))
        newest.write.mode("ignore").parquet(f"{self.state_path}/epoch=-1")

    def _state(self, epoch: int) -> DataFrame:
        st = self.spark.read.schema(f"{KEY} string, ts timestamp, aqi double, epoch long").parquet(self.state_path).where(
            F.col("epoch") < epoch)
        last = st.agg(F.max("epoch")).first()[0]
        return st.where(F.col("epoch") == last).select(KEY, "ts", "aqi")

    # -- one micro-batch ---------------------------------------------------------
    def process(self, batch: DataFrame, epoch: int) -> None:
        load = f"load-{self.run_id}-{epoch:010d}"
        checked = live.checked_polls(batch)
        checked = session.materialise(self.spark, checked, "live-batch")
        live.poll_rejects(checked).write.mode("overwrite").parquet(f"{self.work}/quarantine/epoch={epoch}")
        live.candidates(checked, self.cities).write.mode("overwrite").parquet(f"{self.work}/candidates/epoch={epoch}")
        cand = self.spark.read.parquet(f"{self.work}/candidates/epoch={epoch}")
        new = session.materialise(self.spark, self._new_rows(cand, load), "live-new-rows")
        written = self.store.append_batch(self._revised(new, load, epoch), load)
        new.agg(F.lit(epoch).cast("long").alias("epoch"), F.count_if("is_added").alias("inserted")).write.mode("overwrite") \
            .parquet(f"{self.counts_path}/epoch={epoch}")
        state = self._state(epoch).select(KEY, F.col("ts").alias(TS), "aqi", F.lit(-1).alias("revision")).unionByName(
            written.select(KEY, TS, "aqi", "revision"))
        (state.groupBy(KEY).agg(F.max_by(F.struct(F.col(TS).alias("ts"), "aqi"), F.struct(TS, "revision")).alias("s"))
         .select(KEY, "s.ts", "s.aqi").write.mode("overwrite").parquet(f"{self.state_path}/epoch={epoch}"))

    def _new_rows(self, cand: DataFrame, load: str) -> DataFrame:
        """Candidates that the store lacks (``is_added``), or has from a poll with a higher id."""
        bounds = cand.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi")).first()
        within = F.col(TS).between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
        first = (cand.withColumn("_rn", F.row_number().over(Window.partitionBy(KEY, TS).orderBy("poll_id")))
                 .where(F.col("_rn") == 1).drop("_rn"))
        held = self.store.loads(but=load).where(within).select(
            KEY, TS, F.lit(True).alias("_held"), F.coalesce("poll_id", F.lit(-1)).alias("_by"))
        return (first.join(self.store.base().where(within).select(KEY, TS), [KEY, TS], "left_anti")
                .join(held, [KEY, TS], "left").where(F.col("_held").isNull() | (F.col("poll_id") < F.col("_by")))
                .withColumn("is_added", F.col("_held").isNull()).drop("_held", "_by"))

    def _revised(self, new: DataFrame, load: str, epoch: int) -> DataFrame:
        """The new rows, and the appended rows right after them, with their change rates."""
        old = self.store.loads(but=load)
        revision = (old.agg(F.max("revision")).first()[0] or 0) + 1
        first = new.groupBy(KEY).agg(F.min(TS).alias("_first"))
        lo = first.agg(F.min("_first") - F.lit(RECENT)).first()[0]
        stored = self.store.base().select(KEY, TS, "aqi", F.lit(False).alias("_open")).unionByName(
            old.select(KEY, TS, "aqi", F.col("poll_id").isNotNull().alias("_open"))).join(first, KEY)
        recent = session.materialise(self.spark, stored.where(F.col(TS) >= F.lit(lo)), "live-recent")
        # Cities without an earlier reading in that time: their newest one is the previous one, or their history is searched.
        lacking = first.join(recent.where(F.col(TS) < F.col("_first")).select(KEY), KEY, "left_anti").join(self._state(epoch), KEY)
        before = lacking.where(F.col("ts") < F.col("_first")).select(KEY, F.col("ts").alias(TS), "aqi")
        late = lacking.where(F.col("ts") >= F.col("_first")).select(KEY)
        if late.limit(1).count():
            before = before.unionByName(stored.where(F.col(TS) < F.lit(lo)).join(late, KEY, "left_semi").groupBy(KEY).agg(
                F.max_by(F.struct(TS, "aqi"), F.col(TS)).alias("s")).select(KEY, "s.*"))
        series = (new.select(KEY, TS, "aqi", F.lit(True).alias("_new"), F.lit(True).alias("_open"))
                  .unionByName(recent.join(new, [KEY, TS], "left_anti").select(KEY, TS, "aqi", F.lit(False).alias("_new"), "_open"))
                  .unionByName(before.select(KEY, TS, "aqi", F.lit(False).alias("_new"), F.lit(False).alias("_open"))))
        w = Window.partitionBy(KEY).orderBy(TS)
        rates = series.select(
            KEY, TS, "_new", "_open", F.coalesce(F.lag("_new").over(w), F.lit(False)).alias("_after"),
            F.coalesce(F.col("aqi") - F.lag("aqi").over(w), F.lit(0.0)).alias("_rate")).where("_open and (_new or _after)")
        added = new.drop("is_added").join(rates.where("_new"), [KEY, TS]).withColumn("ingested_at", F.current_timestamp())
        changed = old.drop("revision", "aqi_change_rate").join(rates.where("not _new"), [KEY, TS])
        rows = added.unionByName(changed).withColumnRenamed("_rate", "aqi_change_rate")
        return rows.withColumn("revision", F.lit(revision).cast("long"))

    # -- driving the stream -------------------------------------------------------
    def run(self, available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` it stops once all landed polls are processed."""
        self._init_state()
        src = self.spark.readStream.schema(POLLS_SCHEMA).option("maxFilesPerTrigger", 64).parquet(self.polls_glob)
        writer = (src.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", f"{self.work}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 hour")
        q = writer.start()
        if available_now:
            q.awaitTermination()
        return q

    def appended(self) -> DataFrame:
        return self.store.appended()

    def batch_counts(self) -> DataFrame:
        """Rows inserted by each committed micro-batch (epoch, inserted)."""
        return self.spark.read.parquet(self.counts_path).select("epoch", "inserted")

    def candidates(self) -> DataFrame:
        """The observation of every valid poll, once per poll id."""
        return self.spark.read.parquet(f"{self.work}/candidates").drop("epoch").dropDuplicates(["poll_id"])


def polls_glob(data_dir: str) -> str:
    """A glob naming exactly the landed polls table (a file source needs a pattern)."""
    return f"{data_dir.rstrip('/')}/live_poll[s].parquet"


def run_ingest(spark: SparkSession, data_dir: str, work: str | None = None,
               store: ObservationStore | None = None) -> LiveIngest:
    session.prepare(spark)
    t = Tables(spark, data_dir)
    work = work or session.run_dir(spark, "live-ingest")
    store = store or ObservationStore(spark, t.path("readings"), f"{work}/readings_appended")
    job = LiveIngest(spark, polls_glob(data_dir), t.cities(), store, work)
    job.run()
    return job


def hourly_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed polls into the store; returns the appended rows."""
    return run_ingest(spark, data_dir).appended()


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the live stream added to the store (all stored columns)."""
    return run_ingest(spark, data_dir).appended()


def stream_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI change of each streamed row against the city's previous reading."""
    return run_ingest(spark, data_dir).appended().select(KEY, TS, "aqi", "aqi_change_rate")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate observation per valid poll, as the stream read them."""
    return run_ingest(spark, data_dir).candidates().select(*live.CANDIDATE_COLUMNS)
