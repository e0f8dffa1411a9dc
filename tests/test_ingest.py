"""Backfill and streaming ingest: idempotence, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from aerocast.sources.store import ObservationStore
from aerocast.sources.tables import Tables
from aerocast.streaming import ingest
from conftest import data_root


def test_stream_restart_and_replay_change_nothing(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="aerocast-stream-")
    job = ingest.run_ingest(spark, data_dir, work=f"{work}/a")
    n = job.appended().count()
    assert n > 0
    assert sum(r.inserted for r in job.batch_counts().collect()) == n
    job.run()  # restart from the same checkpoint
    assert job.appended().count() == n
    # replay every input file with a fresh checkpoint into the same store
    again = ingest.run_ingest(spark, data_dir, work=f"{work}/b", store=job.store)
    assert again.appended().count() == n


ROW = ["city", "timestamp", "aqi", "pm25", "humidity", "aqi_change_rate"]


def rows_of(job) -> list[tuple]:
    return sorted(tuple(r) for r in job.appended().select(*ROW).collect())


def landed(spark, data_dir: str, parts: list, work: str) -> ingest.LiveIngest:
    """An ingest that gets the polls of ``parts`` one after the other, each as a batch of its own."""
    t = Tables(spark, data_dir)
    job = ingest.LiveIngest(spark, "", t.cities(), ObservationStore(spark, t.path("readings"), f"{work}/appended"), f"{work}/job")
    job._init_state()
    for epoch, part in enumerate(parts):
        job.process(part, epoch)
    return job


def test_batches_and_order_do_not_change_the_result(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="aerocast-batches-")
    expected = ingest.run_ingest(spark, data_dir, work=f"{work}/single")
    polls = spark.read.parquet(f"{data_dir}/live_polls.parquet")
    cut = polls.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early, late = polls.where(F.unix_micros("fetched_at") <= cut), polls.where(F.unix_micros("fetched_at") > cut)
    again = early.unionByName(late).where("poll_id % 3 = 0")
    job = landed(spark, data_dir, [late, early, again], work)
    assert rows_of(job) == rows_of(expected)
    assert job.candidates().count() == expected.candidates().count()
    assert sum(r.inserted for r in job.batch_counts().collect()) == len(rows_of(job))


def test_a_second_checkpoint_adds_its_polls_to_the_store(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="aerocast-second-")
    polls = spark.read.parquet(f"{data_dir}/live_polls.parquet")
    one = landed(spark, data_dir, [polls.where("poll_id % 2 = 0")], work)
    two = ingest.LiveIngest(spark, "", one.cities, one.store, f"{work}/other")
    two._init_state()
    two.process(polls.where("poll_id % 2 = 1"), 0)
    assert rows_of(two) == rows_of(ingest.run_ingest(spark, data_dir, work=f"{work}/single"))


@pytest.mark.parametrize("step", ["append_batch", "_state"])
def test_a_batch_that_failed_is_done_again(spark, monkeypatch, step):
    data_dir = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="aerocast-retry-")
    polls = spark.read.parquet(f"{data_dir}/live_polls.parquet")
    job = landed(spark, data_dir, [polls.where("poll_id % 2 = 0")], work)
    owner = ObservationStore if step == "append_batch" else ingest.LiveIngest
    whole, calls = getattr(owner, step), []

    def fails(self, *args):
        calls.append(whole(self, *args))
        if step == "append_batch" or len(calls) == 2:  # after the load is written
            raise OSError("made up for the test")
        return calls[-1]

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(owner, step, fails)
        job.process(polls.where("poll_id % 2 = 1"), 1)
    job.process(polls.where("poll_id % 2 = 1"), 1)
    assert rows_of(job) == rows_of(ingest.run_ingest(spark, data_dir, work=f"{work}/single"))
    assert sum(r.inserted for r in job.batch_counts().collect()) == len(rows_of(job))
