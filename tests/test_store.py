"""Snapshot loads: reruns are stable and a failed load keeps the old snapshot."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirescope.plans import load as L
from hirescope.sources.store import SnapshotStore



def _now():
    return F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")


def _snapshot(store):
    jobs = sorted(tuple(r) for r in store.read("jobs").select("job_id", "url", "title").collect())
    pairs = sorted(tuple(r) for r in store.read("job_skills").collect())
    return jobs, pairs


def test_rerun_gives_same_snapshot(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = L.clean_and_load_into(raw, store, _now()).first()
    snap1 = _snapshot(store)
    second = L.clean_and_load_into(raw, store, _now()).first()
    assert first == second
    assert _snapshot(store) == snap1
    jobs, pairs = snap1
    assert len({u for _, u, _ in jobs}) == len(jobs) == first["jobs_loaded"]
    assert {j for j, _ in pairs} <= {j for j, _, _ in jobs}


def test_failed_load_keeps_previous_snapshot(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    L.clean_and_load_into(raw, store, _now())
    before = store.current()
    snap = _snapshot(store)
    broken = raw.withColumn("title", F.when(F.col("ingest_seq") >= 0, F.raise_error(F.lit("disk gone"))))
    with pytest.raises(Exception):
        L.clean_and_load_into(broken, store, _now())
    assert store.current() == before
    assert _snapshot(store) == snap


def test_bootstrap_and_reset(spark, odd):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    L.bootstrap(store)
    assert store.read("jobs").count() == 0
    L.clean_and_load_into(spark.read.parquet(os.path.join(odd, "posting_rows.parquet")), store, _now())
    assert store.read("jobs").count() > 0
    L.bootstrap(store)
    assert store.read("jobs").count() > 0
    L.bootstrap(store, reset=True)
    assert store.read("jobs").count() == 0 and store.read("job_skills").count() == 0


def test_job_store_upsert_rerun_changes_nothing(spark):
    # made-up stored jobs and a batch with one known and two new links
    stored = spark.createDataFrame(
        [(5, "u1", "Old A", "Co", "sitea"), (9, "u2", "Old B", "Co", "siteb")],
        "job_id long, url string, title string, company string, source string",
    )
    batch = spark.createDataFrame(
        [("u2", 30, "New B", "Co", "siteb"), ("u3", 10, "C", None, "sitea"), ("u4", 20, "D", "Co", "sitea")],
        "url string, ingest_seq long, title string, company string, source string",
    )
    once = L.upsert_jobs(stored, batch)
    rows = {r["url"]: (r["job_id"], r["title"], r["from_batch"]) for r in once.collect()}
    assert rows == {"u1": (5, "Old A", False), "u2": (9, "New B", True), "u3": (10, "C", True), "u4": (11, "D", True)}
    twice = L.upsert_jobs(once.drop("from_batch"), batch)
    assert sorted(tuple(r) for r in twice.drop("from_batch").collect()) == sorted(
        tuple(r) for r in once.drop("from_batch").collect())
