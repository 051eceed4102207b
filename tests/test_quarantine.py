"""Faulty postings are named and set apart; all others pass unchanged.  The rows are made up for the test."""

from __future__ import annotations

import os

from hirescope.operators.quality import split_postings
from hirescope.sources.store import SnapshotStore

TIME = "2026-03-01 08:00:00"
ROWS = [
    (1, "Dev", "Co", "/1", TIME, "3 ngày trước", set()),
    (2, None, " ", "\u00a0", TIME, None, {("no_title", None), ("no_company", " "), ("no_url", "\u00a0")}),
    (3, "Dev", "Co", "/1", None, " ", {("bad_scraped_at", None)}),
    (4, "Dev", "Co", "/1", "2026-02-30 08:00:00", "31/2/2026", {("bad_scraped_at", "2026-02-30 08:00:00"), ("bad_date", "31/2/2026")}),
    (5, "Dev", "Co", "/1", "2026-3-1 08:00:00", "hôm qua", {("bad_scraped_at", "2026-3-1 08:00:00"), ("bad_date", "hôm qua")}),
    (6, "Dev", "Co", "/1", TIME + " ", "Hôm nay", {("bad_scraped_at", TIME + " ")}),
    (7, "Dev", "Co", "/1", TIME, "28-2-2026", set()),
]


def test_faults_are_named(spark, tmp_path):
    schema = "ingest_seq long, title string, company string, url string, scraped_at string, job_date_str string"
    rows = spark.createDataFrame([r[:-1] for r in ROWS], schema)
    good, quarantine = split_postings(rows, SnapshotStore(spark, str(tmp_path)))
    assert {tuple(r) for r in good.collect()} == {r[:-1] for r in ROWS if not r[-1]}
    found = {r.ingest_seq: {tuple(f) for f in r.faults} for r in quarantine.collect()}
    assert found == {r[0]: r[-1] for r in ROWS if r[-1]}


def test_both_tables_together_are_the_input(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    good, quarantine = split_postings(rows, SnapshotStore(spark, str(tmp_path)))
    assert good.count() and quarantine.count()
    assert good.unionByName(quarantine.drop("faults")).exceptAll(rows).isEmpty()
    assert good.count() + quarantine.count() == rows.count()
