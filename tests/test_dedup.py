"""De-duplication, load ids and skill attachment against plain Python."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirescope.operators import dedup
from hirescope.plans import load as L
from hirescope.plans import postings as PQ


def test_load_ids_and_inherited_skills(spark):
    rows = spark.createDataFrame(
        [(1, "A", "X", "u1", "java"), (2, "A", "X", "u1", "rust"), (3, "B", "X", "u2", "sql"),
         (4, "C", "X", "u1", "python"), (5, "D", "X", None, "php")],
        "ingest_seq long, title string, company string, url string, job_description string",
    ).withColumn("requirements", F.lit(None).cast("string"))
    tagged = L.tagged_clean_rows(rows)
    jobs = dedup.assign_job_ids(tagged.select("ingest_seq", "url"))
    assert sorted((r["job_id"], r["url"]) for r in jobs.collect()) == [(2, "u2"), (3, "u1")]
    pairs = sorted(tuple(r) for r in L.attach_skills(tagged, jobs).collect())
    assert pairs == [(2, "sql"), (3, "java"), (3, "python")]


def _blank(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    v = v.strip()
    return v or None


@pytest.fixture(scope="module")
def odd_rows(odd):
    return pd.read_parquet(os.path.join(odd, "posting_rows.parquet"))


def test_dedup_url_first_brute_force(spark, odd, odd_rows):
    df = odd_rows.sort_values("ingest_seq")
    key = df.apply(lambda r: (r["source"] or None, r["url"] or ""), axis=1)
    want = set(df.groupby(key, dropna=False)["ingest_seq"].min())
    got = {r[0] for r in PQ.dedup_url_first(spark, odd).collect()}
    assert got == want


def test_dedup_posting_first_brute_force(spark, odd, odd_rows):
    seen = {}
    for r in odd_rows.sort_values("ingest_seq").itertuples():
        k = (_blank(r.title), _blank(r.company), _blank(r.url))
        seen.setdefault(k, r.ingest_seq)
    got = {r[0] for r in PQ.dedup_posting_first(spark, odd).collect()}
    assert got == set(seen.values())


def test_upsert_url_last_brute_force(spark, odd, odd_rows):
    last = {}
    for r in odd_rows.sort_values("ingest_seq").itertuples():
        u = _blank(r.url)
        if u is not None:
            last[u] = (r.ingest_seq, _blank(r.title), _blank(r.company))
    got = {r["url"]: (r["ingest_seq"], r["title"], r["company"]) for r in PQ.upsert_url_last(spark, odd).collect()}
    assert got == last


def test_dedup_is_idempotent(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    once = dedup.first_per_posting(rows.select("ingest_seq", *dedup.KEY_COLUMNS))
    twice = dedup.first_per_posting(once)
    assert sorted(r[0] for r in once.select("ingest_seq").collect()) == sorted(
        r[0] for r in twice.select("ingest_seq").collect()
    )


def test_results_do_not_depend_on_partitioning(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet")).select("ingest_seq", *dedup.KEY_COLUMNS)
    base = sorted(tuple(r) for r in dedup.assign_job_ids(dedup.clean_postings(rows)).select("url", "job_id").collect())
    for n in (1, 7):
        shuffled = rows.repartition(n)
        got = sorted(
            tuple(r) for r in dedup.assign_job_ids(dedup.clean_postings(shuffled)).select("url", "job_id").collect()
        )
        assert got == base


def test_reposts_show_each_changed_field(spark, tmp_path):
    from hirescope.plans.postings import repost_detection

    rows = [  # made up for the test
        (1, " /a ", "A", None, "x"), (2, "/a", "B", " ", "x"), (3, "/a", "B", None, "x"), (4, "/a", "A", "10", None),
        (5, "", "C", None, None), (6, None, "D", None, None), (7, "/b", "A", None, None),
    ]
    spark.createDataFrame(rows, "ingest_seq long, url string, title string, salary string, level string").write.parquet(
        str(tmp_path / "posting_rows.parquet")
    )
    got = {tuple(r) for r in repost_detection(spark, str(tmp_path)).collect()}
    assert got == {
        (2, "title", "/a", 1, "A", "B"), (4, "title", "/a", 3, "B", "A"),
        (4, "salary", "/a", 3, None, "10"), (4, "level", "/a", 3, "x", None),
    }
