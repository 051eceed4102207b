"""From raw CSV files and stored pages to the job store and its market metrics.

All files, pages and postings below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirescope.plans import load as L
from hirescope.plans import postings as PO
from hirescope.sources.store import SnapshotStore
from test_pages import DETAIL_HEADINGS, FETCHED, SITEA_LISTING

CSV = """Title,Company,Link,Location,Requirements
Python Dev,Co A,https://a.example.com/1,Hà Nội,"Python, SQL"
Java Dev,Co B,https://a.example.com/2,Hồ Chí Minh,"Java
SQL"
Java Dev,Co B,https://a.example.com/2,Hồ Chí Minh,Java
"""


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))


def _files(spark, *contents):
    rows = [(f"in/sitea_{i}.csv", dt.datetime(2026, 3, 1 + i), bytearray(c.encode())) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary")


def test_csv_files_to_market_metrics(spark):
    second = "title,company,url,location\nTester,Co C,https://a.example.com/3,Đà Nẵng\n"
    store = _store(spark)
    audit = L.files_into(_files(spark, CSV, second, "title,company", 'title,company,url\n"a'), store).first()
    assert (audit["files"], audit["raw_rows"], audit["duplicates_removed"], audit["jobs_loaded"]) == (2, 4, 1, 3)
    jobs = {r["url"][-1]: r for r in store.read("jobs").collect()}
    assert {k: r["title"] for k, r in jobs.items()} == {"1": "Python Dev", "2": "Java Dev", "3": "Tester"}
    assert jobs["1"]["job_id"] < jobs["2"]["job_id"] < jobs["3"]["job_id"]
    assert os.listdir(f"{store.root}/staging") == []
    unusable = {r["path"]: r["reason"] for r in store.read("unusable_files").collect()}
    assert unusable["in/sitea_2.csv"] == "header only" and "never closed" in unusable["in/sitea_3.csv"] and len(unusable) == 2
    assert store.read("metrics").where("category = 'jobs_by_location'").count() == 3
    trends = spark.createDataFrame([], "trend_id long, category string, key_name string, value_metric double, "
                                       "extra_json string, computed_at timestamp_ntz")
    after = L.analyze_into(store.read("jobs"), store.read("job_skills"), trends, f"{store.root}/trends")
    places = {r["key_name"]: r["value_metric"] for r in after.filter("category = 'jobs_by_location'").collect()}
    assert len(places) == 3 and set(places.values()) == {1.0}
    skills = {r["key_name"].lower(): r["value_metric"] for r in after.filter("category = 'top_skills'").collect()}
    assert skills["sql"] == 2.0 and skills["python"] == 1.0


def test_stored_pages_load(spark):
    listing = spark.createDataFrame(
        [(7, "sitea", 1, "https://www.sitea.example.com/p1", SITEA_LISTING, FETCHED),
         (6, "sitea", 2, "https://www.sitea.example.com/p2", SITEA_LISTING.replace("Old Job", "Old Job, later page"), FETCHED),
         (8, "sitea", 3, "https://www.sitea.example.com/p3", "<p>none</p>", FETCHED)],
        "page_id long, site string, page_no int, url string, html string, fetched_at timestamp_ntz")
    details = spark.createDataFrame(
        [(70, "sitea", "https://www.sitea.example.com/viec-lam/dev-1", DETAIL_HEADINGS, FETCHED)],
        "page_id long, site string, url string, html string, fetched_at timestamp_ntz")
    windows = spark.createDataFrame([], "source string, enabled boolean, start_date string, end_date string")
    store = _store(spark)
    assert L.pages_into(listing, details, windows, store).first()["jobs_loaded"] == 4
    jobs = {r["title"]: r for r in store.read("jobs").collect()}
    assert jobs["Backend Dev"]["requirements"] == "Ít nhất 2 năm làm việc với Python."
    assert sorted(r["job_id"] for r in jobs.values()) == [1, 2, 3, 4] and "Old Job" in jobs
    assert [r["page_id"] for r in store.read("pages_without_cards").collect()] == [8]
    assert store.read("metrics").where("category = 'top_skills' and lower(key_name) = 'python'").count() == 1


def _postings(spark, rows):
    cols = ["ingest_seq", "title", "url", "requirements"]
    df = spark.createDataFrame(rows, "ingest_seq long, title string, url string, requirements string")
    return df.select(
        *cols, F.lit("Co").alias("company"), F.lit("sitea").alias("source"), F.lit("Hà Nội").alias("location"),
        F.lit("2026-03-01 08:00:00").alias("scraped_at"), F.lit("work").alias("job_description"),
        F.lit("pay").alias("benefits"), F.lit("staff").alias("level"), F.lit("2 năm").alias("experience"),
    )


def test_second_merge_updates_the_store(spark):
    store = _store(spark)
    first = _postings(spark, [(1, "A", "u1", "Python"), (2, "B", " u2", "Java"), (3, "B", "", "Java")]).withColumn("file_name", F.lit("a"))
    second = _postings(spark, [(4, "B2", "u2", "SQL"), (5, "C", "u3", None)]).withColumn("file_name", F.lit("b"))
    assert {tuple(r) for r in L.load_exports(first, store).collect()} == {("a", 3, 2, 0, 2)}
    for inserted in (1, 0):  # the same rows again change nothing
        assert {tuple(r) for r in L.load_exports(second, store).collect()} == {("b", 2, inserted, 2 - inserted, 3)}
        jobs = {r["url"]: r for r in store.read("jobs").collect()}
        assert {u: (r["job_id"], r["title"]) for u, r in jobs.items()} == {"u1": (1, "A"), "u2": (2, "B2"), "u3": (3, "C")}
        assert all(r["job_description"] == "work" and r["scraped_at"] for r in jobs.values())
        pairs = {(r["job_id"], r["skill_name"].lower()) for r in store.read("job_skills").collect()}
        assert pairs == {(1, "python"), (2, "sql")}
        metrics = {(r["key_name"].lower(), r["value_metric"]) for r in store.read("metrics").where("category = 'top_skills'").collect()}
        assert metrics == {("python", 1.0), ("sql", 1.0)}


def test_all_files_at_once_load_like_one_after_the_other(spark, odd):
    rows = spark.read.parquet(f"{odd}/posting_rows.parquet").limit(240).withColumn("file_name", F.concat(F.lit("f"), (F.col("ingest_seq") % 1_000 / 90).cast("int")))
    one, many = _store(spark), _store(spark)
    order = [r[0] for r in rows.groupBy("file_name").agg(F.min("ingest_seq").alias("m")).orderBy("m").collect()]
    # files follow one another, as exports do
    place = F.array_position(F.array(*map(F.lit, order)), F.col("file_name")) * 1_000_000
    rows = rows.withColumn("ingest_seq", place + F.col("ingest_seq") % 1_000_000)
    report = {tuple(r) for r in L.load_exports(rows, one).collect()}
    assert len(report) > 1 and report == {tuple(r) for name in order for r in L.load_exports(rows.where(F.col("file_name") == name), many).collect()}
    columns = [c for c in L.JOB_COLUMNS if c != "job_id"]
    assert one.read("jobs").select(columns).exceptAll(many.read("jobs").select(columns)).isEmpty()


def test_a_failure_while_writing_metrics_keeps_the_old_snapshot(spark, monkeypatch):
    store = _store(spark)
    L.files_into(_files(spark, CSV), store)
    before = store.current()
    monkeypatch.setattr(L, "market_metrics", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        L.files_into(_files(spark, CSV, CSV), store)
    assert store.current() == before and store.read("jobs").count() == 2


def test_backfill_only_when_a_column_is_blank_everywhere(spark):
    text = "Xây dựng API. Yêu cầu ứng viên: 3 năm kinh nghiệm Python. Quyền lợi: Thưởng quý."
    rows = [(1, text, None, "", None), (2, text, " ", None, "")]
    schema = "ingest_seq long, job_description string, requirements string, benefits string, experience string"
    blank = PO.backfill_sections(spark.createDataFrame(rows, schema)).collect()
    assert all("Python" in r["requirements"] and r["experience"] for r in blank)
    one_filled = [*rows, (3, text, "SQL", None, "Junior")]
    kept = {r["ingest_seq"]: r for r in PO.backfill_sections(spark.createDataFrame(one_filled, schema)).collect()}
    assert kept[1]["requirements"] is None and kept[2]["experience"] == "" and kept[1]["job_description"] == text


def test_metrics_replace_only_their_own_categories(spark):
    schema = "trend_id long, category string, key_name string, value_metric double, extra_json string, computed_at timestamp_ntz"
    old = [(1, "top_skills", "Cobol", 9.0, None, FETCHED), (2, "salary_by_location", "Huế", 5.0, None, FETCHED)]
    trends = spark.createDataFrame(old, schema)
    jobs = spark.createDataFrame([(1, "Huế", "Junior"), (2, "Huế", "")], "job_id long, location string, experience string")
    skills = spark.createDataFrame([(1, "SQL"), (2, "SQL"), (2, "Go")], "job_id long, skill_name string")

    def after(rows):
        found = L.analyze_into(rows, skills, trends, f"{_store(spark).root}/trends")
        return {(r["category"], r["key_name"], r["value_metric"]) for r in found.collect()}

    kept = ("salary_by_location", "Huế", 5.0)
    assert after(jobs) == {
        kept, ("top_skills", "SQL", 2.0), ("top_skills", "Go", 1.0), ("jobs_by_location", "Huế", 2.0), ("jobs_by_experience", "Junior", 1.0),
    }
    assert after(jobs.limit(0)) == {kept, ("top_skills", "Cobol", 9.0)}


def test_whole_run_counts_the_new_metrics(spark, odd):
    store = _store(spark)
    L.clean_and_load_into(spark.read.parquet(f"{odd}/posting_rows.parquet"), store)
    counts = {r["category"]: r["n"] for r in L.process_run(spark, odd).collect()}
    assert counts["top_skills"] == store.read("job_skills").select("skill_name").distinct().count()
    for column in ("location", "experience"):
        filled = store.read("jobs").filter(F.col(column) != "").select(column).distinct().count()
        assert counts[f"jobs_by_{column}"] == filled
