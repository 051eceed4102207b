"""Streaming jobs equal their batch versions, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hirescope.operators import dedup
from hirescope.plans import load as L
from hirescope.streaming import alerts as A
from hirescope.streaming import postings as S


def _split_input(spark, odd, parts):
    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    pdf = rows.toPandas().sort_values("ingest_seq")
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, rows.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return rows, folder


def test_upsert_stream_with_restart(spark, odd):
    rows, folder = _split_input(spark, odd, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    src = os.path.join(folder, "part00[01]")
    S.run_to_sink(S.latest_per_url_updates(S.posting_stream(spark, src)), f"{out}/sink", f"{out}/ck")
    # restart on the same checkpoint with all parts present
    src_all = os.path.join(folder, "part*")
    S.run_to_sink(S.latest_per_url_updates(S.posting_stream(spark, src_all)), f"{out}/sink", f"{out}/ck")
    got = sorted(tuple(r) for r in S.latest_per_url(spark, f"{out}/sink").collect())
    want = sorted(tuple(r) for r in dedup.last_per_url(rows.select("ingest_seq", *dedup.KEY_COLUMNS))
                  .select("url", "ingest_seq", "title", "company").collect())
    assert got == want


def test_skill_stream_equals_batch(spark, odd):
    rows, folder = _split_input(spark, odd, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    S.run_to_sink(S.first_posting_updates(S.posting_stream(spark, os.path.join(folder, "part*"))),
                  f"{out}/sink", f"{out}/ck")
    got = sorted(tuple(r) for r in S.skill_mentions(spark, f"{out}/sink").collect())
    tagged = L.tagged_clean_rows(rows.select("ingest_seq", *dedup.KEY_COLUMNS, "job_description", "requirements"))
    want = sorted(tuple(r) for r in tagged.select(F.explode("tags").alias("skill_name"))
                  .groupBy("skill_name").agg(F.count("*").alias("mentions")).collect())
    assert got == want


def test_alerts_with_restart_equal_a_plain_loop(spark, odd):
    from hirescope.functions.skills import job_skill_tags, posting_text

    rows, folder = _split_input(spark, odd, 3)
    candidates = spark.read.parquet(os.path.join(odd, "candidates.parquet"))
    tagged = rows.withColumn("tags", job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))))
    want = {}
    people = [c for c in candidates.collect() if (c.position or "").strip() and c.skills]
    for r in tagged.orderBy("ingest_seq").collect():
        tags, url = {t.strip().lower() for t in r.tags}, (r.url or "").strip()
        for c in people if url and tags else []:
            if c.position.lower() in (r.title or "").lower():
                same = None not in (r.experience, c.experience) and r.experience.lower() == c.experience.lower()
                score = min(100.0, round(80 * sum((s or "").lower() in tags for s in c.skills) / len(tags) + 4 * same, 1))
                if score >= 70:
                    want.setdefault((c.candidate_id, url), (r.ingest_seq, score))
    out = tempfile.mkdtemp(prefix="stream-out-")
    for parts in ("part00[12]", "part*"):  # the first rows come last, after a restart
        updates = A.alert_updates(S.posting_stream(spark, os.path.join(folder, parts)), *A.candidate_index(candidates))
        S.run_to_sink(updates, f"{out}/sink", f"{out}/ck")
    got = {(r.candidate_id, r.url): (r.ingest_seq, r.score) for r in A.sent_alerts(spark, f"{out}/sink").collect()}
    assert want and got == want


def test_a_backlog_of_small_files_is_one_batch(spark, odd):
    _, folder = _split_input(spark, odd, 5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    updates = S.latest_per_url_updates(S.posting_stream(spark, os.path.join(folder, "part*")))
    S.run_to_sink(updates, f"{out}/sink", f"{out}/ck")
    assert [name for name in os.listdir(f"{out}/sink") if name.startswith("batch_id=")] == ["batch_id=0"]


def test_a_posting_meets_candidates_by_its_rarest_skills_only(spark):
    index = spark.createDataFrame([("sql",), ("sql",), ("go",), ("sql",), ("java",), ("java",)], "skill string")
    rows = spark.createDataFrame([(["java", "sql", "go", "rust"],), ([],)], "tags array<string>")
    met = A.rarest_first(rows, index).select("tags", A.meeting_skills(F.col("tags"), 70.0).alias("met")).collect()
    assert [r.tags for r in met] == [["rust", "go", "java", "sql"], []]
    assert [[m.skill for m in r.met if not m.repeats] for r in met] == [["rust"], []]  # 3 of 4 skills give 64 at most
    assert [[m.skill for m in r.met if m.repeats] for r in met] == [["rust", "go", "java", "sql"], []]
