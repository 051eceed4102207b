"""Salary estimates: learned from what postings say, stored, and blind to held-out salaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators.salary import estimates, learn, stored_estimator
from hirescope.plans.postings import salary_estimate


@pytest.fixture(scope="module")
def paid(spark):
    """Made-up postings: the level alone decides the pay, 10 million for level 0 to 50 million for level 4."""
    level = F.xxhash64("id") % 5
    return spark.range(3000).select(
        "id", (F.abs(level) * 10 + 10).cast("double").alias("midpoint"),
        F.array(F.concat(F.lit("level: "), F.abs(level)), F.concat(F.lit("title: "), F.col("id") % 50)).alias("traits"),
    )


def test_a_deciding_trait_is_found(paid):
    told = estimates(paid.where("id % 5 = 0"), learn(paid.where("id % 5 > 0")))
    error, = told.agg(F.sqrt(F.avg((F.col("estimate") - F.col("midpoint")) ** 2))).first()
    assert error < 3  # always answering the mean is wrong by about 14


def test_postings_without_known_traits_get_a_positive_estimate(spark, paid):
    blank = spark.createDataFrame([([],), (["level: never seen"],)], "traits array<string>")
    assert all(10 <= r.estimate <= 50 for r in estimates(blank, learn(paid)).collect())
    assert [r.estimate for r in estimates(blank, learn(paid.limit(0))).collect()] == [None, None]
    same = paid.limit(3).withColumn("midpoint", F.lit(0.0))
    assert all(r.estimate > 0 for r in estimates(blank, learn(same)).collect())


def test_a_second_call_uses_the_stored_model(paid, tmp_path):
    known = paid.select("midpoint", "traits")
    first = stored_estimator(known, str(tmp_path))
    again = stored_estimator(known.orderBy(F.desc("midpoint")), str(tmp_path))
    assert first.uid == again.uid and len(os.listdir(tmp_path)) == 1
    assert stored_estimator(known.limit(100), str(tmp_path)).uid != first.uid


def test_held_out_salaries_change_no_estimate(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    other = F.when((F.col("ingest_seq") % 5 == 0) & F.col("salary").rlike("[0-9]"), "Từ 900 triệu").otherwise(F.col("salary"))
    rows.withColumn("salary", other).write.parquet(str(tmp_path / "posting_rows.parquet"))
    before = {r.ingest_seq: r for r in salary_estimate(spark, odd).collect()}
    after = {r.ingest_seq: r for r in salary_estimate(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys() and any(r.midpoint == 900 for r in after.values())
    assert all(r.estimate == pytest.approx(before[i].estimate) and r.estimate > 0 for i, r in after.items())
