"""Streaming queries over ``posting_rows`` read as a stream of Parquet files.

``folder`` holds a query's checkpoint and sink.  A call with the folder of an
earlier one resumes there and reads only new files; without it each call starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirescope.io import read_table, run_dir
from hirescope.streaming import alerts as A
from hirescope.streaming import postings as S


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.posting_stream(spark, os.path.join(data_dir, "posting_rows*.parquet"))


def postings_stream_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Latest row per posting link, maintained by a streaming aggregate."""
    folder = folder or run_dir(spark, "stream_upsert")
    S.run_to_sink(S.latest_per_url_updates(_source(spark, data_dir)), f"{folder}/sink", f"{folder}/checkpoint")
    return S.latest_per_url(spark, f"{folder}/sink")


def skill_counts_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running skill mention counts, each repeated posting counted once."""
    folder = folder or run_dir(spark, "stream_skills")
    S.run_to_sink(S.first_posting_updates(_source(spark, data_dir)), f"{folder}/sink", f"{folder}/checkpoint")
    return S.skill_mentions(spark, f"{folder}/sink")


def job_alerts_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One alert per candidate and posting link that suits their position and skills."""
    folder = folder or run_dir(spark, "stream_alerts")
    index = A.candidate_index(read_table(spark, data_dir, "candidates"))
    S.run_to_sink(A.alert_updates(_source(spark, data_dir), *index), f"{folder}/sink", f"{folder}/checkpoint")
    return A.sent_alerts(spark, f"{folder}/sink")
