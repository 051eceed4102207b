"""Queries that have reference SQL beside them, checked against DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from hirescope.plans import market, matching, postings

CASES = {
    "top_skills": (market.top_skills, market.TOP_SKILLS_SQL),
    "jobs_by_location": (market.jobs_by_location, market.JOBS_BY_LOCATION_SQL),
    "jobs_by_experience": (market.jobs_by_experience, market.JOBS_BY_EXPERIENCE_SQL),
    "trend_summary": (market.trend_summary, market.TREND_SUMMARY_SQL),
    "trend_slice": (market.trend_slice, market.TREND_SLICE_SQL),
    "top_n_skills": (market.top_n_skills, market.TOP_N_SKILLS_SQL),
    "location_share": (market.location_share, market.LOCATION_SHARE_SQL),
    "experience_order": (market.experience_order, market.EXPERIENCE_ORDER_SQL),
    "market_kpis": (market.market_kpis, market.MARKET_KPIS_SQL),
    "distinct_skills": (market.distinct_skills, market.DISTINCT_SKILLS_SQL),
    "distinct_titles": (market.distinct_titles, market.DISTINCT_TITLES_SQL),
    "skills_text": (market.skills_text, market.SKILLS_TEXT_SQL),
    "top_skills_by_location": (market.top_skills_by_location, market.TOP_SKILLS_BY_LOCATION_SQL),
    "model_strategy": (market.model_strategy, market.MODEL_STRATEGY_SQL),
    "company_skill_profile": (market.company_skill_profile, market.COMPANY_SKILL_PROFILE_SQL),
    "skill_pairs": (market.skill_pairs, market.SKILL_PAIRS_SQL),
    "dedup_url_first": (postings.dedup_url_first, postings.DEDUP_URL_FIRST_SQL),
    "dedup_posting_first": (postings.dedup_posting_first, postings.DEDUP_POSTING_FIRST_SQL),
    "upsert_url_last": (postings.upsert_url_last, postings.UPSERT_URL_LAST_SQL),
    "assign_job_ids": (postings.assign_job_ids, postings.ASSIGN_JOB_IDS_SQL),
    "company_postings": (postings.company_postings, postings.COMPANY_POSTINGS_SQL),
    "url_absolutize": (postings.url_absolutize, postings.URL_ABSOLUTIZE_SQL),
    "text_standardize": (postings.text_standardize, postings.TEXT_STANDARDIZE_SQL),
    "posting_skills": (postings.posting_skills, postings.POSTING_SKILLS_SQL),
    "skills_split": (postings.skills_split, postings.SKILLS_SPLIT_SQL),
    "job_documents": (matching.job_documents, matching.JOB_DOCUMENTS_SQL),
    "vocabulary": (matching.vocabulary, matching.VOCABULARY_SQL),
    "next_skills": (matching.next_skills, matching.NEXT_SKILLS_SQL),
    "term_counts": (matching.term_counts, matching.TERM_COUNTS_SQL),
}


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).fetchall()


def canon(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9) if not math.isnan(v) else "nan"
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    query, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    got = canon(tuple(r) for r in query(spark, data_dir).collect())
    want = canon(run_sql(data_dir, sql))
    assert got == want
