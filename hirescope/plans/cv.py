"""Queries that read candidate profiles out of uploaded CV texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.cv import cv_experience as experience_rule
from hirescope.functions.cv import cv_position as position_rule
from hirescope.functions.cv import score_band
from hirescope.functions.skills import cv_skill_tags
from hirescope.io import read_table, run_dir, work_dir
from hirescope.operators import cv as CV
from hirescope.operators import matching as MT
from hirescope.operators import textmodel as TM
from hirescope.sources.store import write_table


def _texts(spark, data_dir):
    return CV.cv_text(read_table(spark, data_dir, "cv_texts"))


def cv_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary skills named in each CV, in dictionary order."""
    return _texts(spark, data_dir).select("candidate_id", cv_skill_tags(F.col("text")).alias("skills"))


def cv_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target role of each CV from the fixed role list."""
    return _texts(spark, data_dir).select("candidate_id", position_rule(F.col("text")).alias("position"))


def cv_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience bucket of each CV."""
    return _texts(spark, data_dir).select("candidate_id", experience_rule(F.col("text")).alias("experience"))


def cv_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate profiles read from CVs, written as a candidate table."""
    profiles = CV.cv_profiles(read_table(spark, data_dir, "cv_texts"))
    return write_table(profiles, f"{run_dir(spark, 'cv_profiles')}/candidates")


def cv_match(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Upload to report: parse CVs, score them against the stored jobs, band the
    best score and report the skill gap of the best job, one row per CV."""
    # parsed once and stored: the profiles feed the scores, the ranking, the
    # gap and the report
    folder = run_dir(spark, "cv_match")
    profiles = write_table(CV.cv_profiles(read_table(spark, data_dir, "cv_texts")), f"{folder}/profiles")
    jobs = read_table(spark, data_dir, "job_store")
    skills = read_table(spark, data_dir, "job_skill_store")
    model = TM.stored_fit(jobs, skills, f"{work_dir(spark)}/text_models")
    ranked = TM.top_jobs(profiles, jobs, model, top_n)
    best = write_table(ranked.filter(F.col("rank") == 1), f"{folder}/best")  # the gap and the report both read it
    gap = MT.skill_gap(best, profiles, jobs, skills)
    out = profiles.join(best.select("candidate_id", "job_id", "fit_score"), "candidate_id", "left").join(
        gap.select("candidate_id", "job_title", "job_company", "matching_skills", "missing_skills", "match_pct"),
        "candidate_id", "left",
    )
    score = F.coalesce("fit_score", F.lit(0.0))
    return out.select(
        "candidate_id", "position", "experience", "skills", F.col("job_id").alias("best_job_id"),
        score.alias("best_score"), score_band(score).alias("band"),
        F.format_string("%.1f%%", F.bround(score, 1)).alias("score_text"),
        "job_title", "job_company", "matching_skills", "missing_skills", "match_pct",
    )
