"""Market metrics over the stored jobs and skills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dictionaries import EXPERIENCE_LEVELS

TREND_COLUMNS = ["category", "key_name", "value_metric"]


def skill_counts(job_skills: DataFrame) -> DataFrame:
    """Rows per exact skill_name (repeated pairs count)."""
    return job_skills.groupBy("skill_name").agg(F.count("*").alias("jobs"))


def value_counts(jobs: DataFrame, column: str) -> DataFrame:
    """Jobs per exact non-empty value of ``column``."""
    return (
        jobs.filter(F.col(column).isNotNull() & (F.col(column) != ""))
        .groupBy(column).agg(F.count("*").alias("jobs"))
    )


def fresh_trends(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """The three recomputed categories as trend rows."""
    def as_trend(df: DataFrame, category: str, key: str) -> DataFrame:
        return df.select(
            F.lit(category).alias("category"), F.col(key).alias("key_name"),
            F.col("jobs").cast("double").alias("value_metric"),
        )

    return (
        as_trend(skill_counts(job_skills), "top_skills", "skill_name")
        .unionByName(as_trend(value_counts(jobs, "location"), "jobs_by_location", "location"))
        .unionByName(as_trend(value_counts(jobs, "experience"), "jobs_by_experience", "experience"))
    )


def top_by_value(trends: DataFrame, category: str) -> Column:
    """Aggregate: the key_name with the largest value_metric in ``category``.

    Ties go to the smallest key_name.
    """
    in_cat = F.col("category") == category
    order = F.when(in_cat, F.struct((-F.col("value_metric")).alias("v"), F.col("key_name").alias("k")))
    return F.min_by(F.when(in_cat, F.col("key_name")), order)


def thousands_dots(n: Column) -> Column:
    """Format a count with '.' between groups of three digits (12345 -> '12.345')."""
    return F.translate(F.format_number(n, 0), ",", ".")


def experience_ordinal(label: Column) -> Column:
    """1 for Fresher, 2 Junior, 3 Mid, 4 Senior (exact); null for other labels."""
    levels = F.array(*[F.lit(x) for x in EXPERIENCE_LEVELS])
    return F.nullif(F.array_position(levels, label), F.lit(0)).cast("int")
