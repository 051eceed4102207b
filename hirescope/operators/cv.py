"""Candidate profiles from extracted CV page texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.cv import cv_experience, cv_position
from hirescope.functions.skills import cv_skill_tags


def cv_text(pages: DataFrame) -> DataFrame:
    """(candidate_id, text): page texts joined by spaces in page order, lower-cased.

    Repeated extractions of a page collapse first; a null page counts as ''.
    """
    once = pages.dropDuplicates(["candidate_id", "page_no"])
    joined = once.groupBy("candidate_id").agg(
        F.sort_array(F.collect_list(F.struct("page_no", F.coalesce("text", F.lit("")).alias("t")))).alias("_p")
    )
    return joined.select("candidate_id", F.lower(F.array_join(F.col("_p.t"), " ")).alias("text"))


def cv_profiles(pages: DataFrame) -> DataFrame:
    """(candidate_id, skills, position, experience) read from CV texts."""
    texts = cv_text(pages)
    t = F.col("text")
    return texts.select(
        "candidate_id", cv_skill_tags(t).alias("skills"), cv_position(t).alias("position"),
        cv_experience(t).alias("experience"),
    )
