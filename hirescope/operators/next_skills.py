"""Which skill a candidate should learn next, by the jobs that it would open.

A job is one skill away when the rest of its skills are a subset of the
candidate's.  So each distinct set of required skills is indexed once for every
skill that could be the missing one, under the two rarest skills of the rest.  A
candidate looks up the pairs of their own skills, and only sets found there are
compared in full.  Equal skill sets are searched once, however many jobs or
candidates have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import blank_to_null
from hirescope.io import broadcast_if_small, stored

NO_SKILL = ""  # stands for a rarest skill that a set of fewer than two does not have


def skill_set(skills: Column) -> Column:
    """Distinct lower-case skill names in order; null and blank names are dropped."""
    names = F.transform(F.coalesce(skills, F.array().cast("array<string>")), lambda s: F.lower(blank_to_null(s)))
    return F.array_sort(F.array_distinct(F.array_compact(names)))


def missing_one(job_skills: DataFrame) -> DataFrame:
    """(missing, rest, jobs, first, second): skill sets without one skill, with their two rarest skills."""
    name = F.lower(blank_to_null(F.col("skill_name")))
    pairs = job_skills.select("job_id", name.alias("skill")).where("skill is not null").distinct()
    sets = stored(
        pairs.groupBy("job_id").agg(F.array_sort(F.collect_list("skill")).alias("skills")).groupBy("skills").agg(F.count("*").alias("jobs")),
        "skill_sets",
    )
    counts = sets.select(F.explode("skills").alias("skill"), "jobs").groupBy("skill").agg(F.sum("jobs").alias("n"))
    ranked = (
        sets.withColumn("missing", F.explode("skills"))
        .select("missing", F.array_remove("skills", F.col("missing")).alias("rest"), "jobs")
    )
    rarity = (
        ranked.select("rest", F.explode("rest").alias("skill")).distinct().join(broadcast_if_small(stored(counts, "skill_counts")), "skill")
        .groupBy("rest").agg(F.slice(F.array_sort(F.collect_list(F.struct("n", "skill"))), 1, 2)["skill"].alias("rare"))
    )
    nth = lambda k: F.coalesce(F.try_element_at("rare", F.lit(k)), F.lit(NO_SKILL))
    return ranked.join(rarity, "rest", "left").select("missing", "rest", "jobs", nth(1).alias("first"), nth(2).alias("second"))


def next_skills(candidates: DataFrame, job_skills: DataFrame) -> DataFrame:
    """For each candidate, the skills that alone are missing for some jobs, most jobs first.

    Returns candidate_id, skill_name, jobs and rank (from 1; ties by name).
    """
    people = candidates.select("candidate_id", skill_set(F.col("skills")).alias("own"))
    profiles = people.select("own").distinct()
    known = F.concat(F.array(F.lit(NO_SKILL)), F.col("own"))
    keys = profiles.select("own", F.explode(known).alias("first"), known.alias("known")).select("own", "first", F.explode("known").alias("second"))
    found = (
        keys.join(missing_one(job_skills), ["first", "second"])
        .where((F.size(F.array_except("rest", "own")) == 0) & ~F.array_contains("own", F.col("missing")))
        .groupBy("own", F.col("missing").alias("skill_name")).agg(F.sum("jobs").alias("jobs"))
    )
    order = Window.partitionBy("own").orderBy(F.desc("jobs"), "skill_name")
    ranked = stored(found.withColumn("rank", F.row_number().over(order)), "next_skills")
    return people.join(broadcast_if_small(ranked), "own").select("candidate_id", "skill_name", "jobs", "rank")
