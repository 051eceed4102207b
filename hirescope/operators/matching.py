"""Rankings, skill gaps and report formats for whole tables of candidates.

The overlap ranking is scored block against block (every job takes part,
and a skill held by most jobs costs nothing extra); the TF-IDF rankings live
with the text model.  :func:`recommend` ranks an already listed table of
positive scores: zero-scoring jobs enter it from a table of the ``top_n``
smallest job ids, so no candidate x job product is formed.  The gap and
report operators work on ranked rows, a bounded number per candidate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.cv import score_band
from hirescope.io import stored


def smallest_ids(jobs: DataFrame, n: int) -> Column:
    """Scalar subquery: array of the ``n`` smallest job ids (a distributed top-k)."""
    return jobs.select("job_id").orderBy("job_id").limit(n).agg(
        F.coalesce(F.collect_list("job_id"), F.array().cast("array<long>"))
    ).scalar()


def rank_per_candidate(pairs: DataFrame, n: int, score: str) -> DataFrame:
    """Rank 1..n per candidate by score descending, ties by job_id.

    The ``rank <= n`` filter becomes a partial top-k before the shuffle, so a
    candidate with many scored jobs sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("candidate_id").orderBy(F.desc(score), F.asc("job_id"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def best_pairs(pairs: DataFrame, score: str) -> DataFrame:
    """Keep the largest score of each (candidate, job)."""
    return pairs.groupBy("candidate_id", "job_id").agg(F.max(score).alias(score))


def recommend(candidates: DataFrame, jobs: DataFrame, scores: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best jobs of every candidate, zero-scoring jobs included.

    Candidates with fewer positive scores are filled with the smallest job
    ids at 0, so each gets min(top_n, jobs) rows.
    """
    zero = candidates.select(
        "candidate_id", F.explode(smallest_ids(jobs, top_n)).alias("job_id"), F.lit(0.0).alias("fit_score")
    )
    pool = best_pairs(scores.select("candidate_id", "job_id", "fit_score").unionByName(zero), "fit_score")
    return rank_per_candidate(pool, top_n, "fit_score")


def job_lookup(table: DataFrame, ids: DataFrame, id_col: str = "job_id") -> DataFrame:
    """Rows of ``table`` (stored jobs or job-skill pairs) whose id is in ``ids``.

    One semi-join for any number of ids, instead of one query per id; the
    join strategy is left to Spark, which broadcasts ``ids`` when it is small.
    """
    return table.join(ids.select(id_col).distinct(), id_col, "left_semi")


def lower_skills(skills: Column) -> Column:
    """Lower-cased, non-null elements of a skills array (null counts as empty)."""
    arr = F.coalesce(skills, F.array().cast("array<string>"))
    return F.filter(F.transform(arr, lambda x: F.lower(x)), lambda x: x.isNotNull())


def skill_gap(ranked: DataFrame, candidates: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Required, matching and missing skills of each ranked (candidate, job).

    required: the job's distinct lower-cased skills, ascending; matching: the
    candidate's lower-cased skills in their order, once each, that are
    required; missing: required skills the candidate lacks, ascending;
    match_pct: 100 x matching / required to one decimal (null without skills).
    """
    required = (
        job_lookup(job_skills, ranked)
        .groupBy("job_id").agg(F.sort_array(F.collect_set(F.lower("skill_name"))).alias("required"))
    )
    base = (
        ranked.select("candidate_id", "rank", "job_id")
        .join(candidates.select("candidate_id", lower_skills(F.col("skills")).alias("cand")), "candidate_id", "left")
        .join(required, "job_id", "left")
        .join(jobs.select("job_id", "title", "company"), "job_id", "left")
    )
    req = F.coalesce(F.col("required"), F.array().cast("array<string>"))
    cand = F.coalesce(F.col("cand"), F.array().cast("array<string>"))
    matching = F.array_distinct(F.filter(cand, lambda x: F.array_contains(req, x)))
    missing = F.filter(req, lambda x: ~F.array_contains(cand, x))
    has = F.size(req) > 0
    return base.select(
        "candidate_id", "rank", "job_id",
        F.when(has, F.col("title")).alias("job_title"),
        F.when(has, F.col("company")).alias("job_company"),
        req.alias("required_skills"), matching.alias("matching_skills"), missing.alias("missing_skills"),
        F.when(has, F.bround(100 * F.size(matching) / F.size(req), 1)).alias("match_pct"),
    )


def _overlap_block(cands, jobs, top_n: int, skill_weight: float, experience_weight: float):
    """Best ``top_n`` jobs per candidate by overlap score in one block pair.

    Returns the integer parts (hits, job skill count, same experience) so
    that Spark computes the exact rounded score; jobs a rounding step below the
    last kept score stay as well.
    """
    import numpy as np
    import pandas as pd

    from hirescope.operators.runs import Runs, leading_pairs

    names = ["candidate_id", "job_id", "hits", "n_sk", "same"]
    found = [(np.zeros(0, np.int64),) * 5]
    if not jobs.empty:
        jobs = jobs.sort_values("job_id", kind="stable")
        ids, who = jobs["job_id"].to_numpy(dtype=np.int64), cands["candidate_id"].to_numpy(dtype=np.int64)
        n_sk = jobs["sk"].map(len).to_numpy(dtype=np.int64)

        def terms(rows):
            """Skills and experience as terms that can't be mistaken for each other."""
            return [np.array(["s" + s for s in sk] + (["e" + exp] if isinstance(exp, str) else []), object) for sk, exp in zip(rows["sk"], rows["exp"])]

        # a score is a sum over shared terms, here in parts of 100
        offered, asked = terms(jobs), terms(cands)
        parts = [np.where(np.arange(len(t)) < n, skill_weight / max(n, 1), experience_weight * (n > 0)) / 100 for t, n in zip(offered, n_sk)]
        level, own = jobs["exp"].to_numpy(object), cands["exp"].to_numpy(object)
        runs = Runs(pd.Series(offered), pd.Series(parts))
        for row, at, score in leading_pairs(runs, pd.Series(asked), pd.Series([np.ones(len(t)) for t in asked]), top_n, 2.1e-3, 1.0):
            same = np.array([isinstance(a, str) and a == b for a, b in zip(own[row], level[at])], np.int64)
            hits = np.rint((100 * score - experience_weight * same) * n_sk[at] / (skill_weight or 1)).astype(np.int64)
            found.append((who[row], ids[at], hits, n_sk[at], same))
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found))))).astype({"same": "int32"})


def overlap_scores(candidates: DataFrame, jobs: DataFrame, job_skills: DataFrame,
                   top_n: int = 20, skill_weight: float = 80.0, experience_weight: float = 4.0,
                   block_rows: int | None = None, most_pairs: int = 256) -> DataFrame:
    """Model-free ranking: share of the job's skills the candidate has, plus
    a bonus for equal experience.

    score = min(100, round(skill_weight x share + experience_weight x same, 1))
    and 0 for a job without skills, where share counts the candidate's skill
    elements (repeats included) found among the job's distinct lower-cased,
    trimmed skills.  Every job takes part: candidates and jobs are scored
    block against block, each block pair keeps its best ``top_n`` per
    candidate, and Spark computes the exact score and the final ranks.  A
    skill held by most jobs costs nothing extra, unlike a join on the skill.

    The score depends on skills and experience alone.  Beyond ``most_pairs``
    pairs of blocks, candidates who agree in both are therefore scored once, and
    so are such jobs (:func:`_overlap_by_profile`); the result is the same.
    """
    from hirescope.operators.blocks import block_count, cogroup_blocks

    job_sk = (
        job_skills.select("job_id", F.lower(F.trim("skill_name")).alias("s")).distinct()
        .groupBy("job_id").agg(F.sort_array(F.collect_list("s")).alias("sk"))
    )
    empty = F.array().cast("array<string>")
    job_side = jobs.select("job_id", F.lower("experience").alias("exp")).join(job_sk, "job_id", "left").select(
        "job_id", "exp", F.coalesce("sk", empty).alias("sk")
    )
    cand_side = candidates.select(
        "candidate_id", F.lower("experience").alias("exp"), F.sort_array(lower_skills(F.col("skills"))).alias("sk")
    )

    def ranked(asking: DataFrame, found: DataFrame) -> DataFrame:
        partial = cogroup_blocks(
            asking, found, "candidate_id", "job_id",
            lambda c, j: _overlap_block(c, j, top_n, skill_weight, experience_weight),
            "candidate_id long, job_id long, hits long, n_sk long, same int", block_rows,
        )
        raw = skill_weight * F.col("hits") / F.col("n_sk") + experience_weight * F.col("same")
        scored = partial.select(
            "candidate_id", "job_id",
            F.when(F.col("n_sk") > 0, F.least(F.lit(100.0), F.bround(raw, 1))).otherwise(0.0).alias("score"),
        )
        return rank_per_candidate(scored, top_n, "score")

    size = block_rows or 1024
    if block_count(candidates, size) * block_count(jobs, size) <= most_pairs:
        return ranked(cand_side, job_side)
    return _overlap_by_profile(cand_side, job_side, top_n, ranked)


def _overlap_by_profile(cand_side: DataFrame, job_side: DataFrame, top_n: int,
                        ranked: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Rank each distinct profile (experience and skills) once, then list the rows behind it.

    The smallest id stands for its profile.  A job is only among a candidate's
    first ``top_n`` if the smallest id of its profile is, so ranking these ids
    and putting the first ``top_n`` jobs of each profile in their place misses none.
    """
    alike = Window.partitionBy("exp", "sk").orderBy("job_id")
    members = stored(
        job_side.withColumn("first_id", F.min("job_id").over(alike)).withColumn("nth", F.row_number().over(alike))
        .where(F.col("nth") <= top_n),
        "job_profiles",
    )
    asking = stored(
        cand_side.withColumn("profile", F.sha2(F.to_json(F.struct("exp", "sk")), 256)), "candidate_profiles"
    )
    profiles = stored(
        asking.groupBy("profile").agg(F.min(F.struct("candidate_id", "exp", "sk")).alias("one")).select("profile", "one.*"),
        "candidate_profiles",
    )
    best = ranked(profiles.drop("profile"), members.where("nth = 1").select("job_id", "exp", "sk"))
    jobs_behind = best.withColumnRenamed("job_id", "first_id").join(members.select("first_id", "job_id"), "first_id")
    of_profile = rank_per_candidate(jobs_behind.select("candidate_id", "job_id", "score"), top_n, "score")
    of_profile = of_profile.join(profiles.select("candidate_id", "profile"), "candidate_id").drop("candidate_id")
    return asking.select("candidate_id", "profile").join(of_profile, "profile").select("candidate_id", "job_id", "score", "rank")


def skill_gap_pooled(overlap_ranked: DataFrame, candidates: DataFrame, job_skills: DataFrame,
                     pool: int = 5) -> DataFrame:
    """The dashboard's gap against the best overlap job, or the pooled skills
    of the best ``pool`` jobs when the best one has none (original case)."""
    top = overlap_ranked.filter(F.col("rank") <= pool).select("candidate_id", "rank", "job_id")
    with_sk = top.join(job_skills.select("job_id", "skill_name"), "job_id", "left")
    req = with_sk.groupBy("candidate_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("rank") == 1, F.col("skill_name")))).alias("r1"),
        F.sort_array(F.collect_set("skill_name")).alias("r5"),
    )
    base = candidates.select("candidate_id", F.coalesce("skills", F.array().cast("array<string>")).alias("sk")).join(
        req, "candidate_id", "left"
    )
    ranked = F.col("r5").isNotNull()
    required = F.when(F.size("r1") > 0, F.col("r1")).otherwise(F.coalesce("r5", F.array().cast("array<string>")))
    req_lower = F.transform(required, lambda x: F.lower(x))
    cand_lower = lower_skills(F.col("sk"))
    matched = F.when(ranked, F.filter("sk", lambda x: F.coalesce(F.array_contains(req_lower, F.lower(x)), F.lit(False)))).otherwise(F.col("sk"))
    missing = F.filter(required, lambda x: ~F.array_contains(cand_lower, F.lower(x)))
    return base.select(
        "candidate_id", required.alias("required_skills"), matched.alias("matched_skills"),
        missing.alias("missing_skills"),
    )


def match_bands(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Best fit score per candidate (0 without matches) and its colour band."""
    best = ranked.filter(F.col("rank") == 1).select("candidate_id", F.col("fit_score").alias("best"))
    out = candidates.select("candidate_id").join(best, "candidate_id", "left")
    score = F.coalesce("best", F.lit(0.0))
    return out.select("candidate_id", score.alias("best_score"), score_band(score).alias("band"))


def missing_skill_demand(gaps: DataFrame) -> DataFrame:
    """Per missing skill: distinct candidates missing it and rows listing it."""
    return gaps.select("candidate_id", F.explode("missing_skills").alias("skill_name")).groupBy("skill_name").agg(
        F.count_distinct("candidate_id").alias("candidates"), F.count("*").alias("gaps")
    )


def dash(c: Column) -> Column:
    """The value, or '—' when null or empty."""
    return F.when(c.isNull() | (c == ""), F.lit("—")).otherwise(c)


def match_report(ranked: DataFrame, jobs: DataFrame) -> DataFrame:
    """Display form of ranked matches: '59.2%' scores and dashes for blanks."""
    j = jobs.select("job_id", "title", "company", "experience", "location", "url")
    return ranked.join(j, "job_id", "left").select(
        "candidate_id", "rank", "title", "company",
        F.format_string("%.1f%%", F.bround(F.col("fit_score"), 1)).alias("score_text"),
        dash(F.col("experience")).alias("experience"), dash(F.col("location")).alias("location"),
        dash(F.col("url")).alias("url"),
    )


def result_page(report: DataFrame, search: str = "", sort_by: str = "rank", ascending: bool = True,
                page: int = 1, size: int = 10) -> DataFrame:
    """Search, sort and page a match table as the dashboard does.

    ``search`` is a case-insensitive substring of any displayed text column;
    ``size`` is one of 5, 10 or 20; pages count from 1.  ``score_text`` sorts
    by its number, so '9.0%' is less than '88.3%'.
    """
    if size not in (5, 10, 20):
        raise ValueError("page size must be 5, 10 or 20")
    out = report
    if search:
        needle = search.lower()
        cond = F.lit(False)
        for c in ["title", "company", "score_text", "experience", "location", "url"]:
            cond = cond | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        out = out.filter(cond)
    value = F.col(sort_by)
    if sort_by == "score_text":
        value = F.rtrim(value, F.lit("%")).try_cast("double")
    order = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    return out.orderBy(order, F.col("rank").asc()).offset((page - 1) * size).limit(size)
