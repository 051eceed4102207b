"""Dashboard and market queries over the stored jobs, skills and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import read_table
from hirescope.operators import market as M
from hirescope.operators.ordering import global_rank


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact skill name in the stored job-skill pairs."""
    return M.skill_counts(read_table(spark, data_dir, "job_skill_store"))


TOP_SKILLS_SQL = """
SELECT skill_name, count(*) AS jobs FROM job_skill_store GROUP BY skill_name
"""


def jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per non-empty location."""
    return M.value_counts(read_table(spark, data_dir, "job_store"), "location")


JOBS_BY_LOCATION_SQL = """
SELECT location, count(*) AS jobs FROM job_store
WHERE location IS NOT NULL AND location <> '' GROUP BY location
"""


def jobs_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per non-empty experience text."""
    return M.value_counts(read_table(spark, data_dir, "job_store"), "experience")


JOBS_BY_EXPERIENCE_SQL = """
SELECT experience, count(*) AS jobs FROM job_store
WHERE experience IS NOT NULL AND experience <> '' GROUP BY experience
"""


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trend rows per category."""
    trends = read_table(spark, data_dir, "trend_store")
    return trends.groupBy("category").agg(F.count("*").alias("n"))


TREND_SUMMARY_SQL = """
SELECT category, count(*) AS n FROM trend_store GROUP BY category
"""


def ranked_category(trends: DataFrame, category: str) -> DataFrame:
    """One trend category, largest metric first, ties by key_name.

    The trend store holds a few rows per category key, so one window per
    category is small.
    """
    w = Window.partitionBy("category").orderBy(F.desc("value_metric"), F.asc("key_name"))
    return (
        trends.filter(F.col("category") == category)
        .select(F.row_number().over(w).cast("int").alias("rank"), "key_name", "value_metric")
    )


def trend_slice(spark: SparkSession, data_dir: str, category: str = "top_skills") -> DataFrame:
    """One stored trend category as the dashboard lists it."""
    return ranked_category(read_table(spark, data_dir, "trend_store"), category)


TREND_SLICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value_metric DESC, key_name ASC) AS INTEGER) AS rank,
       key_name, value_metric
FROM trend_store WHERE category = 'top_skills'
"""


def top_n_skills(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` most requested skills from the stored metrics."""
    ranked = ranked_category(read_table(spark, data_dir, "trend_store"), "top_skills")
    return ranked.filter(F.col("rank") <= n)


TOP_N_SKILLS_SQL = """
SELECT * FROM (""" + TREND_SLICE_SQL + """) WHERE rank <= 15
"""


def location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's percentage of the located jobs in the stored metrics."""
    trends = read_table(spark, data_dir, "trend_store").filter(F.col("category") == "jobs_by_location")
    total = F.sum("value_metric").over(Window.partitionBy("category"))
    return trends.select(
        "key_name", "value_metric", F.bround(100 * F.col("value_metric") / total, 2).alias("pct")
    )


LOCATION_SHARE_SQL = """
SELECT key_name, value_metric,
       round_even(100 * value_metric / sum(value_metric) OVER (), 2) AS pct
FROM trend_store WHERE category = 'jobs_by_location'
"""


def experience_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored experience metrics in Fresher, Junior, Mid, Senior order, others last."""
    trends = read_table(spark, data_dir, "trend_store").filter(F.col("category") == "jobs_by_experience")
    ordinal = M.experience_ordinal(F.col("key_name"))
    w = Window.partitionBy("category").orderBy(F.asc_nulls_last("ordinal"), F.asc("key_name"))
    return trends.withColumn("ordinal", ordinal).select(
        F.row_number().over(w).cast("int").alias("rank"), "key_name", "ordinal", "value_metric"
    )


EXPERIENCE_ORDER_SQL = """
WITH t AS (
  SELECT key_name, value_metric,
         CAST(CASE key_name WHEN 'Fresher' THEN 1 WHEN 'Junior' THEN 2 WHEN 'Mid' THEN 3
                            WHEN 'Senior' THEN 4 END AS INTEGER) AS ordinal
  FROM trend_store WHERE category = 'jobs_by_experience')
SELECT CAST(row_number() OVER (ORDER BY ordinal ASC NULLS LAST, key_name ASC) AS INTEGER) AS rank,
       key_name, ordinal, value_metric FROM t
"""


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: total jobs with '.' thousands marks, top skill, top location."""
    jobs = read_table(spark, data_dir, "job_store")
    trends = read_table(spark, data_dir, "trend_store")
    total = jobs.agg(F.count("*").alias("n")).scalar()
    best = trends.agg(
        M.top_by_value(trends, "top_skills").alias("top_skill"),
        M.top_by_value(trends, "jobs_by_location").alias("top_location"),
    )
    return best.select(
        M.thousands_dots(total).alias("total_jobs"),
        F.coalesce("top_skill", F.lit("—")).alias("top_skill"),
        F.coalesce("top_location", F.lit("—")).alias("top_location"),
    )


MARKET_KPIS_SQL = """
SELECT replace(format('{:,}', (SELECT count(*) FROM job_store)), ',', '.') AS total_jobs,
  coalesce((SELECT key_name FROM trend_store WHERE category = 'top_skills'
            ORDER BY value_metric DESC, key_name LIMIT 1), '—') AS top_skill,
  coalesce((SELECT key_name FROM trend_store WHERE category = 'jobs_by_location'
            ORDER BY value_metric DESC, key_name LIMIT 1), '—') AS top_location
"""


def distinct_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct skill names for the skill picker."""
    names = read_table(spark, data_dir, "job_skill_store").select("skill_name").distinct()
    return global_rank(names, [F.asc("skill_name")]).select(F.col("rank").cast("int"), "skill_name")


DISTINCT_SKILLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY skill_name COLLATE "binary") AS INTEGER) AS rank, skill_name
FROM (SELECT DISTINCT skill_name FROM job_skill_store)
"""


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct job titles for the title picker."""
    titles = read_table(spark, data_dir, "job_store").select("title").filter(F.col("title").isNotNull()).distinct()
    return global_rank(titles, [F.asc("title")]).select(F.col("rank").cast("int"), "title")


DISTINCT_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title COLLATE "binary") AS INTEGER) AS rank, title
FROM (SELECT DISTINCT title FROM job_store WHERE title IS NOT NULL)
"""


def skills_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored job with its distinct skills joined by ', ' (null without skills)."""
    jobs = read_table(spark, data_dir, "job_store").select("job_id", "title")
    pairs = read_table(spark, data_dir, "job_skill_store")
    per_job = pairs.groupBy("job_id").agg(
        F.array_join(F.sort_array(F.collect_set("skill_name")), ", ").alias("skills_text")
    )
    return jobs.join(per_job, "job_id", "left").select("job_id", "title", "skills_text")


SKILLS_TEXT_SQL = """
SELECT j.job_id, j.title, s.skills_text FROM job_store j LEFT JOIN (
  SELECT job_id, string_agg(skill_name, ', ' ORDER BY skill_name COLLATE "binary") AS skills_text
  FROM (SELECT DISTINCT job_id, skill_name FROM job_skill_store) GROUP BY job_id) s USING (job_id)
"""


def top_skills_by_location(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most required skills in each location."""
    jobs = read_table(spark, data_dir, "job_store").select("job_id", "location").filter(
        F.col("location").isNotNull() & (F.col("location") != "")
    )
    pairs = read_table(spark, data_dir, "job_skill_store").select("job_id", "skill_name").distinct()
    counts = jobs.join(pairs, "job_id").groupBy("location", "skill_name").agg(F.count("*").alias("jobs"))
    w = Window.partitionBy("location").orderBy(F.desc("jobs"), F.asc("skill_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("location", "rank", "skill_name", "jobs")


TOP_SKILLS_BY_LOCATION_SQL = """
WITH c AS (
  SELECT j.location, p.skill_name, count(DISTINCT j.job_id) AS jobs
  FROM job_store j JOIN job_skill_store p USING (job_id)
  WHERE j.location IS NOT NULL AND j.location <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location
        ORDER BY jobs DESC, skill_name COLLATE "binary") AS INTEGER) AS rank FROM c)
SELECT location, rank, skill_name, jobs FROM r WHERE rank <= 5
"""


def company_skill_profile(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` skills each company's stored jobs ask for most.

    Per non-null, non-empty company (exact): jobs is the number of its
    distinct jobs with the skill; ties by skill_name.  ``share`` is jobs over
    the company's stored jobs, to four decimals.  Skill pairs are made
    distinct before the join, so a company or job with many repeated pairs
    collapses before the shuffle.
    """
    jobs = read_table(spark, data_dir, "job_store").select("job_id", "company").filter(
        F.col("company").isNotNull() & (F.col("company") != "")
    )
    pairs = read_table(spark, data_dir, "job_skill_store").select("job_id", "skill_name").distinct()
    sizes = jobs.groupBy("company").agg(F.count("*").alias("company_jobs"))
    counts = jobs.join(pairs, "job_id").groupBy("company", "skill_name").agg(F.count("*").alias("jobs"))
    w = Window.partitionBy("company").orderBy(F.desc("jobs"), F.asc("skill_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.join(sizes, "company").select(
        "company", "rank", "skill_name", "jobs", F.bround(F.col("jobs") / F.col("company_jobs"), 4).alias("share")
    )


COMPANY_SKILL_PROFILE_SQL = """
WITH j AS (SELECT job_id, company FROM job_store WHERE company IS NOT NULL AND company <> ''),
s AS (SELECT company, count(*) AS company_jobs FROM j GROUP BY company),
c AS (SELECT j.company, p.skill_name, count(*) AS jobs
      FROM j JOIN (SELECT DISTINCT job_id, skill_name FROM job_skill_store) p USING (job_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY company
        ORDER BY jobs DESC, skill_name COLLATE "binary") AS INTEGER) AS rank FROM c)
SELECT r.company, rank, skill_name, jobs, round_even(jobs / company_jobs, 4) AS share
FROM r JOIN s USING (company) WHERE rank <= 5
"""


def model_strategy(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """Corpus sizes and the model label announced for that size."""
    jobs = read_table(spark, data_dir, "job_store").agg(F.count("*").alias("jobs"))
    skills = read_table(spark, data_dir, "job_skill_store").agg(F.count("*").alias("n")).scalar()
    return jobs.select(
        "jobs", skills.alias("skill_rows"),
        F.when(F.col("jobs") >= threshold, "deep_learning").otherwise("machine_learning").alias("strategy"),
    )


MODEL_STRATEGY_SQL = """
SELECT (SELECT count(*) FROM job_store) AS jobs, (SELECT count(*) FROM job_skill_store) AS skill_rows,
  CASE WHEN (SELECT count(*) FROM job_store) >= 5000 THEN 'deep_learning' ELSE 'machine_learning' END AS strategy
"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that stored jobs ask for together, and how much more often than by chance.

    A job names a few dozen skills at most, so pairing them within a job stays
    in proportion to the jobs.
    """
    pairs = (
        read_table(spark, data_dir, "job_skill_store")
        .select("job_id", F.lower(F.trim("skill_name")).alias("skill"))
        .where("skill != ''")
        .distinct()
    )
    own = pairs.groupBy("skill").agg(F.count("*").alias("n"))
    together = (
        pairs.groupBy("job_id").agg(F.sort_array(F.collect_set("skill")).alias("skills"))
        .select(F.posexplode("skills").alias("i", "skill_a"), "skills")
        .select("skill_a", F.explode(F.slice("skills", F.col("i") + 2, F.size("skills"))).alias("skill_b"))
        .groupBy("skill_a", "skill_b").agg(F.count("*").alias("jobs"))
    )
    total = pairs.agg(F.countDistinct("job_id").alias("n")).scalar()
    return (
        together.join(own.select(F.col("skill").alias("skill_a"), F.col("n").alias("n_a")), "skill_a")
        .join(own.select(F.col("skill").alias("skill_b"), F.col("n").alias("n_b")), "skill_b")
        .select(
            "skill_a", "skill_b", "jobs",
            (F.col("jobs") / F.col("n_a")).alias("share_a"), (F.col("jobs") / F.col("n_b")).alias("share_b"),
            (F.col("jobs") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


SKILL_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT job_id, lower(trim(skill_name)) AS skill FROM job_skill_store WHERE trim(skill_name) <> ''),
     n AS (SELECT skill, count(*) AS n FROM s GROUP BY skill)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs,
       count(*) / any_value(na.n) AS share_a, count(*) / any_value(nb.n) AS share_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM s) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM s a JOIN s b ON a.job_id = b.job_id AND a.skill < b.skill
JOIN n na ON na.skill = a.skill JOIN n nb ON nb.skill = b.skill
GROUP BY a.skill, b.skill
"""
