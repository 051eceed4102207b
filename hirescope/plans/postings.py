"""Queries over the scraped posting rows: rules per row and the dedup steps.

Each query takes ``(spark, data_dir)`` and reads ``posting_rows`` (and other
tables) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import postings as P
from hirescope.functions.skills import job_skill_tags, posting_text, requirement_items
from hirescope.functions.text import blank_to_null, is_blank, text_standardize as standardize
from hirescope.io import read_table, run_dir, stored, work_dir
from hirescope.operators import dedup
from hirescope.operators.ordering import global_rank
from hirescope.operators.quality import split_postings
from hirescope.operators.salary import estimates, midpoint, stored_estimator, traits
from hirescope.sources.store import SnapshotStore


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_rows")


def dedup_url_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """ingest_seq of the first row per site and link (the scrapers' save rule)."""
    rows = _rows(spark, data_dir).select("ingest_seq", "source", "url")
    return dedup.first_per_site_url(rows).select("ingest_seq")


def dedup_posting_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """ingest_seq of the first row of each trimmed (title, company, url)."""
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS)
    return dedup.first_per_posting(rows).select("ingest_seq")


def upsert_url_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per trimmed link: url, ingest_seq and that row's title and company."""
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS)
    return dedup.last_per_url(rows).select("url", "ingest_seq", "title", "company")


def assign_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-order job ids: cleaned rows numbered in order, last row per url kept."""
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS)
    return dedup.assign_job_ids(dedup.clean_postings(rows)).select("url", "job_id", "ingest_seq")


def location_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical city of each posting's location text."""
    rows = _rows(spark, data_dir)
    return rows.select("ingest_seq", P.city_normalize(F.col("location")).alias("city"))


def experience_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresher/Junior/Mid/Senior class of each posting's experience text."""
    rows = _rows(spark, data_dir)
    return rows.select("ingest_seq", P.experience_classify(F.col("experience")).alias("experience_level"))


def posting_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description, requirements and benefits sections cut from each description."""
    rows = _rows(spark, data_dir)
    s = P.jd_sections(F.col("job_description"))
    return rows.select("ingest_seq", s["desc"].alias("desc"), s["req"].alias("req"), s["ben"].alias("ben"))


def backfill_sections(rows: DataFrame) -> DataFrame:
    """The loader's table-wide backfill of sections and experience.

    Step 1: when no row has requirements, every row's description, requirements
    and benefits are cut from its description.  Step 2: when no row has an
    experience, every row's experience is classified from its requirements.
    One filled value anywhere turns a step off for the whole table.  Each test
    is a one-row aggregate evaluated as a scalar subquery, so the rows are
    never brought together.
    """
    no_req = rows.agg(F.coalesce(F.bool_and(is_blank(F.col("requirements"))), F.lit(True))).scalar()
    s = P.jd_sections(F.col("job_description"))
    step1 = rows.withColumns({
        "job_description": F.when(no_req, s["desc"]).otherwise(F.col("job_description")),
        "requirements": F.when(no_req, s["req"]).otherwise(F.col("requirements")),
        "benefits": F.when(no_req, s["ben"]).otherwise(F.col("benefits")),
    })
    no_exp = rows.agg(F.coalesce(F.bool_and(is_blank(F.col("experience"))), F.lit(True))).scalar()
    return step1.withColumn(
        "experience",
        F.when(no_exp, P.experience_classify(F.col("requirements"))).otherwise(F.col("experience")),
    )


def section_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and experience after the loader's table-wide backfill."""
    rows = _rows(spark, data_dir).select(
        "ingest_seq", "job_description", "requirements", "benefits", "experience"
    )
    return backfill_sections(rows)


def skills_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirement list items that mention a known job skill."""
    rows = _rows(spark, data_dir).select("ingest_seq", "requirements")
    return rows.select("ingest_seq", F.explode(requirement_items(F.col("requirements"))).alias("item"))


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting time of each row from its date text, relative to its scrape time."""
    rows = _rows(spark, data_dir)
    return rows.select("ingest_seq", posted_at(rows).cast("timestamp").alias("posted_at"))


def posted_at(rows: DataFrame):
    return P.relative_date(F.col("job_date_str"), P.parse_local_timestamp(F.col("scraped_at")))


def url_absolutize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's link made absolute with its site's origin."""
    rows = _rows(spark, data_dir)
    return rows.select("ingest_seq", P.url_absolutize(F.col("url"), F.col("source")).alias("url_abs"))


def attach_window(rows: DataFrame, windows: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``_on``, ``_lo`` and ``_hi``: the crawl window that applies to each row.

    A site's own window beats the global one (null source); the filter is off
    when there is no window, it is disabled, or a present bound is not a valid
    ``yyyy-MM-dd`` date.  Missing bounds default to 2000-01-01 and 2100-01-01.
    The window table has one row per source, so site windows are joined on
    source and the global window is a scalar subquery.
    """
    def valid(c):
        return c.isNull() | (c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull())

    settings = windows.dropDuplicates(["source"]).select(
        "source",
        (F.col("enabled") & valid(F.col("start_date")) & valid(F.col("end_date"))).alias("on"),
        F.coalesce(F.try_to_date(F.col("start_date"), "yyyy-MM-dd"), F.lit("2000-01-01").cast("date")).alias("lo"),
        F.coalesce(F.try_to_date(F.col("end_date"), "yyyy-MM-dd"), F.lit("2100-01-01").cast("date")).alias("hi"),
    )
    site = settings.filter(F.col("source").isNotNull()).select(
        F.col("source").alias("_w_source"), F.col("on").alias("_s_on"),
        F.col("lo").alias("_s_lo"), F.col("hi").alias("_s_hi"),
    )
    glob = settings.filter(F.col("source").isNull())
    g = glob.agg(F.first(F.struct("on", "lo", "hi"), ignorenulls=True).alias("g")).scalar()
    # one row per configured site: broadcast, so the few source values never
    # become shuffle keys
    joined = rows.join(F.broadcast(site), rows[source_col] == site["_w_source"], "left")
    has_site = F.col("_w_source").isNotNull()
    return joined.withColumns({
        "_on": F.when(has_site, F.col("_s_on")).otherwise(F.coalesce(g["on"], F.lit(False))),
        "_lo": F.when(has_site, F.col("_s_lo")).otherwise(g["lo"]),
        "_hi": F.when(has_site, F.col("_s_hi")).otherwise(g["hi"]),
    }).drop("_w_source", "_s_on", "_s_lo", "_s_hi")


def window_filter(rows: DataFrame, windows: DataFrame, date_col: str, source_col: str = "source") -> DataFrame:
    """Keep rows whose date lies in their site's crawl window; undated rows pass."""
    day = F.to_date(F.col(date_col))
    keep = ~F.col("_on") | F.col(date_col).isNull() | day.between(F.col("_lo"), F.col("_hi"))
    return attach_window(rows, windows, source_col).filter(keep).drop("_on", "_lo", "_hi")


def crawl_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ingest_seq of rows whose posting date lies in their site's crawl window."""
    rows = _rows(spark, data_dir)
    dated = rows.select("ingest_seq", "source", posted_at(rows).alias("posted_at"))
    windows = read_table(spark, data_dir, "crawl_windows")
    return window_filter(dated, windows, "posted_at").select("ingest_seq")


def salary_ranges(spark: SparkSession, data_dir: str, usd_rate: float = 25000.0) -> DataFrame:
    """Minimum and maximum salary in millions of dong, and a negotiable flag."""
    rows = _rows(spark, data_dir)
    s = P.salary_range(F.col("salary"), usd_rate)
    return rows.select("ingest_seq", s["salary_min"].alias("salary_min"),
                       s["salary_max"].alias("salary_max"), s["negotiable"].alias("negotiable"))


def salary_points(rows: DataFrame, usd_rate: float = 25000.0) -> DataFrame:
    """(city, experience_level, mid) for every cleaned posting with a salary.

    Cleaned postings are the first row per trimmed (title, company, url) with
    a url; ``mid`` is the midpoint of the parsed range, or its one bound.
    """
    kept = dedup.clean_postings(rows)
    return kept.select(
        P.city_normalize(F.col("location")).alias("city"),
        P.experience_classify(F.col("experience")).alias("experience_level"),
        midpoint(F.col("salary"), usd_rate).alias("mid"),
    ).filter(F.col("mid").isNotNull())


def _salary_summary(points: DataFrame, key: str) -> DataFrame:
    return points.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("n"),
        F.round(F.avg("mid"), 3).alias("mean"),
        F.round(F.percentile("mid", 0.25), 3).alias("p25"),
        F.round(F.percentile("mid", 0.5), 3).alias("p50"),
        F.round(F.percentile("mid", 0.75), 3).alias("p75"),
    )


def salary_stats(spark: SparkSession, data_dir: str, usd_rate: float = 25000.0) -> DataFrame:
    """Count, mean and quartiles of salary midpoints per normalised city."""
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS, "salary", "location", "experience")
    return _salary_summary(salary_points(rows, usd_rate), "city")


def salary_by_experience(spark: SparkSession, data_dir: str, usd_rate: float = 25000.0) -> DataFrame:
    """Count, mean and quartiles of salary midpoints per experience class.

    The class is Fresher, Junior, Mid or Senior read from the posting's
    experience text; postings whose text gives no class are left out.
    """
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS, "salary", "location", "experience")
    return _salary_summary(salary_points(rows, usd_rate), "experience_level")


def salary_estimate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated salary of every cleaned posting, in million dong, beside the midpoint that it names.

    Every fifth named salary is held out of the learning, to measure the error.
    What was learned is stored under ``folder``, and reused while the postings stay the same.
    """
    kept = dedup.clean_postings(_rows(spark, data_dir))
    named = stored(kept.select("ingest_seq", midpoint(F.col("salary")).alias("midpoint"), traits().alias("traits")), "salary_traits")
    marked = named.withColumn("held_out", F.col("midpoint").isNotNull() & (F.col("ingest_seq") % 5 == 0))
    known = marked.where("midpoint is not null and not held_out").select("midpoint", "traits")
    model = stored_estimator(known, folder or f"{work_dir(spark)}/salary_models")
    return estimates(marked, model).select("ingest_seq", "midpoint", "held_out", "estimate")


def company_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked by their number of cleaned postings."""
    rows = _rows(spark, data_dir).select("ingest_seq", *dedup.KEY_COLUMNS)
    kept = dedup.clean_postings(rows)
    counts = kept.groupBy("company").agg(
        F.count("*").alias("postings"), F.count_distinct("url").alias("links")
    )
    ranked = global_rank(counts, [F.desc("postings"), F.asc_nulls_last("company")])
    return ranked.select(F.col("rank").cast("long"), "company", "postings", "links")


def text_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored job titles standardised to lower-case words and a few symbols."""
    jobs = read_table(spark, data_dir, "job_store")
    return jobs.select("job_id", standardize(F.col("title")).alias("title_std"))


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job_id, skill_name) for every dictionary skill in a stored job's text."""
    jobs = read_table(spark, data_dir, "job_store")
    return tag_jobs(jobs)


def tag_jobs(jobs: DataFrame, id_col: str = "job_id") -> DataFrame:
    """Explode the skill tags of description and requirements into pairs."""
    tags = job_skill_tags(posting_text(F.col("job_description"), F.col("requirements")))
    return jobs.select(F.col(id_col), F.explode(tags).alias("skill_name"))


# Reference SQL (DuckDB) for the queries above.  WHITE_SPACE is the Unicode
# white-space class that the rules trim and collapse (no-break space included).
WHITE_SPACE = r"[\t\n\x{0B}\f\r\p{Z}\x{85}]"


def _trimmed(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '')"


DEDUP_URL_FIRST_SQL = """
SELECT min(ingest_seq) AS ingest_seq FROM posting_rows
GROUP BY nullif(source, ''), coalesce(url, '')
"""

TRIMMED_ROWS_SQL = f"""
SELECT ingest_seq, {_trimmed('title')} AS title, {_trimmed('company')} AS company, {_trimmed('url')} AS url
FROM posting_rows
"""

DEDUP_POSTING_FIRST_SQL = f"""
SELECT min(ingest_seq) AS ingest_seq FROM ({TRIMMED_ROWS_SQL}) GROUP BY title, company, url
"""

UPSERT_URL_LAST_SQL = f"""
SELECT url, ingest_seq, title, company FROM ({TRIMMED_ROWS_SQL}) WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq DESC) = 1
"""

CLEAN_ROWS_SQL = f"""
SELECT t.* FROM ({TRIMMED_ROWS_SQL}) t JOIN ({DEDUP_POSTING_FIRST_SQL}) k USING (ingest_seq)
WHERE t.url IS NOT NULL
"""

ASSIGN_JOB_IDS_SQL = f"""
WITH n AS (SELECT url, ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS job_id FROM ({CLEAN_ROWS_SQL}))
SELECT url, job_id, ingest_seq FROM n
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq DESC) = 1
"""

COMPANY_POSTINGS_SQL = f"""
WITH g AS (SELECT company, count(*) AS postings, count(DISTINCT url) AS links
           FROM ({CLEAN_ROWS_SQL}) GROUP BY company)
SELECT row_number() OVER (ORDER BY postings DESC, company ASC NULLS LAST) AS rank, company, postings, links FROM g
"""

URL_ABSOLUTIZE_SQL = """
SELECT ingest_seq, CASE
  WHEN url IS NULL OR url = '' OR starts_with(url, 'http') THEN url
  WHEN source = 'sitea' THEN 'https://www.sitea.example.com' || url
  WHEN source = 'siteb' THEN 'https://www.siteb.example.com' || CASE WHEN starts_with(url, '/') THEN url ELSE '/' || url END
  ELSE url END AS url_abs
FROM posting_rows
"""

TEXT_STANDARDIZE_SQL = f"""
SELECT job_id, trim(regexp_replace(
  regexp_replace(lower(title), '[^\\p{{L}}\\p{{N}}\\t\\n\\x{{0B}}\\f\\r\\p{{Z}}\\x{{85}}.+#/\\-]', ' ', 'g'),
  '{WHITE_SPACE}+', ' ', 'g')) AS title_std
FROM job_store
"""


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per skill and posting month, with the skill's share of the month.

    Postings are the cleaned rows (first per trimmed title, company and url,
    with a url); the month is that of the posting date read from the date
    text, and skills are the dictionary tags of description and
    requirements.  Rows without a posting date are left out.  ``share`` is
    postings with the skill / all cleaned postings of the month, to four
    decimals, so rising and falling skills can be compared across months.
    """
    rows = _rows(spark, data_dir).select(
        "ingest_seq", *dedup.KEY_COLUMNS, "job_description", "requirements", "job_date_str", "scraped_at"
    )
    kept = dedup.clean_postings(rows)
    dated = kept.select(
        "ingest_seq",
        F.trunc(F.to_date(posted_at(kept)), "month").alias("month"),
        job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))).alias("tags"),
    ).filter(F.col("month").isNotNull())
    per_month = dated.groupBy("month").agg(F.count("*").alias("month_postings"))
    counts = dated.select("month", F.explode("tags").alias("skill_name")).groupBy("month", "skill_name").agg(
        F.count("*").alias("postings")
    )
    return counts.join(per_month, "month").select(
        "month", "skill_name", "postings", F.bround(F.col("postings") / F.col("month_postings"), 4).alias("share")
    )


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _posting_skills_sql() -> str:
    from hirescope.functions.dictionaries import JOB_SKILLS, JOB_SKILLS_SUBSTRING

    # whole-word test with explicit Unicode word-character classes
    boundary = r"[^\p{L}\p{N}_]"
    whole = (
        f"regexp_matches(t, '(^|{boundary})' || regexp_escape(lower(s)) || '({boundary}|$)')"
    )
    return f"""
SELECT job_id, unnest(list_filter({_sql_list(JOB_SKILLS)},
  lambda s: contains(t, lower(s)) AND (list_contains({_sql_list(JOB_SKILLS_SUBSTRING)}, s) OR {whole}))) AS skill_name
FROM (SELECT job_id, lower(concat_ws(chr(10), job_description, requirements)) AS t FROM job_store)
"""


POSTING_SKILLS_SQL = _posting_skills_sql()


def _skills_split_sql() -> str:
    from hirescope.functions.dictionaries import JOB_SKILLS

    return f"""
SELECT DISTINCT ingest_seq, item FROM (
  SELECT ingest_seq, unnest(list_transform(regexp_split_to_array(requirements, '[,;/|]'),
    lambda p: trim(lower(regexp_replace(p, '{WHITE_SPACE}+', ' ', 'g'))))) AS item
  FROM posting_rows WHERE requirements IS NOT NULL)
WHERE item <> '' AND len(list_filter({_sql_list(JOB_SKILLS)}, lambda s: contains(item, s))) > 0
"""


SKILLS_SPLIT_SQL = _skills_split_sql()


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that reappear under the same link with a changed title, salary or level.

    Each row is compared with the row of its link that it replaces; one result
    row per changed field shows the value before and after.  Only the compared
    columns are sorted.
    """
    fields = ["title", "salary", "level"]
    rows = (
        read_table(spark, data_dir, "posting_rows")
        .select("ingest_seq", *(blank_to_null(F.col(c)).alias(c) for c in ["url", *fields]))
        .where("url is not null")
    )
    before = F.lag(F.struct("ingest_seq", *fields)).over(Window.partitionBy("url").orderBy("ingest_seq"))
    changes = F.explode(F.array(*(
        F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"), F.col(c).alias("new_value"))
        for c in fields
    )))
    return (
        rows.withColumn("before", before).where("before is not null")
        .select("ingest_seq", "url", F.col("before.ingest_seq").alias("previous_seq"), changes.alias("change"))
        .where(~F.col("change.old_value").eqNullSafe(F.col("change.new_value")))
        .select("ingest_seq", "change.field", "url", "previous_seq", "change.old_value", "change.new_value")
    )


def posting_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of the scraped rows, one row each; faultless rows are written apart, ready to load."""
    _, quarantine = split_postings(_rows(spark, data_dir), SnapshotStore(spark, run_dir(spark, "checked_postings")))
    return quarantine.select("ingest_seq", F.inline("faults"))
