"""Loading scraped postings into the store, and the market metrics job.

The store keeps a jobs table, a job-skills table and a trend table.  A load
writes a complete new snapshot and publishes it in one step; the trend table
is partitioned by category so a recomputation replaces only its categories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import postings as P
from hirescope.functions.skills import job_skill_tags, posting_text
from hirescope.io import broadcast_if_small, read_table, run_dir, stored
from hirescope.operators import dedup
from hirescope.operators import market as M
from hirescope.operators.ordering import global_rank, sequence_number
from hirescope.plans.pages import cards, listing_pages, postings_from_pages
from hirescope.plans.postings import backfill_sections, tag_jobs
from hirescope.sources.csv_files import csv_records, file_columns, header_names, posting_rows, unusable_files
from hirescope.sources.store import SnapshotStore, write_table

JOB_COLUMNS = [
    "job_id", "title", "company", "location", "url", "source", "experience", "job_description",
    "requirements", "benefits", "level", "scraped_at", "updated_at",
]
JOBS_SCHEMA = (
    "job_id long, title string, company string, location string, url string, source string, "
    "experience string, job_description string, requirements string, benefits string, level string, "
    "scraped_at timestamp_ntz, updated_at timestamp_ntz"
)
JOB_SKILLS_SCHEMA = "job_id long, skill_name string"
METRICS_SCHEMA = (
    "trend_id long, category string, key_name string, value_metric double, extra_json string, computed_at timestamp_ntz"
)


def tagged_clean_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows (first per trimmed key, non-empty url) with their skill tags."""
    clean = dedup.clean_postings(rows)
    return clean.withColumn("tags", job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))))


def attach_skills(tagged: DataFrame, jobs: DataFrame) -> DataFrame:
    """(job_id, skill_name): every row's tags go to the job that owns its url."""
    # distinct before the join: a url repeated by many rows collapses to at
    # most one row per dictionary skill before it is shuffled
    pairs = tagged.select("url", F.explode("tags").alias("skill_name")).distinct()
    return pairs.join(jobs.select("url", "job_id"), "url").select("job_id", "skill_name")


def skill_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills of each loaded job, gathered from every cleaned row with its url."""
    rows = read_table(spark, data_dir, "posting_rows").select(
        "ingest_seq", *dedup.KEY_COLUMNS, "job_description", "requirements"
    )
    tagged = tagged_clean_rows(rows)
    jobs = dedup.assign_job_ids(tagged.select("ingest_seq", "url"))
    return attach_skills(tagged, jobs)


def replace_job_skills(old: DataFrame, new: DataFrame) -> DataFrame:
    """Drop every old pair of a retagged job, add the new pairs, once each."""
    retagged = new.select("job_id").distinct()
    kept = old.select("job_id", "skill_name").join(retagged, "job_id", "left_anti")
    return kept.unionByName(new.select("job_id", "skill_name")).distinct()


def job_skills_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pairs merged with fresh tags of the stored jobs."""
    jobs = read_table(spark, data_dir, "job_store")
    return replace_job_skills(read_table(spark, data_dir, "job_skill_store"), tag_jobs(jobs))


def upsert_jobs(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch (one row per url) into the stored jobs by url.

    Stored-only urls keep their rows; batch urls take every column that the
    batch has; a known url keeps its job_id and a new url gets the next free id
    in batch order.  ``from_batch`` tells which rows the batch supplied.
    Rerunning the same batch changes nothing.
    """
    fields = [c for c in known.columns if c not in ("job_id", "url")]
    given = {c: f"_new_{c}" for c in fields if c in batch.columns}
    new = batch.select("url", "ingest_seq", *[F.col(c).alias(n) for c, n in given.items()])
    top = known.agg(F.coalesce(F.max("job_id"), F.lit(0))).scalar()
    unknown = batch.select("url", "ingest_seq").join(known.select("url"), "url", "left_anti")
    fresh_ids = sequence_number(unknown, "ingest_seq", "_n").select("url", (F.col("_n") + top).alias("_new_id"))
    in_batch = F.col("ingest_seq").isNotNull()
    return known.join(new, "url", "full").join(fresh_ids, "url", "left").select(
        F.coalesce("job_id", "_new_id").alias("job_id"), "url",
        *[F.when(in_batch, F.col(given[c])).otherwise(F.col(c)).alias(c) if c in given else c for c in fields],
        in_batch.alias("from_batch"),
    )


def latest_batch(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Posting rows cleaned as for a load, the last row of each url."""
    return dedup.last_per_url(prepare_load(raw, latest_scrape(raw) if now is None else now))


def market_metrics(jobs: DataFrame, job_skills: DataFrame, earlier: DataFrame, now: Column) -> DataFrame:
    """Metric rows of the jobs; earlier rows stay in categories that get no new ones."""
    fresh = stored(M.fresh_trends(jobs, job_skills), "fresh_metrics")
    kept = earlier.join(F.broadcast(fresh.select("category").distinct()), "category", "left_anti")
    return kept.select(*earlier.columns).unionByName(trend_rows(fresh, earlier, now))


def merge_into(batch: DataFrame, store: SnapshotStore, now: Column) -> DataFrame:
    """Merge a batch (one row per url) into the store's current snapshot and publish the result.

    Jobs of earlier loads stay, known urls keep their ids, the jobs that the
    batch touches get fresh skills, and the metrics are recomputed.  All of it
    becomes visible at once or, after a failure, not at all.  Returns the merged
    jobs with ``from_batch``.
    """
    merged = stored(upsert_jobs(store.read("jobs"), batch), "merged_jobs")
    tags = stored(tag_jobs(merged.filter("from_batch")), "merged_skills")
    pairs, metrics = store.read("job_skills"), store.read("metrics")
    store.publish(
        {"jobs": merged.select(*JOB_COLUMNS), "job_skills": replace_job_skills(pairs, tags)},
        derived=lambda read: {"metrics": market_metrics(read("jobs"), read("job_skills"), metrics, now)},
    )
    return merged


def load_exports(raw: DataFrame, store: SnapshotStore) -> DataFrame:
    """Bring the store up to date with the rows of one or more export files.

    The result is that of one run per file, in order of the files' first rows,
    but all files are merged at once: the last row of a url wins, and which file
    brought it first follows from the rows.  A later call goes on from there.
    Loading the same files again changes nothing.

    Returns one row per file: file_name, rows, inserted (urls new to the store),
    updated (urls already there) and jobs_after (stored jobs after the file).
    """
    bootstrap(store)
    rows = stored(dedup.trim_keys(raw), "export_rows")
    known = store.read("jobs").select("url", F.lit(True).alias("known"))
    scraped = P.parse_local_timestamp(F.col("scraped_at"))
    files = broadcast_if_small(stored(
        rows.groupBy("file_name").agg(F.min("ingest_seq").alias("first"), F.count("*").alias("rows"), F.max(scraped).alias("updated_at")),
        "export_files",
    ))
    links = rows.where("url is not null").select("file_name", "url").distinct().join(files, "file_name").join(known, "url", "left")
    brought = F.col("known").isNull() & (F.col("first") == F.min("first").over(Window.partitionBy("url")))
    counts = links.withColumn("new", brought).groupBy("file_name").agg(F.count_if("new").alias("inserted"), F.count_if(~F.col("new")).alias("updated"))
    so_far = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
    report = stored(
        files.join(counts, "file_name", "left").fillna(0, ["inserted", "updated"])
        .withColumn("jobs_after", F.sum("inserted").over(so_far) + known.agg(F.count("*")).scalar())
        .select("file_name", "rows", "inserted", "updated", "jobs_after"),
        "load_report",
    )
    # a job's update time is the newest scrape time of its file, which also stands for an unreadable one
    batch = dedup.last_rows(rows.where("url is not null"), ["url"]).join(files.select("file_name", "updated_at"), "file_name").withColumns({
        "location": P.city_normalize(F.col("location")), "scraped_at": F.coalesce(scraped, "updated_at"),
    })
    merge_into(batch, store, files.agg(F.max("updated_at")).scalar())
    return report


def incremental_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the scraped exports into a lasting store and report each file's share.

    ``folder`` holds the store; a call with the folder of an earlier one goes on
    from there.  A new store starts with the stored jobs, skills and metrics.
    """
    store = SnapshotStore(spark, folder or run_dir(spark, "lasting_store"))
    if store.current() is None:
        tables = {"jobs": "job_store", "job_skills": "job_skill_store", "metrics": "trend_store"}
        store.publish({name: read_table(spark, data_dir, table) for name, table in tables.items()})
    return load_exports(read_table(spark, data_dir, "posting_rows"), store)


def job_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs merged with the latest scraped row per url; the merge is written in full."""
    batch = latest_batch(read_table(spark, data_dir, "posting_rows"))
    merged = stored(upsert_jobs(read_table(spark, data_dir, "job_store"), batch), "job_store")
    return merged.select("job_id", "url", "title", "company", "source", "from_batch")


def latest_scrape(raw: DataFrame) -> Column:
    """Scalar subquery: the newest scrape time of the rows."""
    return raw.agg(F.max(P.parse_local_timestamp(F.col("scraped_at")))).scalar()


def prepare_load(raw: DataFrame, now: Column) -> DataFrame:
    """Raw posting rows as the loader cleans them, before de-duplication.

    Title, company and url are trimmed; sections and experience are
    backfilled table-wide when absent; the location becomes a canonical city.
    """
    rows = dedup.trim_keys(raw)
    rows = backfill_sections(rows)
    return rows.withColumns({
        "location": P.city_normalize(F.col("location")),
        "scraped_at": P.parse_local_timestamp(F.col("scraped_at")),
        "updated_at": now,
    })


def clean_and_load_frames(raw: DataFrame, staging: str, now: Column | None = None):
    """Build the snapshot tables and the audit from raw posting rows.

    The cleaned, tagged rows are written once to ``staging`` (shared storage),
    so the audit, the jobs and the pairs read them instead of recomputing the
    cleaning, and a lost executor only repeats the last step.  The raw rows
    are read by the cleaning pass and by one pass of table-wide figures.
    """
    if now is None:
        now = latest_scrape(raw)
    prepared = prepare_load(raw, now)
    # every (title, company, url) group once, first row kept; rows without a
    # url count as groups but are not loaded, so they are not tagged
    kept = dedup.first_rows(prepared, dedup.KEY_COLUMNS).withColumn(
        "tags",
        F.when(F.col("url").isNotNull(), job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))))
        .otherwise(F.array().cast("array<string>")),
    )
    groups_table = write_table(kept, f"{staging}/kept_rows")
    staged = groups_table.filter(F.col("url").isNotNull())
    numbered = sequence_number(staged, "ingest_seq", "job_id")
    jobs = dedup.last_rows(numbered, ["url"]).select(*JOB_COLUMNS)
    pairs = attach_skills(staged, jobs)
    raw_stats = raw.agg(
        F.count_distinct("file_name").alias("files"), F.count("*").alias("raw_rows"),
    )
    stats = groups_table.agg(F.struct(
        F.count("*").alias("groups"),
        F.count("url").alias("valid_rows"),
        F.coalesce(F.sum(F.size("tags")), F.lit(0)).cast("long").alias("tag_pairs"),
        F.count_distinct("url").alias("jobs_loaded"),
    )).scalar()
    groups, valid_stats = stats["groups"], stats
    audit = raw_stats.select(
        F.col("files").cast("long"), F.col("raw_rows").cast("long"),
        (F.col("raw_rows") - groups).cast("long").alias("duplicates_removed"),
        valid_stats["valid_rows"].cast("long").alias("valid_rows"),
        valid_stats["tag_pairs"].alias("tag_pairs"),
        valid_stats["jobs_loaded"].cast("long").alias("jobs_loaded"),
    )
    return jobs, pairs, audit


def bootstrap(store: SnapshotStore, reset: bool = False) -> None:
    """Create empty store tables when no snapshot exists yet.

    With ``reset``, an empty snapshot is published even when one exists, so
    readers see empty tables from then on; earlier snapshots stay on storage
    but are no longer current.
    """
    if reset or store.current() is None:
        spark = store.spark
        store.publish({
            "jobs": spark.createDataFrame([], JOBS_SCHEMA),
            "job_skills": spark.createDataFrame([], JOB_SKILLS_SCHEMA),
            "metrics": spark.createDataFrame([], METRICS_SCHEMA),
        })


def clean_and_load_into(
    raw: DataFrame, store: SnapshotStore, now: Column | None = None, reports: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Load raw rows as a new published snapshot; return the one-row audit.

    With ``reports`` (further tables by name) the run is a whole one: they and
    freshly computed market metrics are part of the same snapshot.  Otherwise
    the metrics stay as they are.
    """
    bootstrap(store)
    staging = store.staging()
    jobs, pairs, audit = clean_and_load_frames(raw, staging, now)
    audit = store.spark.createDataFrame(audit.collect(), audit.schema)
    tables, derived = {"jobs": jobs, "job_skills": pairs}, None
    if reports is None:
        tables["metrics"] = store.read("metrics")
    else:
        tables |= reports
        none = store.spark.createDataFrame([], METRICS_SCHEMA)
        loaded_at = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz") if now is None else now
        derived = lambda read: {"metrics": market_metrics(read("jobs"), read("job_skills"), none, loaded_at)}
    store.publish(tables, derived=derived)
    store.discard(staging)
    return audit


def files_into(files: DataFrame, store: SnapshotStore) -> DataFrame:
    """Load raw CSV files (path, modified_at, content) as a new snapshot with metrics; return the audit.

    The snapshot's table ``unusable_files`` names each file that added nothing, and why.
    """
    records = stored(csv_records(files), "csv_records")
    columns = stored(file_columns(header_names(records)), "csv_columns")
    rows = stored(posting_rows(files, records, columns), "csv_postings")
    return clean_and_load_into(rows, store, reports={"unusable_files": unusable_files(files, records, columns)})


def pages_into(listing: DataFrame, details: DataFrame, windows: DataFrame, store: SnapshotStore) -> DataFrame:
    """Load stored listing and detail pages as a new snapshot with metrics; return the audit.

    A link that several cards show is loaded from the first, by page number,
    page and place.  The snapshot's table ``pages_without_cards`` lists the
    listing pages on which no job card was found.
    """
    found = stored(cards(listing), "page_cards")
    rows = postings_from_pages(found, details, windows, F.struct("page_no", "page_id", "card_no"))
    first = dedup.first_rows(rows.where(F.col("url") != ""), ["url"])
    numbered = global_rank(first, ["ingest_seq"], "row_no").drop("ingest_seq").withColumnRenamed("row_no", "ingest_seq")
    without = listing.select("page_id", "site", "page_no", "url").join(found.select("page_id").distinct(), "page_id", "left_anti")
    return clean_and_load_into(stored(numbered, "page_postings"), store, reports={"pages_without_cards": without})


def exports_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV exports into a fresh store and return its market metrics."""
    store = SnapshotStore(spark, run_dir(spark, "exports_store"))
    files_into(read_table(spark, data_dir, "posting_files"), store)
    return store.read("metrics").select(*M.TREND_COLUMNS)


def pages_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored crawl pages into a fresh store with metrics and return its jobs."""
    store = SnapshotStore(spark, run_dir(spark, "pages_store"))
    details = read_table(spark, data_dir, "detail_pages")
    pages_into(listing_pages(spark, data_dir), details, read_table(spark, data_dir, "crawl_windows"), store)
    links = details.select("url", F.lit(True).alias("has_details")).distinct()
    return store.read("jobs").join(links, "url", "left").select(
        "url", "title", "company", "location", F.coalesce("has_details", F.lit(False)).alias("has_details")
    )


def clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scraped postings, load a new snapshot and return the load audit."""
    store = SnapshotStore(spark, run_dir(spark, "store"))
    return clean_and_load_into(read_table(spark, data_dir, "posting_rows"), store)


def trend_rows(fresh: DataFrame, stored: DataFrame, now: Column) -> DataFrame:
    """Fresh metric rows in the store's layout, with new trend ids."""
    top = stored.agg(F.coalesce(F.max("trend_id"), F.lit(0))).scalar()
    numbered = global_rank(fresh, [F.asc("category"), F.asc("key_name")], "_n")
    return numbered.select(
        (F.col("_n") + top).cast("long").alias("trend_id"), "category", "key_name", "value_metric",
        F.lit(None).cast("string").alias("extra_json"), now.cast("timestamp_ntz").alias("computed_at"),
    )


def analyze_into(jobs: DataFrame, job_skills: DataFrame, stored: DataFrame, folder: str,
                 now: Column | None = None) -> DataFrame:
    """Recompute the three metric categories and replace them in the trend
    store at ``folder`` (partitioned by category); return the store afterwards.

    A category with no fresh rows keeps its stored partition; with no jobs at
    all nothing is replaced.  Concurrent readers may see a category being
    replaced; partition overwrite is not atomic across categories.
    """
    if now is None:
        now = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    base = write_table(stored, folder, ["category"])
    has_jobs = jobs.agg(F.count("*") > 0).scalar()
    fresh = M.fresh_trends(jobs, job_skills).filter(has_jobs)
    rows = trend_rows(fresh, base, now)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("category").parquet(folder))
    return stored.sparkSession.read.schema(stored.schema).parquet(folder)


def market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the skill, location and experience metrics in the trend store."""
    folder = f"{run_dir(spark, 'trends')}/market_trends"
    after = analyze_into(
        read_table(spark, data_dir, "job_store"), read_table(spark, data_dir, "job_skill_store"),
        read_table(spark, data_dir, "trend_store"), folder,
    )
    return after.select(*M.TREND_COLUMNS)


def process_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings, recompute the metrics on the new snapshot, count rows per category."""
    root = run_dir(spark, "process")
    store = SnapshotStore(spark, f"{root}/store")
    clean_and_load_into(read_table(spark, data_dir, "posting_rows"), store)
    after = analyze_into(store.read("jobs"), store.read("job_skills"),
                         read_table(spark, data_dir, "trend_store"), f"{root}/market_trends")
    return after.groupBy("category").agg(F.count("*").alias("n"))


EXPORT_COLUMNS = [
    "title", "company", "salary", "location", "url", "source", "scraped_at", "job_description",
    "requirements", "benefits", "level", "job_date_str",
]


def export_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write the first row per site and url as one headed CSV folder per site.

    Values are written unchanged (no trimming, quoted when needed) and read
    back identically with ``multiLine``.  Returns rows written per site.
    """
    kept = dedup.first_per_site_url(rows).withColumn("_site", F.nullif(F.col("source"), F.lit("")))
    staged = write_table(kept.select("ingest_seq", "_site", *EXPORT_COLUMNS), f"{folder}/_kept")
    (staged.select("_site", *EXPORT_COLUMNS).write.mode("overwrite").partitionBy("_site")
     .option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/csv"))
    return staged.groupBy(F.col("_site").alias("source")).agg(F.count("*").alias("rows"))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by :func:`export_csv` back as text columns.

    The writer leaves a null field empty and quotes an empty string (``""``).
    The reader's null marker is set to a character that never occurs, so a
    quoted empty field reads back as ``''`` and only an empty field as null.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0001")
            .schema(", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", _site string")
            .csv(f"{folder}/csv"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scraped postings per site and report the rows written."""
    return export_csv(read_table(spark, data_dir, "posting_rows"), run_dir(spark, "export"))
