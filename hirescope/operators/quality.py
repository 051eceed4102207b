"""Checks that scraped postings must pass before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import postings as P
from hirescope.functions.text import is_blank
from hirescope.sources.store import SnapshotStore


def posting_faults() -> list[tuple[str, Column, str]]:
    """Each fault's name, the condition that a row has it, and the faulty column."""
    time = F.col("scraped_at")
    written = F.coalesce(time.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.lit(False))
    date = F.col("job_date_str")
    return [
        ("no_title", is_blank(F.col("title")), "title"),
        ("no_company", is_blank(F.col("company")), "company"),
        ("no_url", is_blank(F.col("url")), "url"),
        ("bad_scraped_at", ~written | P.parse_local_timestamp(time).isNull(), "scraped_at"),
        ("bad_date", ~is_blank(date) & ~P.is_readable_date(date), "job_date_str"),
    ]


def split_postings(rows: DataFrame, store: SnapshotStore) -> tuple[DataFrame, DataFrame]:
    """Write faultless rows and the others to two tables of one snapshot.

    Every row is checked once and goes to exactly one table: ``postings``, with
    all its columns unchanged, or ``quarantine``, with its faults beside them.
    """
    faults = F.array_compact(F.array(*(
        F.when(found, F.struct(F.lit(name).alias("fault"), F.col(column).alias("value"))) for name, found, column in posting_faults()
    )))
    checked = rows.withColumn("faults", faults)
    good = F.size("faults") == 0
    store.publish({"postings": checked.where(good).drop("faults"), "quarantine": checked.where(~good)})
    return store.read("postings"), store.read("quarantine")
