"""De-duplication and load-order rules for scraped postings.

Row order matters to these rules (the first or last row of a group wins), so
``ingest_seq`` carries it explicitly.  Every rule is a keyed aggregation: the
partial aggregate collapses repeats before the shuffle, and no rule needs a
global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import blank_to_null
from hirescope.operators.ordering import sequence_number

KEY_COLUMNS = ["title", "company", "url"]


def trim_keys(df: DataFrame) -> DataFrame:
    """Trim title, company and url; a value left empty becomes null."""
    return df.withColumns({c: blank_to_null(F.col(c)) for c in KEY_COLUMNS})


def first_rows(df: DataFrame, keys: list, order_col: str = "ingest_seq") -> DataFrame:
    """The row with the smallest ``order_col`` in each group of ``keys``.

    Nulls in a key compare equal, as in ``GROUP BY``.
    """
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return picked.select("_row.*")


def last_rows(df: DataFrame, keys: list, order_col: str = "ingest_seq") -> DataFrame:
    """The row with the largest ``order_col`` in each group of ``keys``."""
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return picked.select("_row.*")


def first_per_site_url(df: DataFrame) -> DataFrame:
    """Per site, the first row for each link, as a scraper keeps before saving.

    Null and empty sources form one group; null and empty links count as one
    value; links compare exactly.
    """
    site = F.nullif(F.col("source"), F.lit(""))
    link = F.coalesce(F.col("url"), F.lit(""))
    return first_rows(df, [site.alias("_site"), link.alias("_link")])


def first_per_posting(df: DataFrame) -> DataFrame:
    """Trim the key columns and keep the first row of each (title, company, url)."""
    return first_rows(trim_keys(df), KEY_COLUMNS)


def clean_postings(df: DataFrame) -> DataFrame:
    """Postings as the loader keeps them: first per key, with a non-empty url."""
    return first_per_posting(df).filter(F.col("url").isNotNull())


def number_postings(clean: DataFrame) -> DataFrame:
    """Add ``row_id``: 1, 2, 3 ... in ``ingest_seq`` order."""
    return sequence_number(clean, "ingest_seq", "row_id")


def last_per_url(df: DataFrame) -> DataFrame:
    """Insert-or-replace on the trimmed url: the last row of each url wins."""
    trimmed = trim_keys(df).filter(F.col("url").isNotNull())
    return last_rows(trimmed, ["url"])


def assign_job_ids(clean: DataFrame) -> DataFrame:
    """Job ids of the load: number cleaned rows in order, keep the last per url.

    The surviving row keeps its number as ``job_id``, so replaced rows leave gaps.
    """
    numbered = number_postings(clean).withColumn("job_id", F.col("row_id"))
    return last_rows(numbered, ["url"])
