"""Incremental jobs over scraped posting rows arriving as a stream.

Both jobs keep their per-key state in Spark's state store (``groupBy`` on a
streaming DataFrame, update mode) and append each micro-batch's changed keys
to a sink folder named by the batch id.  A replayed batch after a restart
overwrites its own folder, so the sink receives every batch exactly once, and
the checkpoint folder restores offsets and state.  Readers reduce the sink to
the newest value per key, which does not depend on how rows were batched.

For large key counts use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.skills import job_skill_tags, posting_text
from hirescope.operators import dedup

POSTING_SCHEMA = (
    "ingest_seq long, file_name string, row_no long, title string, company string, salary string, "
    "location string, url string, source string, scraped_at string, job_description string, "
    "requirements string, benefits string, level string, experience string, job_date_str string"
)


def posting_stream(spark: SparkSession, path: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or glob), oldest first.

    A batch takes all waiting files up to ``batch_bytes``.  Each batch visits the
    whole state, so a backlog of many small files must not become as many batches.
    """
    return spark.readStream.schema(POSTING_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def latest_per_url_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the row with the largest ingest_seq per trimmed url."""
    rows = dedup.trim_keys(stream.select("ingest_seq", *dedup.KEY_COLUMNS)).filter(F.col("url").isNotNull())
    return rows.groupBy("url").agg(
        F.max_by(F.struct("ingest_seq", "title", "company"), F.col("ingest_seq")).alias("row")
    ).select("url", "row.ingest_seq", "row.title", "row.company")


def first_posting_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per trimmed (title, company, url) with a url, the
    first row's ingest_seq and skill tags."""
    rows = dedup.trim_keys(stream).filter(F.col("url").isNotNull()).select(
        *dedup.KEY_COLUMNS, "ingest_seq",
        job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))).alias("tags"),
    )
    return rows.groupBy(*dedup.KEY_COLUMNS).agg(
        F.min_by(F.struct("ingest_seq", "tags"), F.col("ingest_seq")).alias("row")
    ).select(*dedup.KEY_COLUMNS, "row.ingest_seq", "row.tags")


def run_to_sink(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregate until its source is drained.

    Each batch's changed keys are written to ``<sink>/batch_id=<id>``; the
    overwrite makes a replayed batch idempotent.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_url(spark: SparkSession, sink: str) -> DataFrame:
    """Current result of the url upsert: newest row per url over all batches."""
    rows = spark.read.parquet(sink)
    return dedup.last_rows(rows.select("url", "ingest_seq", "title", "company"), ["url"])


def skill_mentions(spark: SparkSession, sink: str) -> DataFrame:
    """Current skill counts: first row per posting key over all batches, tags counted."""
    rows = spark.read.parquet(sink).select(*dedup.KEY_COLUMNS, "ingest_seq", "tags")
    first = dedup.first_rows(rows, dedup.KEY_COLUMNS)
    return first.select(F.explode("tags").alias("skill_name")).groupBy("skill_name").agg(
        F.count("*").alias("mentions")
    )
