"""Turn raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last one returns their tokens.
``run`` writes each stage's result as Parquet and hands it on.

Null texts count as empty.  Rows without an id pass until the last stage, which
leaves them out.  A row written twice is kept once.  Different texts under one id
are told apart as exact copies; later stages keep or drop them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import broadcast_if_small, read_table, stored
from hirescope.llm.decontamination import contaminated
from hirescope.llm.exact_dedup import duplicate_groups, normalized_text
from hirescope.llm.near_dedup import near_duplicates
from hirescope.llm.piece_sampling import encode_texts
from hirescope.llm.quality import good_documents


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is listed; rows without an id stay."""
    ids = broadcast_if_small(stored(dropped.select("doc_id").distinct(), "dropped_ids"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(spark, docs, read_table(spark, sf_dir, "labels"))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    An id with several rows cannot say which of them go: there, the longest row
    of each text counts, and a text goes only if it is the copy itself.
    """
    dropped = stored(duplicate_groups(spark, docs).where("not kept").select("doc_id", "text_sha256"), "copies")
    several = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    several = broadcast_if_small(stored(several, "repeated_ids"))
    longest = Window.partitionBy("doc_id", "_text").orderBy(F.desc(F.length("text")), "text")
    repeated = (
        docs.join(several, "doc_id")
        .withColumn("_text", F.sha2(normalized_text(F.col("text")).cast("binary"), 256))
        .withColumn("_nth", F.row_number().over(longest)).where("_nth = 1")
        .join(dropped.withColumnRenamed("text_sha256", "_text"), ["doc_id", "_text"], "left_anti")
    )
    return without(docs.join(several, "doc_id", "left_anti"), dropped).unionByName(repeated.select(docs.columns))


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, near_duplicates(spark, docs).where("not kept"))


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, contaminated(spark, docs, read_table(spark, sf_dir, "benchmark")))


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of every document that is left."""
    return encode_texts(spark, docs)


STAGES = [
    ("quality", quality_stage),
    ("exact_dedup", exact_stage),
    ("near_dedup", near_stage),
    ("decontamination", benchmark_stage),
    ("sentencepiece", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
