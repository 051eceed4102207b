"""Global numbering over several ranges."""

from pyspark.sql import functions as F

from hirescope.operators.ordering import global_rank


def test_global_rank_numbers_each_row_once(spark, tmp_path):
    groups = spark.range(300_000).select(
        (F.xxhash64("id") % 1000).alias("n"), F.concat(F.lit("company "), "id").alias("company"), F.rand(1).alias("extra")
    )
    global_rank(groups, [F.desc("n"), "company"]).write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    low, high, distinct = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert (low, high, distinct) == (1, 300_000, 300_000)
