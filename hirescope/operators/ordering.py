"""Dense sequence numbers without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.io import stored


def sequence_number(df: DataFrame, order_col: str, out_col: str, bucket_bits: int = 20) -> DataFrame:
    """Number rows 1, 2, 3 ... in ascending order of a unique long column.

    ``row_number()`` over a global order would pull every row into one task.
    Instead rows are cut into value buckets of ``2**bucket_bits`` keys (so a
    bucket never holds more rows than that), each bucket is numbered by its own
    window, and a running total of the bucket sizes (one row per bucket, a
    small table) gives each bucket's offset.
    """
    bucketed = df.withColumn("_seq_bucket", F.shiftright(F.col(order_col), bucket_bits))
    offsets = (
        bucketed.groupBy("_seq_bucket").count()
        .withColumn(
            "_seq_offset",
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy("_seq_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_seq_bucket", "_seq_offset")
    )
    within = Window.partitionBy("_seq_bucket").orderBy(order_col)
    return (
        bucketed.join(offsets, "_seq_bucket")
        .withColumn(out_col, (F.col("_seq_offset") + F.row_number().over(within)).cast("long"))
        .drop("_seq_bucket", "_seq_offset")
    )


def running_total(df: DataFrame, order_cols: list, value: Column | str, out_col: str) -> DataFrame:
    """Sum of ``value`` over all earlier rows in a total order, without a one-task window.

    The rows are range-partitioned on the order (a distributed sort) and written
    once with their range number, since a second pass over the same plan may cut
    the ranges elsewhere.  The stored ranges are summed one by one and shifted by
    the totals of the earlier ranges, a table with one row per range.
    ``order_cols`` must make the order total (add a unique tie-breaker).
    """
    ranged = stored(
        df.withColumn("_value", F.col(value) if isinstance(value, str) else value)
        .repartitionByRange(*order_cols)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range").agg(F.sum("_value").alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_range")  # one row per shuffle partition
        .withColumn(out_col, (F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0))).cast("long"))
        .drop("_range", "_offset", "_value")
    )


def global_rank(df: DataFrame, order_cols: list, out_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 ... in a total order without a one-task window."""
    return running_total(df, order_cols, F.lit(1), out_col).withColumn(out_col, F.col(out_col) + 1)
