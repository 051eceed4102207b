"""Exact de-duplication with a two-pass Bloom filter.

Pass one writes a narrow row per document (hash of the normalised text, text
length) and builds Bloom filters with two levels: bits set once and bits set
again by another row.  A hash whose bits all reached the second level possibly
repeats; every real repeat does.  Pass two probes the filters: only possibly
repeated rows shuffle, all others pass straight through as their own group.

A filter covers one slice of the hash space and has a fixed largest size, so
what is broadcast is bounded; more rows mean more slices, not larger filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import read_table, run_dir, ship_package, stored
from hirescope.llm.group_join import join_groups
from hirescope.llm.textblocks import identified
from hirescope.sources.store import write_table

#: Rows per filter slice.  With 16 bits a row a filter takes at most 16 MB once packed.
SLICE_ROWS = 8_000_000
BITS_PER_ROW = 16
PROBES = 4
SEGMENT_BITS = 1 << 19


def normalized_text(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, text_sha256, text length in code points, filter key."""
    return (
        identified(docs, id_col, text_col)
        .select(
            "doc_id",
            F.sha2(normalized_text(F.col("text")).cast("binary"), 256).alias("text_sha256"),
            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"),
        )
        .withColumn("hash", F.xxhash64("text_sha256"))
    )


def _positions(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The filter bits of each hash, one row per probe (double hashing)."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(k) * step) % np.uint64(n_bits) for k in range(PROBES)]).astype(np.int64)


def _partial_filters(n_bits: int):
    """Per task: insert its hashes into a two-level filter and emit the segments that have bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bits, bool), np.zeros(n_bits, bool)
        for batch in batches:
            hashes = batch.column("hash").to_numpy(zero_copy_only=False)
            values, counts = np.unique(hashes, return_counts=True)
            bits = _positions(values, n_bits)
            # a bit hit by two different hashes, or by one hash twice, reaches the second level
            hit, times = np.unique(np.sort(bits, axis=0), return_counts=True)
            again[hit[(times > 1) | once[hit]]] = True
            again[bits[:, counts > 1].ravel()] = True
            once[hit] = True
        for k in range(0, n_bits, SEGMENT_BITS):
            if once[k : k + SEGMENT_BITS].any():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k // SEGMENT_BITS], pa.int32()),
                        pa.array([np.packbits(once[k : k + SEGMENT_BITS]).tobytes()], pa.binary()),
                        pa.array([np.packbits(again[k : k + SEGMENT_BITS]).tobytes()], pa.binary()),
                    ],
                    ["segment", "once", "again"],
                )

    return build


def _merge_segments(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the partial filters of one segment, a few at a time."""
    once = again = None
    for frame in parts:
        for a, b in zip(frame["once"], frame["again"], strict=True):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            if once is None:
                once, again = a.copy(), b.copy()
            else:
                again |= b | (once & a)
                once |= a
    yield pd.DataFrame({"segment": [key[0]], "again": [again.tobytes()]})


def repeat_filter(hashes: DataFrame, n_rows: int) -> np.ndarray:
    """Packed second-level bits over a ``hash`` column of about ``n_rows`` rows."""
    n_bits = SEGMENT_BITS
    while n_bits < n_rows * BITS_PER_ROW:
        n_bits *= 2
    merged = (
        hashes.select("hash")
        .mapInArrow(_partial_filters(n_bits), "segment int, once binary, again binary")
        .groupBy("segment")
        .applyInPandas(_merge_segments, "segment int, again binary")
    )
    packed = np.zeros(n_bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row["segment"] * SEGMENT_BITS // 8
        packed[at : at + SEGMENT_BITS // 8] = np.frombuffer(row["again"], np.uint8)
    return packed


def may_repeat(filters: list, n_slices: int):
    """Column function over a hash: False only if no other row has that hash."""

    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        h = hashes.to_numpy(np.int64)
        part = h.view(np.uint64) % np.uint64(n_slices)
        found = np.zeros(len(h), bool)
        for k, shared in enumerate(filters):
            mine = np.flatnonzero(part == k) if n_slices > 1 else np.arange(len(h))
            if len(mine):
                packed = shared.value
                bits = _positions(h[mine], len(packed) * 8)
                found[mine] = ((packed[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=0)
        return pd.Series(found)

    return probe


def with_repeat_flag(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """Add ``repeats``: whether the row's hash possibly occurs again (no false negatives).

    Each slice of the hash space gets its own filter, is probed and released
    before the next one, so one filter at a time is held.  The slices lie in
    folders of their own, so no row is read for another slice.
    """
    n_rows = prints.count()
    n_slices = max(1, -(-n_rows // SLICE_ROWS))
    if n_slices > 1:
        sliced = prints.withColumn("slice", F.pmod(F.xxhash64("hash"), F.lit(n_slices)).cast("int"))
        sliced = write_table(sliced.repartition("slice", F.pmod("doc_id", F.lit(16))), run_dir(spark, "slices"), ["slice"])
    out = None
    for k in range(n_slices):
        mine = prints if n_slices == 1 else sliced.where(F.col("slice") == k).drop("slice")
        shared = spark.sparkContext.broadcast(repeat_filter(mine, -(-n_rows // n_slices)))
        flagged = mine.withColumn("repeats", may_repeat([shared], 1)(F.col("hash")))
        if n_slices > 1:
            flagged = stored(flagged, "repeat_flags")
            shared.destroy()
        out = flagged if out is None else out.unionByName(flagged)
    return out


def duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after removing ASCII white space; null
    counts as empty, and all empty texts form one group.  The row with the most
    code points in its original text stays, then the smallest id.  ``docs``
    may have any other columns; an empty table gives an empty result.  Rows
    without an id are left out; repeated rows of one id each get a result.

    Returns one row per document: doc_id, keep_id, group_size, kept,
    text_sha256 (lower-case hex of the normalised text).
    """
    ship_package(spark)
    narrow = stored(fingerprints(docs, id_col, text_col), "fingerprints")
    flagged = stored(with_repeat_flag(spark, narrow), "repeat_flags")
    alone = flagged.where(~F.col("repeats")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    shared = flagged.where("repeats")
    groups = shared.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_points")).alias("less"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("size"),
    )
    joined = join_groups(shared, groups, ["text_sha256"]).select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(joined)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each group stays, one row per document."""
    return duplicate_groups(spark, read_table(spark, data_dir, "documents"))
