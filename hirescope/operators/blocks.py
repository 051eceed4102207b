"""Block-against-block evaluation of a pairwise score.

Rankings over every (left, right) pair, such as each candidate's best jobs or
each vector's nearest vectors, would list |left| x |right| rows if written as
a join.  Here both sides are hashed into blocks; every left block meets every
right block in one co-grouped task, where a function scores the block pair row by
row and returns only the rows worth keeping (a per-block top-k).  Every row is
copied once per opposite block, so blocks grow with the tables up to a bound, and
larger tables hardly send more copies of a row.  Compute grows with the number of
pairs.  A value shared by most rows (a common term or skill) never becomes one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK_PAIRS = 64
LEAST_ROWS, MOST_ROWS = 1_024, 65_536


def best_entries(exact: np.ndarray, rounded: np.ndarray, n: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the entries that can be among their row's ``n`` best.

    Rows rank by rounded score, then by column order.  Entries within ``slack``
    below the n-th best stay, so that the caller may round again more exactly.
    Of entries with equal exact scores only the first ``n`` can count, which
    bounds the output however many tie.  Entries of ``-inf`` never count.
    """
    order = np.argsort(-exact, axis=1, kind="stable")
    ranked, score = np.take_along_axis(exact, order, axis=1), np.take_along_axis(rounded, order, axis=1)
    place = np.arange(exact.shape[1])
    opens = np.ones(exact.shape, dtype=bool)
    opens[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    nth_of_tie = place - np.maximum.accumulate(np.where(opens, place, 0), axis=1)
    last = score[:, [min(n, exact.shape[1]) - 1]]
    rows, at = np.nonzero((nth_of_tie < n) & (score >= last - slack) & np.isfinite(score))
    return rows, order[rows, at]


def leading_entries(scores: np.ndarray, n: int, slack: float) -> np.ndarray:
    """Places of one row's scores that can be among its ``n`` best, in ascending order.

    Entries within ``slack`` below the n-th best stay, so that the caller may
    round scores.  Of entries that tie at the lowest score sure to be reached,
    only the first ``n`` stay.  Entries of ``-inf`` never count.
    """
    width = len(scores)
    take = min(n, width)
    # each part's largest entry: the n-th largest of them is no better than the n-th best of all
    tops = np.maximum.reduceat(scores, np.arange(0, width, max(1, width // (8 * take))))
    least = np.partition(tops, -take)[-take]
    at = np.flatnonzero(scores >= max(least - slack, np.finfo(np.float64).min))
    if len(at) > 2 * take:
        tied = np.abs(scores[at] - least) < 1e-12
        at = at[~tied | (np.cumsum(tied) <= n)]
    return at


def value_places(lists: pd.Series, weights: pd.Series | None = None) -> dict[object, tuple[np.ndarray, np.ndarray | float]]:
    """For each value of the rows' lists, the rows that hold it and its weights there (1 without weights)."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    if not len(rows):
        return {}
    codes, values = pd.factorize(np.concatenate(lists.to_list()))
    order = np.argsort(codes, kind="stable")
    cuts = np.cumsum(np.bincount(codes))[:-1]
    places = np.split(rows[order], cuts)
    parts = [1.0] * len(places) if weights is None else np.split(np.concatenate(weights.to_list())[order], cuts)
    return dict(zip(values, zip(places, parts)))


def fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column, so two sides derived from one input can meet."""
    return df.select([F.col(c).alias(c, metadata={}) for c in df.columns])


def block_count(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def block_size(left_rows: int, right_rows: int) -> int:
    """Rows of a block: as many as leave ``BLOCK_PAIRS`` pairs of blocks to share out, within bounds."""
    return min(MOST_ROWS, max(LEAST_ROWS, math.isqrt(left_rows * right_rows // BLOCK_PAIRS)))


def cogroup_blocks(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                   score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                   block_rows: int | None = None, group_col: str | None = None) -> DataFrame:
    """Apply ``score(left_block, right_block)`` to every pair of blocks.

    Each left row is sent once per right block and each right row once per
    left block; each of the block pairs is one group.  Both sides are stored
    first, so their steps run once.  Without ``block_rows``, :func:`block_size`
    chooses the size of a block.

    With ``group_col`` (present on both sides), rows meet only rows of the
    same group, and each group is cut into its own number of blocks from its
    size, so a group holding a large share of the rows is spread over many
    tasks.  The group sizes form a table with one row per group.
    """
    lrows, rrows, keys = _dealt(left, right, left_id, right_id, block_rows, group_col)

    def run(_, lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        return score(lpdf, rpdf)

    return (
        fresh(lrows).groupBy(*keys)
        .cogroup(fresh(rrows).groupBy(*keys))
        .applyInPandas(run, schema)
    )


def stream_blocks(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                  score: Callable[[pd.DataFrame, pd.DataFrame], Iterator[list[np.ndarray]]], schema: str,
                  block_rows: int | None = None) -> DataFrame:
    """As :func:`cogroup_blocks`, for a ``score`` that yields its result in batches of columns.

    The result of a block pair may be far larger than the pair; only one batch is
    held.  Both sides have the same columns but for the name of the id.
    """
    lrows, rrows, keys = _dealt(left, right, left_id, right_id, block_rows, None)
    rows = lrows.withColumnRenamed(left_id, "_id").withColumn("_left", F.lit(True)).unionByName(
        rrows.withColumnRenamed(right_id, "_id").withColumn("_left", F.lit(False)))
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(list(batches)).to_pandas()
        sides = [block[block["_left"] == side].rename(columns={"_id": name}) for side, name in ((True, left_id), (False, right_id))]
        for columns in score(*sides):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return rows.groupBy(*keys).applyInArrow(run, schema)


def _dealt(left: DataFrame, right: DataFrame, left_id: str, right_id: str, block_rows: int | None,
           group_col: str | None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides' rows, each repeated for every block it meets, and the columns that name a block pair."""
    from hirescope.io import ship_package, stored

    ship_package(left.sparkSession)
    left, right = stored(left, "left_rows"), stored(right, "right_rows")
    if block_rows is None:
        block_rows = block_size(left.count(), right.count())
    if group_col is None:
        lb = F.lit(block_count(left, block_rows))
        rb = F.lit(block_count(right, block_rows))
        lside, rside, keys = left, right, ["_lb", "_rb"]
    else:
        def parts(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy(group_col).agg(
                F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(block_rows))).cast("int").alias(name)
            )

        sizes = parts(left, "_nl").join(parts(right, "_nr"), group_col)
        lside = left.join(sizes, group_col)
        rside = right.join(sizes, group_col)
        lb, rb = F.col("_nl"), F.col("_nr")
        keys = [group_col, "_lb", "_rb"]
    lrows = lside.select(
        F.pmod(F.xxhash64(left_id), lb).cast("int").alias("_lb"),
        F.explode(F.sequence(F.lit(0), rb - 1)).alias("_rb"), *[c for c in left.columns],
    )
    rrows = rside.select(
        F.explode(F.sequence(F.lit(0), lb - 1)).alias("_lb"),
        F.pmod(F.xxhash64(right_id), rb).cast("int").alias("_rb"), *[c for c in right.columns],
    )
    return lrows, rrows, keys
