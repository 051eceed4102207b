"""Block pairing: every left row meets every right row of its group, once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirescope.operators.blocks import best_entries, block_size, cogroup_blocks, leading_entries


def _pairing():
    """Every (left, right) pair of a block pair; defined in a function so that
    Spark ships it by value to the Python workers."""
    def all_pairs(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        pairs = lpdf[["lid", "g"]].merge(rpdf[["rid", "g"]], how="cross", suffixes=("", "_r"))
        return pairs[["lid", "rid", "g", "g_r"]]

    return all_pairs


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_grouped_blocks_pair_each_group_once(spark, block_rows):
    # group 0 holds most rows on both sides, so it is cut into many blocks
    left = spark.range(0, 40).select(F.col("id").alias("lid"), F.when(F.col("id") < 30, 0).otherwise(F.col("id") % 3).alias("g"))
    right = spark.range(100, 125).select(F.col("id").alias("rid"), F.when(F.col("id") < 118, 0).otherwise(F.col("id") % 3).alias("g"))
    out = cogroup_blocks(left, right, "lid", "rid", _pairing(), "lid long, rid long, g int, g_r int",
                         block_rows, group_col="g").toPandas()
    assert (out["g"] == out["g_r"]).all()
    lp, rp = left.toPandas(), right.toPandas()
    want = sorted(map(tuple, lp.merge(rp, on="g")[["lid", "rid"]].values.tolist()))
    got = sorted(map(tuple, out[["lid", "rid"]].values.tolist()))
    assert got == want


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_ungrouped_blocks_pair_everything_once(spark, block_rows):
    left = spark.range(0, 9).select(F.col("id").alias("lid"), F.lit(0).alias("g"))
    right = spark.range(0, 7).select(F.col("id").alias("rid"), F.lit(0).alias("g"))
    out = cogroup_blocks(left, right, "lid", "rid", _pairing(), "lid long, rid long, g int, g_r int",
                         block_rows).toPandas()
    assert len(out) == 63 and not out.duplicated(["lid", "rid"]).any()


def test_ties_in_a_block_are_bounded_and_the_best_are_kept():
    rng = np.random.default_rng(3)
    exact = np.round(rng.integers(0, 6, (50, 400)) / 7, 12)
    exact[0] = 0.0  # everything ties
    exact[1, 5:] = -np.inf  # fewer eligible entries than asked for
    rows, cols = best_entries(exact, np.round(100 * exact, 2), 10, 0.011)
    assert np.bincount(rows).max() <= 10 * 6
    assert sorted(cols[rows == 0]) == list(range(10)) and sorted(cols[rows == 1]) == list(range(5))
    for r in range(2, 50):
        assert set(np.argsort(-exact[r], kind="stable")[:10]) <= set(cols[rows == r])


def test_leading_entries_hold_the_best_and_few_ties():
    rng = np.random.default_rng(5)
    for width, levels in ((3, 2), (400, 6), (5_000, 40), (5_000, 10**6)):
        scores = rng.integers(0, levels, width) / levels
        at = leading_entries(scores, 10, 0.0)
        assert set(np.argsort(-scores, kind="stable")[:10]) <= set(at) and (np.diff(at) > 0).all()
    assert list(leading_entries(np.zeros(5_000), 10, 0.1)) == list(range(10))
    assert list(leading_entries(np.array([-np.inf, 1.0, -np.inf]), 2, 0.1)) == [1]


def test_large_tables_send_few_copies_of_a_row():
    assert block_size(400, 4_000) == 1_024
    candidates, jobs = 240_000, 2_400_000
    size = block_size(candidates, jobs)
    assert candidates * -(-jobs // size) + jobs * -(-candidates // size) < 10 * (candidates + jobs)
