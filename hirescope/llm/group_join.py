"""Join rows with the figures of their group, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.io import stored

#: Groups with more rows than this are large, or those with over a millionth of all rows if that is more.
LARGE_ROWS = 500


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per key and the group's row count ``size``.

    Large groups are broadcast, so their rows stay where they are instead of
    meeting in one task.  At most a million groups can be large.  All others
    shuffle.  ``rows`` is read twice and should be a stored table.
    """
    groups = stored(groups, "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("size") > max(LARGE_ROWS, total // 1_000_000)))
    small = groups.where(F.col("size") <= max(LARGE_ROWS, total // 1_000_000))
    return rows.join(large, keys).unionByName(
        rows.join(large.select(*keys), keys, "left_anti").join(small, keys, how)
    )
