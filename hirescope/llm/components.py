"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.io import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two id columns ``a`` and ``b`` (any order, repeats and
    self-links allowed).  Returns ``node, component`` for every id that has a
    link to another; ids without links are not listed.

    Alternates the "large star" and "small star" steps: every id hands its
    neighbours to the smallest one, until each component is one star around
    its smallest id.  The number of steps grows with the logarithm of the
    longest chain.  Each step is a grouped minimum (combined before the
    shuffle) and a join; its result is written, so no step repeats another.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # large star: larger neighbours move to the smallest neighbour
        large = (
            both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        large = stored(large, "links")
        # small star: smaller neighbours and the id itself move to the smallest one
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = stored(
            large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .distinct(),
            "links",
        )
        # a star forest: no id is both a centre and a member, and each member has one centre
        centres = small.select(F.col("v").alias("u"))
        crossed = small.join(centres, "u", "left_semi").isEmpty()
        if crossed and small.groupBy("u").count().where("count > 1").isEmpty():
            members = small.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return members.unionByName(small.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        edges = small
