"""Exact best matches between sparse unit vectors, without scoring every pair.

Equal vectors are searched once.  For each vector that asks, the best entries of
its terms' lists are scored first; the ``n``-th of these scores is one that any
other match must reach.  Terms whose largest possible parts together stay below
it are left out: a match must share one of the other terms.  The parts of those
are summed from their lists.  The ``n``-th of these sums raises the score to reach,
and only pairs that could still reach it with the terms left out are scored in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.io import broadcast_if_small, stored

SLACK = 2e-4  # matches this close to the n-th best are listed too, so that callers may round scores
LIST_SPLIT = 100_000  # entries of a term's list that one task joins


def distinct_vectors(units: DataFrame, id_col: str) -> DataFrame:
    """(id, vector, first): each vector as a map of its terms, and the smallest id with the same one."""
    packed = units.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("term", F.round("unit", 12).alias("unit")))).alias("parts")
    )
    same = Window.partitionBy("parts")
    return packed.withColumn("first", F.min(id_col).over(same)).select(id_col, "parts", "first")


def join_lists(asking: DataFrame, lists: DataFrame, split: int = LIST_SPLIT) -> DataFrame:
    """Equi-join on ``term``; the list of a common term is dealt to several tasks."""
    sizes = lists.groupBy("term").agg(F.ceil(F.count("*") / F.lit(split)).cast("int").alias("_parts"))
    dealt = lists.join(sizes, "term").withColumn("_part", F.pmod(F.xxhash64("found"), F.col("_parts")).cast("int")).drop("_parts")
    repeated = asking.join(sizes, "term").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return repeated.join(dealt, ["term", "_part"]).drop("_part")


def best_matches(asking: DataFrame, found: DataFrame, n: int, split: int = LIST_SPLIT) -> DataFrame:
    """(asking, found, cosine): for each id of ``asking``, all its best matches that can be among the first ``n``.

    Both sides have ``id``, ``term`` and ``unit`` (weights of unit vectors).
    Matches are ordered by cosine, then id; of equal ``found`` vectors only the
    first ``n`` ids can count.  Only positive cosines are listed.
    """
    own = stored(distinct_vectors(asking, "id"), "asking_vectors")
    other = stored(distinct_vectors(found, "id"), "found_vectors")
    profiles = own.where("id = first").select(F.col("id").alias("asking"), F.map_from_entries("parts").alias("vector"))
    targets = other.where("id = first").select(F.col("id").alias("found"), "parts")
    lists = stored(targets.select("found", F.inline("parts")), "term_lists")
    terms = profiles.select("asking", F.explode("vector").alias("term", "own"))

    def scored(pairs: DataFrame) -> DataFrame:
        part = lambda total, p: total + p["unit"] * F.coalesce(F.try_element_at("vector", p["term"]), F.lit(0.0))
        cosine = F.least(F.lit(1.0), F.aggregate("parts", F.lit(0.0), part))
        return pairs.join(profiles, "asking").join(targets, "found").select("asking", "found", cosine.alias("cosine"))

    strongest = Window.partitionBy("term").orderBy(F.desc("unit"), "found")
    heads = lists.withColumn("nth", F.row_number().over(strongest)).where(F.col("nth") <= n)
    first = scored(terms.join(heads, "term").select("asking", "found").distinct())
    by_score = Window.partitionBy("asking").orderBy(F.desc("cosine"), "found")
    reach = first.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") == n).select("asking", (F.col("cosine") - SLACK).alias("least"))

    # leave out a profile's weakest terms as long as all their parts together stay below the score to reach
    largest = heads.where("nth = 1").select("term", F.col("unit").alias("top"))
    weakest = Window.partitionBy("asking").orderBy(F.col("own") * F.col("top"), "term")
    needed = stored(
        terms.join(broadcast_if_small(stored(largest, "term_tops")), "term").join(reach, "asking", "left").fillna(0.0, ["least"])
        .withColumn("so_far", F.sum(F.col("own") * F.col("top")).over(weakest))
        .where(F.col("so_far") >= F.col("least"))
        .withColumn("left_out", F.min(F.col("so_far") - F.col("own") * F.col("top")).over(Window.partitionBy("asking")))
        .select("asking", "term", "own", "least", "left_out"),
        "asked_terms",
    )
    sums = stored(
        join_lists(needed, lists, split).groupBy("asking", "found").agg(
            F.sum(F.col("own") * F.col("unit")).alias("part"), F.first("least").alias("least"), F.first("left_out").alias("left_out")
        ).where(F.col("part") + F.col("left_out") >= F.col("least")),
        "part_scores",
    )
    by_part = Window.partitionBy("asking").orderBy(F.desc("part"), "found")
    reached = sums.withColumn("nth", F.row_number().over(by_part)).where(F.col("nth") == n).select("asking", (F.col("part") - SLACK).alias("reached"))
    close = sums.join(reached, "asking", "left").where(F.coalesce(F.col("part") + F.col("left_out") >= F.col("reached"), F.lit(True)))
    matches = scored(close.select("asking", "found")).where("cosine > 0")
    order = Window.partitionBy("first").orderBy("id")
    members = other.select("first", "id", F.row_number().over(order).alias("nth")).where(F.col("nth") <= n)
    best = (
        matches.join(members.select(F.col("first").alias("found"), F.col("id").alias("member")), "found")
        .select("asking", F.col("member").alias("found"), "cosine")
    )
    return own.select("id", F.col("first").alias("asking")).join(best, "asking").select(F.col("id").alias("asking"), "found", "cosine")
