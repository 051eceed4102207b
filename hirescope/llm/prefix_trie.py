"""Statistics of the prefix tree of conversations, with balanced totals over subtrees.

Conversations that start with the same turns share a node for each of these
turns.  A node is named by its smallest member and its depth.  A conversation
that names a node also names all nodes below it on its own way, so the way from
the root to a node passes few names, kept as runs.

Subtree totals come from a centroid decomposition.  The centroid of a component
is its deepest node that has over half of the component below it.  What lies
below the centroid is summed once and added to the nodes from there up to the
component's top; then the centroid is taken out, and the parts that are left are
components of at most half the size.  Large components are split by Spark, all at
once; each small one is finished within a task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import ship_package, stored

TASK_WEIGHT = 100_000  # turns of conversations in a component that one task finishes
HOT_SHARE = 2_000  # a node with more than one in so many rows is joined by broadcasting
ID_RANGE = 65_536  # conversation ids joined into one text at a time

NODE = ["conv_id", "depth"]
SUMS = ["n_leaves", "saved_tokens"]


def visited_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and node on its way, the root included.

    Has conv_id, depth, length (of the conversation), node (a hash of all turns
    so far), chars (of the last turn's text).
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # exact sums of hashes depend on all turns so far, and on their order through the depth
    parts = [F.sum(F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(20,0)")).over(so_far) for seed in (1, 2)]
    steps = clean.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.unhex(F.md5(F.concat_ws(",", "depth", *parts).cast("binary"))).alias("node"), F.length("text").alias("chars")
    )
    ids = clean.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit(b"").alias("node"), F.lit(0).alias("chars"))
    return steps.unionByName(roots).withColumn("length", F.max("depth").over(Window.partitionBy("conv_id")))


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join stored groups to their rows; the few largest are broadcast, so that no task gets all rows of one."""
    limit = rows.count() // HOT_SHARE
    hot = F.broadcast(groups.where(F.col(size) > limit))  # at most HOT_SHARE groups are that large
    rest = rows.join(hot, key, "left_anti").join(groups.where(F.col(size) <= limit), key)
    return rows.join(hot, key).unionByName(rest)


def name_at(way: Column, depth: Column) -> Column:
    """Name of the node at a depth of a way, given as runs of (first depth, name)."""
    return F.element_at(F.filter(way, lambda run: run["first"] <= depth), -1)["name"]


def split_components(nodes: DataFrame) -> DataFrame:
    """One round for large components: add up below each centroid, and take it out.

    Nodes come back with the totals found so far and their new components; a
    centroid has none (null).  There are few large components, so what is known
    of each is broadcast.
    """
    top = ["top_name", "top_depth"]
    whole = F.broadcast(nodes.groupBy(*top).agg(F.max("weight").alias("whole")))
    middle = stored(
        nodes.join(whole, top).where("2 * weight > whole").groupBy(*top)
        .agg(F.max_by(F.struct("conv_id", "depth", "weight", "way"), "depth").alias("centre")),
        "trie_centres",
    )
    placed = nodes.join(F.broadcast(middle), top)
    here, centre = F.col("depth"), F.col("centre")
    below = (here >= centre["depth"]) & (name_at(F.col("way"), centre["depth"]) == centre["conv_id"])
    above = (here <= centre["depth"]) & (name_at(centre["way"], here) == F.col("conv_id"))
    sums = placed.where(below).groupBy(*top).agg(*(F.sum(f"own_{s}").alias(f"add_{s}") for s in SUMS))
    found = placed.join(F.broadcast(stored(sums, "trie_sums")), top)
    is_centre = above & below
    return found.select(
        *NODE, "parent_conv_id", "way", *(f"own_{s}" for s in SUMS),
        *(F.when(above, F.col(s) + F.col(f"add_{s}")).otherwise(F.col(s)).alias(s) for s in SUMS),
        F.when(above, F.col("weight") - centre["weight"]).otherwise(F.col("weight")).alias("weight"),
        F.when(is_centre, None).when(below, name_at(F.col("way"), centre["depth"] + 1)).otherwise(F.col("top_name")).alias("top_name"),
        F.when(is_centre, None).when(below, centre["depth"] + 1).otherwise(F.col("top_depth")).alias("top_depth"),
    )


def add_up(nodes: list[tuple], tops: list[int], parent: list[int], weight: list[int], own: list[tuple], total: list[list]) -> None:
    """Finish whole components: the same steps as ``split_components``, one component after the other."""
    children = defaultdict(list)
    for k, p in enumerate(parent):
        if p >= 0:
            children[p].append(k)
    gone = [False] * len(nodes)
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        centre, whole = top, weight[top]
        while (heavy := next((k for k in children[centre] if not gone[k] and 2 * weight[k] > whole), None)) is not None:
            centre = heavy
        below, sums = [centre], [0] * len(SUMS)
        for k in below:
            below.extend(c for c in children[k] if not gone[c])
            sums = [a + b for a, b in zip(sums, own[k], strict=True)]
        taken, k = weight[centre], centre
        while True:
            total[k] = [a + b for a, b in zip(total[k], sums, strict=True)]
            weight[k] -= taken
            if k == top:
                break
            k = parent[k]
        gone[centre] = True
        open_tops.extend(k for k in children[centre] if not gone[k])
        if centre != top:
            open_tops.append(top)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of components that come one after the other; the last of a batch waits for the next batch."""
    names = [*NODE, "parent_conv_id", "weight", *SUMS, *(f"own_{s}" for s in SUMS), "top_name", "top_depth"]

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        at = {row[:2]: k for k, row in enumerate(rows)}
        tops = [k for k, row in enumerate(rows) if row[:2] == row[-2:]]
        is_top = set(tops)
        parent = [-1 if k in is_top else at[row[2], row[1] - 1] for k, row in enumerate(rows)]
        total = [list(row[4:6]) for row in rows]
        add_up(rows, tops, parent, [row[3] for row in rows], [row[6:8] for row in rows], total)
        columns = [[row[0] for row in rows], [row[1] for row in rows], *([t[k] for t in total] for k in range(len(SUMS)))]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*NODE, *SUMS])

    waiting: list[tuple] = []
    for batch in batches:
        rows = waiting + list(zip(*(batch.column(n).to_pylist() for n in names), strict=True))
        cut = len(rows)
        while cut and rows[cut - 1][-2:] == rows[-1][-2:]:
            cut -= 1
        waiting = rows[cut:]
        if cut:
            yield finished(rows[:cut])
    if waiting:
        yield finished(waiting)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` summed over each node's subtree.

    ``nodes`` has conv_id, depth, parent_conv_id, way, weight (of the subtree)
    and the node's own values as ``own_`` columns.
    """
    start = nodes.select(
        *NODE, "parent_conv_id", "way", "weight", *(f"own_{s}" for s in SUMS), *(F.lit(0).cast("long").alias(s) for s in SUMS),
        F.col("way")[0]["name"].alias("top_name"), F.lit(0).alias("top_depth"),
    )
    found, small, large = [], [], stored(start, "trie_nodes")
    while True:
        # weights of components add up to no more than all turns, so few are large
        heavy = stored(
            large.where("top_name is not null").groupBy("top_name", "top_depth").agg(F.max("weight").alias("w")).where(F.col("w") > TASK_WEIGHT).drop("w"),
            "trie_heavy",
        )
        found.append(large.where("top_name is null").select(*NODE, *SUMS))
        small.append(large.where("top_name is not null").join(F.broadcast(heavy), ["top_name", "top_depth"], "left_anti"))
        if heavy.isEmpty():
            break
        large = stored(split_components(large.join(F.broadcast(heavy), ["top_name", "top_depth"])), "trie_nodes")
    rest = reduce(DataFrame.unionByName, small).drop("way")
    by_component = rest.repartition("top_name", "top_depth").sortWithinPartitions("top_name", "top_depth")
    found.append(by_component.mapInArrow(_finish, "conv_id long, depth int, n_leaves long, saved_tokens long"))
    return reduce(DataFrame.unionByName, found)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's texts, which come in order and are never held together."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int32()), pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"]
        )

    for batch in batches:
        for conv_id, depth, ids in zip(*(batch.column(n).to_pylist() for n in (*NODE, "ids")), strict=True):
            if node != (conv_id, depth):
                if node:
                    yield row()
                node, digest = (conv_id, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node:
        yield row()


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``turns`` has conv_id, turn, role and text; turns are taken in order of
    ``turn`` (null first), then role and text, and repeated rows are repeated
    turns.  Null roles and texts count as empty.  ``conversations`` may list ids
    of conversations without turns, which only the root holds.  Rows without a
    conversation id are left out, other columns are ignored, and without any
    conversation the result is empty.

    Returns conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (nodes without children in
    the subtree), saved_tokens (characters of last turns that sharing saves in
    the subtree) and ends_sha256 (of the ids of members that end here, in order,
    with commas between).
    """
    ship_package(spark)
    visits = stored(visited_nodes(turns, conversations), "trie_visits")
    groups = stored(
        visits.groupBy("node").agg(
            F.min("conv_id").alias("name"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
        ),
        "trie_groups",
    )
    named = stored(with_groups(visits, groups, "node", "n_convs").drop("node"), "trie_names")
    ways = (
        named.groupBy("conv_id", "name").agg(F.min("depth").alias("first")).groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "name"))).alias("way"))
    )
    own = named.where("conv_id = name").join(ways, "conv_id").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, name_at(F.col("way"), F.col("depth") - 1))
    )
    nodes = stored(own.select(*NODE, "parent_conv_id", "way", "n_convs", "weight", "chars"), "trie_nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumn("own_n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("own_saved_tokens", (F.col("n_convs") - 1) * F.col("chars")),
        "trie_nodes",
    )
    ends = (
        named.where("depth = length").groupBy(F.col("name").alias("end_name"), "depth", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .withColumnRenamed("end_name", "conv_id")
        .repartition(*NODE).sortWithinPartitions(*NODE, "range")
        .select(*NODE, "ids")
        .mapInArrow(_digests, "conv_id long, depth int, ends_sha256 string")
    )
    return (
        nodes.join(subtree_totals(nodes), NODE).join(ends, NODE, "left")
        .select(
            "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", *SUMS,
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
