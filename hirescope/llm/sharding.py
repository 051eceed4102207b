"""Deal documents out to shards by descending a weighted tree of regions, racks and shards.

At each level a document draws a number for every child of the node it has
reached: an exponential arrival time, from a hash of the document's key and the
child's name, divided by the child's weight.  The earliest child is next.  A
child's draw depends on no other child, so when a weight changes, documents only
move into or out of the subtree that changed.  A shard that joins opens a region
of its own: it draws documents from everywhere, and none move between others.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import read_table, stored

REGIONS, RACKS, SHARDS = 4, 2, 5  # regions, racks in each, shards in each rack: 40 shards
LEVELS = 3
ROW_BYTES = 16  # what a row takes besides its text

#: A shard's place in the tree and its weight.
Tree = dict[int, tuple[str, str, float]]


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> Tree:
    """Shards 0, 1, 2 ... of weight 1, dealt to racks and regions in order."""
    return {
        k: (f"region {k // (racks * shards)}", f"rack {k // shards}", 1.0) for k in range(regions * racks * shards)
    }


def with_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    new = max(tree, default=-1) + 1
    return tree | {new: (f"own region of {new}", f"own rack of {new}", weight)}


def chosen_shard(key: Column, tree: Tree) -> Column:
    """The shard of a key: one weighted draw among the children of each node on the way down."""
    weights: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for shard, (region, rack, weight) in tree.items():
        if weight > 0:
            weights[""][region] += weight
            weights[region][f"{region}/{rack}"] += weight
            weights[f"{region}/{rack}"][str(shard)] += weight
    children = F.create_map(*(
        part
        for node, below in weights.items()
        for part in (F.lit(node), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in below.items())))
    ))

    def arrival(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) * F.lit(2.0**-53)
        return F.struct((-F.log(even) / child["weight"]).alias("time"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(children, node), arrival))["name"]
    return node.cast("int")


def place_documents(docs: DataFrame, tree: Tree | None = None) -> DataFrame:
    """The shard of every document, its slot there, and its shard if one more joined.

    The document's id decides; a row without an id goes by its text.  Equal rows
    each get a slot.  A null text counts as empty.  Other columns are ignored,
    and an empty table gives an empty result.

    Returns doc_id, size (bytes of the text and ``ROW_BYTES``), text_crc32, law,
    shard, slot (0, 1, 2 ... in each shard) and grown_shard.
    """
    tree = even_tree() if tree is None else tree
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            chosen_shard(key, tree).alias("shard"),
            chosen_shard(key, with_shard(tree)).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "placed_documents",
    )
    # slots follow on from part to part, so no task sees a whole shard
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("shard", "part").orderBy("place")
    return placed.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("before") + F.row_number().over(within) - 1).alias("slot"),
        "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, tree: Tree | None = None) -> None:
    """Write whole documents as Parquet, one folder per shard, without a shuffle."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    docs.withColumn("shard", chosen_shard(key, even_tree() if tree is None else tree)).write.partitionBy("shard").parquet(path)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards, and where they would be in 41."""
    return place_documents(read_table(spark, data_dir, "documents"))
