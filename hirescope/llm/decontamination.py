"""Find benchmark passages in training documents.

Benchmark items and documents become word shingles.  A window of a document as
long as an item can only reach the wanted similarity if the shingles it shares
with the item weigh enough.  Each shared shingle adds its weight to a stretch of
window starts; running sums over these stretches give every start that can
reach it, also where the first or last words of a passage were changed.

Those windows get a SimHash fingerprint.  Fingerprints are indexed by their eight
8-bit blocks: two fingerprints at most ``RADIUS`` bits apart agree in some block
up to two bits, so looking up every block value within two bits finds all of
them.  Candidates are verified by the exact weighted similarity of the shingle
sets.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.text import let
from hirescope.io import read_table, stored

WIDTH = 5  # words in a shingle
SIMILARITY = 0.8
RADIUS = 23  # a window at similarity 0.8 is farther off about once in a million
BLOCK_ERRORS = 2  # RADIUS // 8: eight blocks cannot all have three wrong bits or more
WEIGHT_MASK = 255
#: Up to this many items the lookup tables (at most 300 short rows an item) are broadcast.
BROADCAST_ITEMS = 2_000
#: Likewise for stretches of window starts, of five numbers each.
BROADCAST_STRETCHES = 500_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("([\\p{L}\\p{N}]+)"), F.lit(1))


def _runs(word_array: Column, width: int, one: Callable[[Column], Column]) -> Column:
    """``one`` of every run of ``width`` words."""

    def every(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - width + 1)
        return F.when(F.size(w) >= width, F.transform(starts, lambda i: one(F.slice(w, i, width)))).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(word_array, every)


def run_hash(run: Column) -> Column:
    """Hash of a run of words, with the low byte free."""
    return F.xxhash64(run).bitwiseAND(F.lit(~WEIGHT_MASK))


def weighted_shingles(word_array: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; the low byte is the weight, the run's length in letters."""

    def one(run: Column) -> Column:
        letters = F.least(F.length(F.array_join(run, " ")), F.lit(WEIGHT_MASK)).cast("long")
        return let(run, run_hash).bitwiseOR(letters)

    return _runs(word_array, width, one)


def weight(shingles: Column) -> Column:
    """Total weight of a set of shingles."""
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND(F.lit(WEIGHT_MASK)))


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint: each bit is the weighted majority of that bit over the shingles.

    Two counters share one long, so 32 sums give all 64 majorities.
    """
    lanes = 1 | (1 << 32)

    def lane_sums(k: Column, sh: Column) -> Column:
        # the hash is scrambled once more, since its low byte holds the weight
        return F.aggregate(
            sh,
            F.lit(0).cast("long"),
            lambda total, x: total
            + F.call_function("shiftrightunsigned", F.xxhash64(x), k).bitwiseAND(F.lit(lanes))
            * x.bitwiseAND(F.lit(WEIGHT_MASK)),
        )

    def bits(total: Column, k: Column, half: Column) -> Column:
        low = F.when(total.bitwiseAND(F.lit(0xFFFFFFFF)) > half, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
        high = F.when(F.shiftrightunsigned(total, 32) > half, F.lit(1 << 32)).otherwise(F.lit(0).cast("long"))
        return F.call_function("shiftleft", low.bitwiseOR(high), k)

    def whole(sh: Column) -> Column:
        return let(
            (weight(sh) / 2),
            lambda half: F.aggregate(
                F.sequence(F.lit(0), F.lit(31)),
                F.lit(0).cast("long"),
                lambda found, k: found.bitwiseOR(let(lane_sums(k, sh), lambda total: bits(total, k, half))),
            ),
        )

    return let(shingles, whole)


def block(fingerprint: Column, k: Column) -> Column:
    """The ``k``-th 8-bit block of a fingerprint."""
    return F.call_function("shiftrightunsigned", fingerprint, k * 8).bitwiseAND(F.lit(255)).cast("int")


def benchmark_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Items with their shingle width, distinct shingles, window length and fingerprint.

    An item of fewer than ``WIDTH`` words is one shingle of all its words; an
    item without words is left out, since nothing can match it.
    """
    split = benchmark.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    wide = split.where(F.size("w") >= WIDTH).select(
        "item_id", F.lit(WIDTH).alias("width"), weighted_shingles(F.col("w"), WIDTH).alias("all")
    )
    for k in range(1, WIDTH):
        short = split.where(F.size("w") == k)
        wide = wide.unionByName(
            short.select("item_id", F.lit(k).alias("width"), weighted_shingles(F.col("w"), k).alias("all"))
        )
    return (
        wide.select("item_id", "width", F.size("all").alias("n"), F.array_distinct("all").alias("item_shingles"))
        .withColumn("item_print", simhash(F.col("item_shingles")))
        .withColumn("item_key", F.xxhash64("item_id", "n", "item_shingles"))
        .dropDuplicates(["item_key"])
    )


def promising_starts(shingled: DataFrame, keys: DataFrame) -> DataFrame:
    """(doc_id, text_key, n, first, last): all starts of windows of ``n`` shingles that share enough with some item.

    ``keys`` lists each item's shingles with their ``weight`` and the weight
    that a window must share, ``least``.  A shingle that a window holds twice
    counts twice here, so no start is missed.
    """
    last_start = F.greatest(F.lit(0), F.col("size") - F.col("n"))
    steps = F.array(
        F.struct(F.greatest(F.lit(0), F.col("at") - F.col("n") + 1).alias("first"), F.col("weight").alias("step")),
        F.struct((F.least(F.col("at"), last_start) + 1).alias("first"), (-F.col("weight")).alias("step")),
    )
    item = ["doc_id", "text_key", "item_key"]
    along = Window.partitionBy(*item).orderBy("first")
    return (
        shingled.select("doc_id", "text_key", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle"))
        .join(keys, "shingle")
        .select(*item, "n", "least", F.inline(steps))
        .groupBy(*item, "n", "least", "first")
        .agg(F.sum("step").alias("step"))
        .withColumn("shared", F.sum("step").over(along))
        .withColumn("last", F.lead("first").over(along) - 1)
        .where(F.col("shared") >= F.col("least"))
        .select("doc_id", "text_key", "n", "first", "last")
        .distinct()
    )


def cut_windows(shingles: Column, stretches: Column) -> Column:
    """The distinct windows (word_start, n, window) that start in any of the stretches."""
    starts = F.array_distinct(F.flatten(F.transform(stretches, lambda one: F.transform(
        F.sequence(one["first"], one["last"]), lambda at: F.struct(at.alias("word_start"), one["n"].alias("n"))
    ))))
    return let(shingles, lambda all_: F.transform(starts, lambda x: F.struct(
        x["word_start"].alias("word_start"), x["n"].alias("n"),
        F.array_distinct(F.slice(all_, x["word_start"] + 1, x["n"])).alias("window"),
    )))


def contaminated(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, or nearly so.

    Case, punctuation and white space do not count.  Null or empty texts match
    nothing, nor do rows without an id.  Of ids that have several texts, each
    text is searched, in both tables, and the best window counts; repeated rows
    change nothing.  Both tables may have any other columns.

    Returns one row per document and item: doc_id, item_id, similarity and
    word_start (first word of the best window).
    """
    items = stored(benchmark_items(benchmark, item_id_col, item_text_col), "benchmark_items")
    small = items.count() <= BROADCAST_ITEMS

    def lookup(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    least = F.floor(similarity * weight(F.col("item_shingles")))
    keys = items.select("width", "n", "item_key", least.alias("least"), F.explode("item_shingles").alias("whole")).select(
        "width", "n", "item_key", "least",
        F.col("whole").bitwiseAND(F.lit(~WEIGHT_MASK)).alias("shingle"), F.col("whole").bitwiseAND(F.lit(WEIGHT_MASK)).alias("weight"),
    )
    text = ["doc_id", "text_key"]
    found = None
    for row in items.select("width").distinct().collect():  # at most WIDTH values
        width = row["width"]
        shingled = texts.select(*text, _runs(words(F.col("text")), width, run_hash).alias("shingles"))
        stretches = stored(promising_starts(shingled, lookup(keys.where(F.col("width") == width).drop("width"))), "window_starts")
        of_text = stretches.groupBy(*text).agg(F.collect_list(F.struct("n", "first", "last")).alias("stretches"))
        if stretches.count() <= BROADCAST_STRETCHES:
            of_text = F.broadcast(of_text)
        windows = (
            texts.join(of_text, text)
            .select(*text, F.inline(cut_windows(weighted_shingles(words(F.col("text")), width), F.col("stretches"))))
            .withColumn("width", F.lit(width))
        )
        found = windows if found is None else found.unionByName(windows)
    if found is None:
        return texts.join(items, F.lit(False)).select(
            "doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).alias("word_start")
        )
    prints = stored(found.withColumn("window_print", simhash(F.col("window"))), "benchmark_windows")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(7)))
    values = F.explode(F.sequence(F.lit(0), F.lit(255)))
    near = (
        items.withColumn("block", blocks)
        .withColumn("value", values)
        .where(F.bit_count(F.col("value").bitwiseXOR(block(F.col("item_print"), F.col("block")))) <= BLOCK_ERRORS)
        .select("width", "n", "block", "value", "item_key", "item_print")
    )
    window = [*text, "width", "n", "word_start"]
    candidates = (
        prints.select(*window, "window_print", blocks.alias("block"))
        .withColumn("value", block(F.col("window_print"), F.col("block")))
        .join(lookup(near), ["width", "n", "block", "value"])
        .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*window, "item_key")
        .distinct()
    )
    shared = weight(F.array_intersect("window", "item_shingles"))
    return (
        candidates.join(prints.dropDuplicates(window), window)
        .join(lookup(items.select("item_key", "item_id", "item_shingles")), "item_key")
        .select("doc_id", "item_id", "word_start", shared.alias("both"), (weight(F.col("window")) + weight(F.col("item_shingles"))).alias("sum"))
        .withColumn("similarity", F.col("both") / (F.col("sum") - F.col("both")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("word_start")).alias("less"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.less")).alias("word_start"))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark table."""
    return contaminated(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
