"""Near-duplicate groups by SuperMinHash signatures, banding and verification.

1. One Python pass turns each text into its set of word shingles and a
   SuperMinHash signature: every shingle carries one pseudo-random permutation
   of the signature's places, so its ranks are correlated and the estimate
   varies less than with independent hashes; a text stops as soon as every
   place is taken.
2. Texts with identical shingle sets become one class before anything else.
3. Bands of the signature put similar classes into common buckets.  A bucket
   is never expanded into all its pairs: members are compared with a centre,
   and only members that remain apart are compared further.
4. Every link is confirmed on the full shingle sets, then links become
   connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import broadcast_if_small, read_table, ship_package, stored
from hirescope.llm.components import connected_components
from hirescope.llm.textblocks import BASE, hashed_words, identified, mix, row_blocks, shingle_hashes, text_bytes

PLACES = 128  # length of a signature, a power of two
BAND_ROWS = 4  # 32 bands: a pair at similarity 0.8 misses all of them once in 20 million
GROUP_ROWS = 2_000  # members that one task compares with one copy of a centre
BLOCK_ROWS = 256  # texts in a block when whole groups are compared

_UNSET = np.uint64(2**64 - 1)
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def distinct_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and their row offsets."""
    words, word_offsets = hashed_words(data, offsets)
    shingles, at = shingle_hashes(words, word_offsets, width)
    sets = [np.unique(shingles[lo:hi]) for lo, hi in zip(at[:-1], at[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else shingles, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def super_minhash(shingles: np.ndarray, offsets: np.ndarray, places: int = PLACES) -> np.ndarray:
    """Signatures (rows x places) of many shingle sets at once.

    In round ``j`` each shingle of an unfinished row offers the value
    ``j + u`` (``u`` uniform) to the place that its permutation holds at ``j``.
    Values of later rounds are larger, so a row is finished once all its places
    are taken.  Empty rows keep the unset value everywhere.
    """
    n = len(offsets) - 1
    signature = np.full(n * places, _UNSET, np.uint64)
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    h = shingles
    start = (h & np.uint64(places - 1)).astype(np.int64)
    stride = ((h >> np.uint64(20)) & np.uint64(places - 1)).astype(np.int64) | 1
    shift = np.uint64(places.bit_length())
    for j in range(places):
        place = (start + j * stride) & (places - 1)
        value = (mix(h + np.uint64((j + 1) * BASE % 2**64)) >> shift) | np.uint64(j << (64 - int(shift)))
        np.minimum.at(signature, row * places + place, value)
        open_rows = (signature.reshape(n, places) == _UNSET).any(axis=1)
        active = open_rows[row]
        if not active.all():
            row, h, start, stride = row[active], h[active], start[active], stride[active]
        if not len(h):
            break
    return signature.reshape(n, places)


def band_keys(signature: np.ndarray, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal places (and the same band)."""
    n, places = signature.shape
    bands = signature.reshape(n, places // band_rows, band_rows)
    key = np.zeros(bands.shape[:2], np.uint64)
    for k in range(band_rows):
        key = mix(key + bands[:, :, k] + np.uint64(k + 1))
    return mix(key + np.arange(key.shape[1], dtype=np.uint64)[None, :])


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id")
            for lo, hi in row_blocks(offsets):
                part = data[offsets[lo] : offsets[hi]]
                shingles, at = distinct_sets(part, offsets[lo : hi + 1] - offsets[lo], width)
                sizes = np.diff(at)
                sums = []
                for salt in (1, 2):
                    total = np.zeros(len(shingles) + 1, np.uint64)
                    np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
                    sums.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
                keys = band_keys(super_minhash(shingles, at)).view(np.int64)
                has = sizes > 0
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(has * keys.shape[1])]).astype(np.int32)),
                    pa.array(keys[has].ravel()),
                )
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]), bands],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _confirm(width: int, percent: int):
    """Compare each row with the centre that precedes it in its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_id = np.zeros(0, np.uint64), None
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            centres = batch.column("centre").to_numpy()
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for lo, hi in row_blocks(offsets):
                part = data[offsets[lo] : offsets[hi]]
                shingles, at = distinct_sets(part, offsets[lo : hi + 1] - offsets[lo], width)
                for k in range(lo, hi):
                    own = shingles[at[k - lo] : at[k - lo + 1]]
                    if ids[k] == centres[k]:
                        centre, centre_id = own, ids[k]
                        continue
                    assert centre_id == centres[k]
                    both = np.searchsorted(centre, own)
                    shared = int((centre[np.minimum(both, len(centre) - 1)] == own).sum()) if len(centre) else 0
                    if shared and 100 * shared >= percent * (len(own) + len(centre) - shared):
                        found.append(k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found], pa.int64()), pa.array(centres[found], pa.int64())], ["a", "b"]
            )

    return run


def confirmed_links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(doc_id, centre)`` whose full shingle sets are similar enough.

    Each text travels once to every centre that it is compared with.  A centre
    with many members is copied to several tasks, so that none gets more than
    ``GROUP_ROWS`` members or so, and a task holds one centre at a time.
    """
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    asked = (
        pairs.join(sizes, "centre")
        .select("doc_id", "centre", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"))
        .unionByName(
            sizes.select(
                F.col("centre").alias("doc_id"), "centre",
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            )
        )
    )
    return (
        docs.join(broadcast_if_small(stored(asked, "asked")), "doc_id")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre"))
        .select("doc_id", "centre", "text")
        .mapInArrow(_confirm(width, percent), "a long, b long")
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``width`` words counts as one shingle; a null, empty
    or blank text has none and is linked with nothing.  Groups are connected
    components of the links.  Rows without an id are left out, and
    repeated rows each get a result; other columns are ignored.

    Returns one row per document: doc_id, n_shingles, component_id (smallest id
    reachable, itself included), kept (doc_id = component_id).
    """
    ship_package(spark)
    texts = identified(docs, id_col, text_col)
    signed = stored(texts.mapInArrow(_sign(width), _SIGNATURE_SCHEMA), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classed = stored(signed.drop("bands").join(classes, same, "left"), "classes")
    heads = classed.where("doc_id = class_id").select("doc_id")
    members = stored(
        signed.join(heads, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("key")), "buckets"
    )
    crowded = with_centres(members)
    pairs = stored(crowded.where("doc_id != centre").select("doc_id", "centre").distinct(), "pairs")
    links = stored(confirmed_links(texts, pairs, width, percent), "links")
    groups = connected_components(links)
    groups = stored(groups, "groups")
    more = stored(remaining_links(texts, crowded, groups, width, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (
        classed.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def with_centres(members: DataFrame) -> DataFrame:
    """Members of shared buckets with the bucket's centre.

    Copies of one text differ from each other about twice as much as from the
    original, so a good centre saves most of the later work.  The original
    shares the most buckets with the others: a text's weight is the number of
    texts in all its buckets, and the heaviest member is the centre.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "key"), "buckets")
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    weighed = stored(shared.join(weights, "doc_id").select("key", "doc_id", "weight"), "buckets")
    centres = weighed.groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("less"))).alias("top"))
    return stored(weighed.join(centres.select("key", (-F.col("top.less")).alias("centre")), "key").drop("weight"), "buckets")


def links_between(
    sets: list[np.ndarray], components: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs among a few hundred sets, one for any two components.

    The overlap of all pairs is a product of the 0/1 matrix of shared shingles,
    taken a slice of shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    values, back, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    rank = np.cumsum(times > 1) - 1  # only shingles that two sets share can add to an overlap
    shared = np.flatnonzero(times[back] > 1)
    column, member = rank[back[shared]], member[shared]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4_096):
        begin, end = np.searchsorted(column, [lo, lo + 4_096])
        part = np.zeros((len(sets), 4_096), np.float32)
        part[member[begin:end], column[begin:end] - lo] = 1
        overlap += part @ part.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = (overlap > 0) & (100 * overlap.astype(np.int64) >= percent * union.astype(np.int64))
    a, b = np.nonzero(linked & (components[:, None] < components[None, :]))
    _, first = np.unique(np.stack([components[a], components[b]]), axis=1, return_index=True)
    return a[first], b[first]


def _compare(width: int, percent: int):
    """Links between the texts of each pair of blocks; rows come sorted by pair of blocks."""

    def links(group: list[tuple]) -> pa.RecordBatch:
        ids, components, sets = (np.array([g[k] for g in group]) if k < 2 else [g[k] for g in group] for k in range(3))
        a, b = links_between(sets, components, percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, group = None, []
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("centre", "lo", "hi")), strict=True))
            ids, components = batch.column("doc_id").to_pylist(), batch.column("component").to_pylist()
            for lo, hi in row_blocks(offsets):
                shingles, at = distinct_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], width)
                for k in range(lo, hi):
                    if keys[k] != open_key:
                        if len(group) > 1:
                            yield links(group)
                        open_key, group = keys[k], []
                    group.append((ids[k], components[k], shingles[at[k - lo] : at[k - lo + 1]]))
        if len(group) > 1:
            yield links(group)

    return run


def remaining_links(docs: DataFrame, crowded: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts that share a bucket but are still in different groups.

    Texts whose buckets have one centre are compared block against block inside
    the tasks, so only links come out, never the pairs that were compared.
    """
    labelled = crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "centre", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    apart = stored(
        labelled.join(mixed.select("key"), "key").select("centre", "doc_id", "component").distinct(), "apart"
    )
    blocks = apart.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    routed = (
        apart.join(blocks, "centre")
        .select("centre", "doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select("centre", "doc_id", "component", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    )
    return (
        docs.join(broadcast_if_small(stored(routed, "asked")), "doc_id")
        .repartition("centre", "lo", "hi")
        .sortWithinPartitions("centre", "lo", "hi")
        .select("centre", "lo", "hi", "doc_id", "component", "text")
        .mapInArrow(_compare(width, percent), "a long, b long")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents, on four-word shingles, one row per document."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"), width=4)
