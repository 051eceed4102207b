"""Sharding: balance, slots, and which documents move when the tree changes."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirescope.llm import sharding


def test_every_row_has_a_slot_and_only_the_new_shard_takes_rows(spark):
    texts = [None, "", "é", "é", "x" * 5_000] * 800
    rows = [(k if k else None, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], rows[7]], "doc_id long, text string, shard string").repartition(5)
    placed = sharding.place_documents(docs).collect()
    assert len(placed) == 4_002
    slots = defaultdict(list)
    for r in placed:
        text = (texts[r.doc_id or 0] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 50 < min(map(len, slots.values())) and max(map(len, slots.values())) < 150
    assert 50 < sum(r.grown_shard == 40 for r in placed) < 150
    assert sharding.place_documents(docs.limit(0)).count() == 0


def test_documents_move_only_through_the_changed_subtree(spark):
    tree = sharding.even_tree()
    heavier = tree | {7: (*tree[7][:2], 3.0)}
    keys = spark.range(20_000).select(sharding.chosen_shard(F.col("id"), tree).alias("a"), sharding.chosen_shard(F.col("id"), heavier).alias("b"))
    moved = keys.where("a != b").collect()
    # shard 7 is in rack 1 of region 0: what moves goes into that region, rack or shard
    assert moved and all(r.b < 10 for r in moved)
    assert all(5 <= r.b < 10 for r in moved if r.a < 10) and all(r.b == 7 for r in moved if 5 <= r.a < 10)
    assert Counter(r.b for r in keys.collect())[7] > 1_000


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(200)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    placed = sharding.place_documents(docs).select("doc_id", "shard")
    assert written.count() == 200 and written.join(placed, ["doc_id", "shard"]).count() == 200
