"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from hirescope.llm import ranked_search


def brute_force(texts, items, top):
    terms = {k: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t in texts.items()}
    n_docs, n_terms = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    df = Counter(t for own in terms.values() for t in set(own))
    rows = set()
    for item, text in items:
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for k, own in terms.items():
            tf, m = Counter(own), 50 + 50 * len(own) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in asked if tf[t]
            )
            if score:
                scores.append((-score, k))
        rows |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize("opened", [ranked_search.OPENED, 3])
def test_best_documents(spark, monkeypatch, opened):
    monkeypatch.setattr(ranked_search, "OPENED", opened)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 3_000)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abÉé漢7") for _ in range(rng.randint(1, 3)))
    texts = [None, "", " .!", "Ab aB ab", *(rng.choice([" ", "-"]).join(word() for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(120))]
    texts += [texts[20]] * 30  # ties
    table = dict(enumerate(texts, -5))
    docs = spark.createDataFrame([(k, t, 1) for k, t in table.items()], "doc_id long, text string, item_id int").repartition(3)
    items = [(1, texts[20]), (2, "ab AB é"), (3, None), (4, "absent words"), (5, " ".join(t or "" for t in texts[:60]))]
    index, n_docs = ranked_search.search_index(spark, docs)
    asked = spark.createDataFrame([*items, items[0], (None, "ab")], "item_id long, text string")
    got = ranked_search.ranked_documents(spark, index, n_docs, asked, top=10)
    assert {tuple(r) for r in got.collect()} == brute_force(table, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        assert ranked_search.ranked_documents(spark, *ranked_search.search_index(spark, d), i).count() == 0
