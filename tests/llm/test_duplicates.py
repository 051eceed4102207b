"""Exact, near and passage de-duplication against plain-Python versions."""

import hashlib
import random
import re

import pytest

from hirescope.llm import exact_dedup, group_join, near_dedup, suffix_dedup
from hirescope.llm.textblocks import hashed_words

SCHEMA = "doc_id long, text string, component string, spans int"


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: copies, near copies, periodic and empty texts, shared passages."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.randint(30, 120))) for _ in range(12)]
    rows = [None, "", " \t\n", "one", "One ", "a b", "ab " * 90, "ab " * 60, *base]
    for text in base:
        for _ in range(5):
            words = text.split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            rows.append(rng.choice([" ", "\n"]).join(words))
    rows += [base[0][:150] + "!" + base[1][-160:] + base[0][:150], base[2], base[2] + " "]
    return {10 * k - 50: text for k, text in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA).repartition(3)


def test_exact_groups(spark, texts, docs):
    groups = {}
    for k, t in texts.items():
        plain = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append((-len(t or ""), k))
    want = {(k, min(g)[1], len(g), k == min(g)[1], h) for h, g in groups.items() for _, k in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(spark, docs).collect()} == want


def test_slices_and_large_groups_change_nothing(spark, docs, monkeypatch):
    want = {tuple(r) for r in exact_dedup.duplicate_groups(spark, docs).collect()}
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 30)
    monkeypatch.setattr(group_join, "LARGE_ROWS", 2)
    assert {tuple(r) for r in exact_dedup.duplicate_groups(spark, docs).collect()} == want


def test_near_groups(spark, texts, docs):
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    want = {(k, len(sets[k]), label[k], label[k] == k) for k in sets}
    assert {tuple(r) for r in near_dedup.near_duplicates(spark, docs, width=4).collect()} == want


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 1])
def test_repeated_passages(spark, texts, docs, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    seen, want = set(), set()
    for k, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want.add((k, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.without_repeats(spark, docs).drop("kept_text").collect()
    assert {tuple(r) for r in got} == want


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(spark, none).count() == 0
    assert near_dedup.near_duplicates(spark, none).count() == 0
    assert suffix_dedup.without_repeats(spark, none).count() == 0


def test_words_of_a_very_long_text_hash_as_in_a_short_one():
    import numpy as np

    raw = np.frombuffer(b"some words " * 500_000, np.uint8)
    words, _ = hashed_words(raw, np.array([0, len(raw)]))
    few, _ = hashed_words(raw[:11], np.array([0, 11]))
    assert len(words) == 1_000_000 and (words.reshape(-1, 2) == few).all()
