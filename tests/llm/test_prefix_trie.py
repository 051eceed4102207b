"""Prefix tree statistics against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from hirescope.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(turns, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(str(c) for c in sorted(c for c in own if len(talks[c]) == len(node)))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(bool(m) and m[:-1] == node for m in members),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("task_weight", [prefix_trie.TASK_WEIGHT, 12])
def test_nodes_of_the_tree(spark, monkeypatch, task_weight):
    monkeypatch.setattr(prefix_trie, "TASK_WEIGHT", task_weight)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    rng = random.Random(6)  # conversations made up for the test
    turns = [(c * 3 - 20, t, rng.choice(["user", None]), rng.choice(["a", "é漢", ""]), "x") for c in range(60) for t in range(rng.randint(1, 5))]
    turns += [(500 + c, t, "user", f"turn {t}", "x") for c in range(3) for t in range(25 + c)]  # a long chain
    turns += [turns[0], (7, None, None, None, "x"), (None, 1, "user", "a", "x")]
    table = spark.createDataFrame(turns, SCHEMA).repartition(3)
    silent = spark.createDataFrame([(-900,), (900,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark, table, silent).collect()
    want = brute_force(turns, [-900, 900])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0
