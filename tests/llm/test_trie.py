"""The conversation trie against a plain one in Python; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from sensorlake.llm import trie


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(chats):
        for depth in range(len(chats[conv_id]) + 1):
            members[tuple(chats[conv_id][:depth])].append(conv_id)
        ends[tuple(chats[conv_id])].append(str(conv_id))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *totals[n],
             hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n in members}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(trie, "_RUN", 7)
    rng = np.random.default_rng(6)
    chats = {i: [("user" if k % 2 else "bot", " ".join(rng.choice(["yes", "no"], rng.integers(0, 3)))) for k in range(rng.integers(0, 6))]
             for i in range(0, 240, 2)}
    chats[7] = [("user", f"step {k}") for k in range(60)]  # one long chain
    chats[9] = chats[7][:30] + [("user", "no")]
    rows = [(i, k, role, text or None) for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    assert {tuple(r) for r in trie.conversation_trie(table, ids).collect()} == plain_trie(chats)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, 1, "user", "x"), (2, 5, "", ""), (3, 2, "user", "b"), (3, 1, "user", "a a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {1: [("", "")] * 2, 2: [("", "")], 3: [("user", "a a"), ("user", "b")]}
    assert {tuple(r) for r in trie.conversation_trie(table).collect()} == plain_trie(chats)
    assert trie.conversation_trie(table.limit(0)).count() == 0


def test_subtree_totals_of_a_random_forest(spark):
    rng = np.random.default_rng(2)
    parent = [None, None] + [int(rng.integers(max(0, i - 3), i)) for i in range(2, 300)]
    weight = rng.integers(0, 9, 300).tolist()
    total = list(weight)
    for i in range(299, 1, -1):
        total[parent[i]] += total[i]
    nodes = spark.createDataFrame(list(zip(range(300), parent, weight)), "id long, parent long, w long")
    assert dict(map(tuple, trie.subtree_totals(nodes, ["w"]).collect())) == dict(enumerate(total))


def test_digest_of_a_group_longer_than_a_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = spark.range(100).selectExpr("id % 3 % 2 as k", "id")
        found = {r.k: r.d for r in trie.joined_digests(rows, ["k"], "id", "d").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: hashlib.sha256(",".join(str(i) for i in range(100) if i % 3 % 2 == k).encode()).hexdigest() for k in (0, 1)}
