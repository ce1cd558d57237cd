"""The Merkle manifest against a plain recursive one, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top digest, and the siblings of every node on its way up."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, at in enumerate(place):
            siblings[node] += nodes[at - at % 3:at] + nodes[at + 1:at - at % 3 + 3]
            place[node] = at // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


@pytest.mark.parametrize("block", [3, 9, 3 ** 7])
def test_manifest_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 2, "": 1, "a": 28, "b": 9, "ä": 10, "c": 3}
    rows = [(i * 100 + k, source, f"text {i} {k}" if k % 4 else None)
            for i, (source, n) in enumerate(sizes.items()) for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") % 3 > 0, manifest.row_digest("doc_id", "source", F.upper("text")))
    leaves = table.select("*", manifest.row_digest("doc_id", "source", "text").alias("leaf"), changed.alias("replacement"))
    found = {r.doc_id: r for r in manifest.build_manifest(leaves).collect()}
    assert len(found) == len(rows)

    def leaf(doc_id, source, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))

    def whole(changed=None):
        trees = [plain_tree([leaf(d, s, t.upper() if d == changed and t else t) for d, s, t in rows if s == source]) for source in order]
        root, upper = plain_tree([top for top, _ in trees])
        return root, trees, upper

    root, trees, upper = whole()
    for at, source in enumerate(order):
        top, siblings = trees[at]
        for (doc_id, _, text), own in zip([r for r in rows if r[1] == source], siblings):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root) == (leaf(doc_id, source, text), top, root)
            assert "".join(step.before + step.after for step in row.proof) == "".join(own + upper[at])
            if doc_id % 3 == 0:
                assert row.folded_root is None
            else:
                assert row.folded_root == whole(doc_id)[0]
                assert (row.folded_root == root) == (text is None)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "s", "x")] * 4 + [(None, "s", "y")], "doc_id long, source string, pos string")
    leaves = table.select("*", manifest.row_digest("doc_id", "pos").alias("leaf"), F.lit(None).cast("string").alias("replacement"))
    found = manifest.build_manifest(leaves).collect()
    top, _ = plain_tree([digest("-1:y")] + [digest("1:11:x")] * 4)
    assert [r.subroot for r in found] == [top] * 5 == [r.root for r in found]
    assert manifest.build_manifest(leaves.limit(0)).count() == 0


def test_proof_digest(spark):
    proofs = spark.createDataFrame([([("a", "b"), ("", "c")],), ([],)], "proof array<struct<before string, after string>>")
    assert [r[0] for r in proofs.select(manifest.proof_digest("proof")).collect()] == [digest("abc"), digest()]
