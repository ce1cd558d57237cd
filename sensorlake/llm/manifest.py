"""Merkle manifest of a dataset: one digest vouches for every row, and a short proof for a single one.

Leaves are digests of rows. Within each group three neighbours at a time become their common
digest until one is left, and the groups' digests become the root in the same way. A parent
keeps a copy of its hash state before each child. So a changed leaf is folded up to the root
by resuming the states on its way with the new digest and the siblings to its right only.

Trees are cut into subtrees of `BLOCK` nodes, which tasks work on side by side, so the size of
a group doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.windows import global_position, rank_in_group
from sensorlake.session import checkpoint_dir

FANOUT = 3
BLOCK = FANOUT ** 7  # nodes of one level that a task folds together
_PROOF = "array<struct<before string, after string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values in hex: each `-` if null, else its size in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Subtree:
    """One block of neighbouring nodes folded into their common ancestor, with every parent's hash states.

    A block that isn't its tree's only one is folded over all its levels, also where a level
    has a single node.
    """

    def __init__(self, digests: Sequence[str], alone: bool):
        self.levels, self.states = [list(digests)], []
        height = 0
        while len(self.levels[-1]) > 1 or (not alone and FANOUT ** height < BLOCK):
            nodes = self.levels[-1]
            self.states.append([midstates(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
            self.levels.append([states[-1].hexdigest() for states in self.states[-1]])
            height += 1
        self.top = self.levels[-1][0]

    def proof(self, leaf: int) -> list[tuple[str, str]]:
        """Siblings before and after the leaf and each of its ancestors, concatenated."""
        steps = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FANOUT
            steps.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1:first + FANOUT])))
            leaf //= FANOUT
        return steps

    def fold(self, leaf: int, digest: str, proof: list[tuple[str, str]]) -> str:
        """What the subtree's top becomes with `digest` in the leaf's place."""
        for parents, (_, after) in zip(self.states, proof):
            digest = resume(parents[leaf // FANOUT][leaf % FANOUT], digest, after)
            leaf //= FANOUT
        return digest


def midstates(children: Iterable[str]) -> list:
    """A hash state before each child and one after the last."""
    states = [hashlib.sha256()]
    for child in children:
        states.append(states[-1].copy())
        states[-1].update(child.encode())
    return states


def resume(state, digest: str, after: str) -> str:
    state = state.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of one subtree next to each other in one task, in the order of their places."""
    keyed = rows.withColumn("block", F.expr(f"pos div {BLOCK}"))
    return keyed.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, list[dict]]]:
    """Tree, block and rows of one subtree at a time."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["tree"], row["block"]) != key:
                if rows:
                    yield *key, rows
                key, rows = (row["tree"], row["block"]), []
            rows.append(row)
    if rows:
        yield *key, rows


def _subtree(block: int, rows: list[dict]) -> Subtree:
    return Subtree([r["digest"] for r in rows], alone=block == 0 and len(rows) < BLOCK)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every tree (tree, pos, digest), then one node per block of them, up to one per tree."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, block, rows in _runs(batches):
            yield pa.RecordBatch.from_pylist([{"tree": tree, "pos": block, "digest": _subtree(block, rows).top}])

    levels = [nodes]
    while len(levels) == 1 or levels[-1].agg(F.max("pos")).first()[0]:
        rows = levels[-1].select("tree", "pos", "digest", F.col("pos").alias("place"))
        levels.append(_blocks(rows).mapInArrow(run, "tree string, pos long, digest string").checkpoint())
    return levels


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, pos, row, top, proof, folded): the proof of every node of the lowest level up to the root.

    `levels` come from `climb`, whose lowest nodes also have a struct `row` to pass on and a
    digest `new`, or null. What the root becomes with `new` in a node's place is `folded`.
    `tops` has every tree's (tree, pos, top, proof) with its own proof.
    """
    for nodes in levels[-2:0:-1]:
        tops = _prove(nodes.select("*", F.lit(None).cast("string").alias("new"), F.struct("pos").alias("row")), tops)
    return _prove(levels[0], tops)


def _prove(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of one level's nodes, given those of the nodes that stand for its blocks."""
    members = nodes.select("tree", "pos", F.col("pos").alias("place"), "digest", "new", "row",
                           F.lit(None).cast("string").alias("top"), F.lit(None).cast(_PROOF).alias("proof"))
    # The proof of a block travels ahead of its nodes.
    ahead = above.select("tree", (F.col("pos") * BLOCK).alias("pos"), F.lit(-1).cast("long").alias("place"),
                         "top", "proof")
    row_type = members.schema["row"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []
        for tree, block, (head, *rows) in _runs(_noting_types(batches, kinds)):
            subtree = _subtree(block, rows)
            above = [(step["before"], step["after"]) for step in head["proof"]]
            states = [midstates([before])[-1] for before, _ in above]
            proofs, folded = [], []
            for at, row in enumerate(rows):
                proofs.append(subtree.proof(at))
                digest = row["new"]
                if digest is not None:
                    digest = subtree.fold(at, digest, proofs[-1])
                    for state, (_, after) in zip(states, above):
                        digest = resume(state, digest, after)
                folded.append(digest)
                proofs[-1] += above
            sides = [pa.array([step[k] for proof in proofs for step in proof], pa.string()) for k in (0, 1)]
            steps = pa.StructArray.from_arrays(sides, names=["before", "after"])
            starts = pa.array([0, *accumulate(map(len, proofs))], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(rows)), pa.array([r["pos"] for r in rows]),
                 pa.array([r["row"] for r in rows], kinds[0]), pa.array([head["top"]] * len(rows)),
                 pa.ListArray.from_arrays(starts, steps), pa.array(folded, pa.string())],
                names=["tree", "pos", "row", "top", "proof", "folded"])

    return _blocks(members.unionByName(ahead, allowMissingColumns=True)).mapInArrow(
        run, f"tree string, pos long, row {row_type}, top string, proof {_PROOF}, folded string")


def _noting_types(batches: Iterable[pa.RecordBatch], kinds: list) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds.append(batch.schema.field("row").type)
        yield batch


def build_manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """(id_col, leaf, subroot, root, proof, folded_root) of every row.

    `leaves` has a digest `leaf` per row and, in `replacement`, one to put in its place, or null.
    Rows are ordered by id in each group; rows of equal ids by their digests. Groups are ordered
    by name, and rows without a group form the first one. `proof` holds the siblings before and
    after each node on the way up. `folded_root` is the root with the replacement; null without
    one. No rows give no manifest.
    """
    checkpoint_dir(leaves.sparkSession)
    # One letter ahead tells an empty name from none.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(F.col(id_col).alias("id"), tree.alias("tree"), F.col("leaf").alias("digest"),
                         F.col("replacement").alias("new"))
    ranked = rank_in_group(rows, ["tree"], ["id", "digest", "new"])
    groups = climb(ranked.select("tree", (F.col("rank") - 1).alias("pos"), "digest", "new",
                                 F.struct("id", "digest").alias("row")))
    placed = global_position(groups[-1].select("tree", "digest"), ["tree"])
    whole = climb(placed.select(F.lit("").alias("tree"), (F.col("pos") - 1).cast("long").alias("pos"), "digest",
                                F.lit(None).cast("string").alias("new"), F.struct("tree", "digest").alias("row")))
    root = F.lit(next((r.digest for r in whole[-1].collect()), None)).cast("string")
    tops = descend(whole, whole[-1].select("tree", "pos", root.alias("top"), F.array().cast(_PROOF).alias("proof")))
    tops = tops.select("row.tree", F.lit(0).cast("long").alias("pos"), F.col("row.digest").alias("top"), "proof")
    found = descend(groups, tops)
    return found.select(F.col("row.id").alias(id_col), F.col("row.digest").alias("leaf"), F.col("top").alias("subroot"),
                        root.alias("root"), "proof", F.col("folded").alias("folded_root"))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 in hex of all siblings of a proof, from the leaf up and from left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)
