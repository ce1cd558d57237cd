"""Prefix trie of conversations: which beginnings they share, and what each subtree holds.

A rolling hash over the turns names every beginning, so nodes come from a grouping instead of
walking a tree. Totals of subtrees come from parallel tree contraction. Each round rakes the
leaves into their parents and splices out a share of the nodes with a single child, until only
the root is left; then the nodes come back in reverse order with their totals. The number of
rounds grows with the logarithm of the tree's size, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import TableKeeper
from sensorlake.operators.windows import rank_in_group

_WORD = r"[^\x20\x09-\x0D]+"
_RUN = 10_000  # turns of one conversation hashed in one window
_NODE = ("depth", "start", "check")


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, start, check, said, again, words): the hashed beginning that ends with each turn.

    `start` and `check` together name the first `depth` turns. Without the turn's own hashes
    `said` and `again` they name the beginning before it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("said"),
                        F.xxhash64(text, F.lit(1), role).alias("again"),
                        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    placed = (rank_in_group(said, ["conv_id"], ["turn", "said", "again", "words"], "depth")
              .withColumn("said", F.xxhash64("depth", "said")).withColumn("again", F.xxhash64("again", "depth"))
              .withColumn("run", F.expr(f"depth div {_RUN}")))
    inside = Window.partitionBy("conv_id", "run").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("conv_id", "run").agg(F.bit_xor("said").alias("a"), F.bit_xor("again").alias("b"))
    carried = runs.select("conv_id", "run",
                          *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("a", "b")])
    return placed.join(carried, ["conv_id", "run"]).select(
        "conv_id", "depth", F.bit_xor("said").over(inside).bitwiseXOR(F.col("a")).alias("start"),
        F.bit_xor("again").over(inside).bitwiseXOR(F.col("b")).alias("check"), "said", "again", "words")


def joined_digests(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """SHA-256 in hex of each group's values, ascending and joined by commas.

    A digest needs its values in one sequence, so a group passes through one task. It streams:
    the task sorts on disk and holds one batch and one hash state.
    """
    types = [pa.int64()] * len(keys) + [pa.string()]

    def records(done: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in done], kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=[*keys, out])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            texts = pc.cast(batch[value], pa.string()).to_pylist()
            ids = list(zip(*(batch[k].to_pylist() for k in keys)))
            low = 0
            while low < len(ids):
                high = low + 1
                while high < len(ids) and ids[high] == ids[low]:
                    high += 1
                if ids[low] != key:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = ids[low], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(texts[low:high]).encode())
                low = high
            yield records(done)
        if state:
            yield records([(*key, state.hexdigest())])

    spread = (rows.select(*[F.col(k).cast("long") for k in keys], value)
              .repartition(*keys).sortWithinPartitions(*keys, value))
    return spread.mapInArrow(run, ", ".join([f"{k} long" for k in keys] + [f"{out} string"]))


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """(id, *values): each value summed over the node and everything below it.

    `nodes` has id, parent (null for a root) and the values. Ids are unique and may have any
    type that can be joined.
    """
    keep = TableKeeper(nodes.sparkSession, "subtrees")
    # A node's value holds what was raked into it; `via` holds nodes spliced out between it and its parent.
    via = [f"via_{v}" for v in values]
    live = nodes.select("id", "parent", *values, *[F.lit(0).cast("long").alias(v) for v in via])
    live = keep(live)
    removed: list[DataFrame] = []
    turn = 0
    while live.filter("parent is not null").limit(1).count():
        turn += 1
        live, gone = _contract(live, list(values), via, turn, keep)
        removed.append(gone)
    known = live.select("id", *values)
    for gone in reversed(removed):
        below = known.select(F.col("id").alias("child"), *[F.col(v).alias(f"of_{v}") for v in values])
        back = gone.join(below, "child", "left").select(
            "id", *[(F.col(v) + F.coalesce(f"of_{v}", F.lit(0))).alias(v) for v in values])
        known = keep(known.unionByName(back))
    return keep.last(known) if removed else known


def _contract(live: DataFrame, values: list[str], via: list[str], turn: int,
              keep: TableKeeper) -> tuple[DataFrame, DataFrame]:
    """One round: rake all leaves, then splice out nodes with one child between two others.

    Returns the remaining nodes, and the removed ones with the child their total still lacks.
    All joins match unique ids, so a parent of very many nodes is only ever grouped.
    """
    children = live.filter("parent is not null").select(F.col("parent").alias("id"), F.lit(1).alias("n")).distinct()
    marked = keep(live.join(children, "id", "left")
                  .withColumn("leaf", F.col("n").isNull() & F.col("parent").isNotNull()))
    leaves, inner = marked.filter("leaf"), marked.filter("not leaf").drop("leaf", "n")
    raked = leaves.groupBy(F.col("parent").alias("id")).agg(
        *[F.sum(F.col(v) + F.col(w)).alias(f"of_{v}") for v, w in zip(values, via)])
    # The only child that is left, if there is one; the leaves are gone from here on.
    only = (inner.filter("parent is not null").groupBy(F.col("parent").alias("id"))
            .agg(F.count("*").alias("n"), F.min("id").alias("child"), *[F.min(w).alias(f"down_{w}") for w in via]))
    state = (inner.join(raked, "id", "left").join(only, "id", "left")
             .select("id", "parent", *[(F.col(v) + F.coalesce(f"of_{v}", F.lit(0))).alias(v) for v in values], *via,
                     "n", "child", *[f"down_{w}" for w in via]))
    # Two neighbours can't both have the lower priority, so spliced nodes never touch.
    own, below, above = (F.struct(F.xxhash64(node, F.lit(turn)), F.col(node)) for node in ("id", "child", "parent"))
    spliced = (F.col("n") == 1) & F.col("parent").isNotNull() & (own < below) & (own < above)
    state = keep(state.withColumn("spliced", F.coalesce(spliced, F.lit(False))))
    out = state.filter("spliced")
    bridges = out.select(F.col("child").alias("id"), F.col("parent").alias("above"),
                         *[(F.col(v) + F.col(w)).alias(f"add_{w}") for v, w in zip(values, via)])
    kept = state.filter("not spliced").join(bridges, "id", "left").select(
        "id", F.coalesce("above", "parent").alias("parent"), *values,
        *[(F.col(w) + F.coalesce(f"add_{w}", F.lit(0))).alias(w) for w in via])
    gone = out.select("id", "child", *[(F.col(v) + F.col(f"down_{w}")).alias(v) for v, w in zip(values, via)])
    done = leaves.select("id", F.lit(None).cast(live.schema["id"].dataType).alias("child"), *values)
    return keep(kept), done.unionByName(gone)


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations; the root is the empty one.

    `turns` has conv_id, turn, role and text; `conv_ids` may name conversations without turns.
    A null role or text counts as an empty one. Turns without a number come first, and turns of
    equal number stand in the order of a hash of what they say. Repeated rows are turns of their
    own, and rows without a conversation id are left out. No conversations give no nodes.

    A node is named by `conv_id`, its smallest member, and its `depth` in turns. It has its
    parent's conv_id, the numbers of its members (n_convs), children (n_children) and childless
    nodes below it or itself (n_leaves), the words of shared turns that need to be stored only
    once in its subtree (saved_tokens), and a digest of the conversations that end there.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    ids = turns.select("conv_id")
    ids = (ids.union(conv_ids.select("conv_id").filter("conv_id is not null")) if conv_ids is not None else ids).distinct()
    keep = TableKeeper(turns.sparkSession, "trie")
    begun = keep(beginnings(turns))
    nodes = begun.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min(F.col("start").bitwiseXOR(F.col("said"))).alias("above_start"),
        F.min(F.col("check").bitwiseXOR(F.col("again"))).alias("above_check"))
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        *[zero.alias(k) for k in _NODE], "conv_id", "n_convs", zero.alias("words"))
    nodes = keep(nodes.unionByName(root, allowMissingColumns=True))

    whole = begun.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("node"))
    ends = ids.join(whole, "conv_id", "left").select("conv_id", *[F.coalesce(f"node.{k}", zero).alias(k) for k in _NODE])
    digests = joined_digests(ends, _NODE, "conv_id", "ends_sha256")
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_start").alias("start"), F.col("above_check").alias("check")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("start").alias("above_start"),
                           F.col("check").alias("above_check"), F.col("conv_id").alias("parent_conv_id"))
    # A parent may have very many children; adaptive execution splits their side of this join.
    parent = F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    tree = keep(
        nodes.join(parents, ["depth", "above_start", "above_check"], "left")
        .join(children, list(_NODE), "left").join(digests, list(_NODE), "left")
        .select(F.struct("conv_id", "depth").alias("id"), F.when(F.col("depth") > 0, parent).alias("parent"),
                "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
                F.col("n_children").isNull().cast("long").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))
    totals = subtree_totals(tree.select("id", "parent", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    return tree.drop("n_leaves", "saved_tokens", "parent").join(totals, "id").select(
        "id.conv_id", "id.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
