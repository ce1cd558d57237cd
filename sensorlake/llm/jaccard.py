"""Exact Jaccard join of word shingle sets, as a metric-space join with shingle pivots.

All shingles stand in one fixed order, common ones last, and serve as pivots. A document
belongs to the region of the first pivot that it holds. By the triangle inequality for set
differences, a document within the allowed distance can have at most so many other pivots
before it, so each document is also copied to the regions of its next few pivots and every
linked pair meets in one. The pivots that stand before the one two documents meet at are not
shared, so their numbers bound the distance before any text is looked at. A region first
compares its members with a leader, the one with the fewest rare shingles: among near copies
that is the least edited one. Only those that are not connected to it go on to meet the rest,
which keeps groups of near copies from being compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sensorlake.llm.batches import mix, pack_texts, packed, slices, unpacked, unpacked_text, unused_name
from sensorlake.llm.components import connected_components
from sensorlake.llm.shingles import shingle_sets
from sensorlake.llm.tables import TableKeeper
from sensorlake.session import checkpoint_dir

SKETCH_BUCKETS = 1 << 22
COMMON = 64  # documents from which a shingle counts as common
MOST_COMMON = 1 << 16  # size of the table of common shingles that every task gets
PROFILE = 64
MOST_SENT = 200_000  # pairs of numbers that are sent to every task instead of moving all texts


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sketch buckets of common shingles, ascending, and in how many texts about they occur.

    The counts only order the pivots. Any error costs time, never a link.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(SKETCH_BUCKETS, np.int32)
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            if sets:
                found, times = np.unique(np.concatenate(sets) % np.uint64(SKETCH_BUCKETS), return_counts=True)
                tally[found.astype(np.int64)] += times.astype(np.int32)
        often = np.flatnonzero(tally >= 4)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(tally[often], pa.int64())], names=["bucket", "n"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= COMMON).orderBy(F.desc("n"), "bucket").limit(MOST_COMMON).collect())
    table = np.array(sorted((r.bucket, r.n) for r in rows), np.int64).reshape(-1, 2)
    return table[:, 0], table[:, 1]


def set_key(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def set_profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of a few buckets: two sets differ at least as much as their profiles.

    A count takes one byte, or four where one of the counts doesn't fit. Pairs carry two profiles, so size matters.
    """
    counts = np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=PROFILE)
    return counts.astype("u1" if counts.max(initial=0) < 256 else "<u4").tobytes()


def profile_counts(profiles: pa.Array) -> np.ndarray:
    """The counts of each profile, a row each."""
    wide = [p if len(p) > PROFILE else np.frombuffer(p, "u1").astype("<u4").tobytes() for p in profiles.to_pylist()]
    return np.frombuffer(b"".join(wide), "<u4").reshape(-1, PROFILE).astype(np.int64)


def describe_sets(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """(id, n, n_rare, node, profile, pivots) of (id, text).

    These are the set's size, how many of its shingles are not common, its identity, its profile,
    and the regions to join, in order.
    """
    buckets, counts = common_shingles(docs, words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for found in shingle_sets(batch["text"], words):
                size = len(found)
                reach = size - -(-similarity.numerator * size // similarity.denominator) + 1 if size else 0
                place = found % np.uint64(SKETCH_BUCKETS)
                at = np.minimum(np.searchsorted(buckets, place.astype(np.int64)), max(len(buckets) - 1, 0))
                weight = np.where(buckets[at] == place, counts[at], 0) if len(buckets) else np.zeros(size, np.int64)
                first = np.lexsort((found, weight))[:reach]
                out.append((size, int(np.count_nonzero(weight == 0)), set_key(found), set_profile(found),
                            found[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                                             names=["id", "n", "n_rare", "node", "profile", "pivots"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, n_rare long, "
                                "node long, profile binary, pivots array<long>")


def join_split(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join with a second, computed key, so that both sides are shuffled for the join and hot keys can be split.

    The second key has few values, which compress well in the shuffle.
    """
    second, name = F.pmod(F.xxhash64(key), F.lit(2)), unused_name(left, "second_key")
    return left.withColumn(name, second).join(right.withColumn(name, second), [key, name], how).drop(name)


def links_among(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: Fraction,
                keep: TableKeeper) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, after a look at their profiles."""
    top, bottom = similarity.numerator, similarity.denominator

    @F.arrow_udf(BooleanType())
    def may_link(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = profile_counts(left), profile_counts(right)
        return pa.array(np.minimum(x, y).sum(axis=1) * bottom >= np.maximum(x, y).sum(axis=1) * top)

    @F.arrow_udf(BooleanType())
    def link(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(left), 256):
            pairs = list(zip(left[low:low + 256].to_pylist(), right[low:low + 256].to_pylist()))
            texts = list({text for pair in pairs for text in pair})
            whole = pa.RecordBatch.from_arrays([pa.array(unpacked(texts), pa.binary()).cast(pa.string())], names=["text"])
            sets = dict(zip(texts, (found for part in slices([whole]) for found in shingle_sets(part["text"], words))))
            for x, y in ((sets[one], sets[two]) for one, two in pairs):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(both * bottom >= (len(x) + len(y) - both) * top)
        return pa.array(out, pa.bool_())

    def with_both(table: DataFrame, values: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            table = join_split(table, values.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return table

    close = keep(with_both(pairs, nodes, "profile").filter(may_link("profile_a", "profile_b")).select("a", "b"))
    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = nodes.join(wanted, "node", "left_semi").select("node", "id")

    def whole_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingle_sets(batch["text"], words)
            same = pa.array([set_key(s) == node for s, node in zip(found, batch["node"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["node"], pack_texts(batch["text"])], names=["node", "text"]).filter(same)

    owners = keep(owners)
    owned = docs.join(F.broadcast(owners), "id") if owners.count() <= MOST_SENT else join_split(docs, owners, "id")
    # Packed texts take a third of the room that their shingles would.
    texts = owned.select("node", "text").mapInArrow(whole_texts, "node long, text binary")
    texts = keep(texts.dropDuplicates(["node"]))
    return keep(with_both(close, texts, "text").filter(link("text_a", "text_b")).select("a", "b"))


def similar_groups(docs: DataFrame, words: int = 5, similarity: str | float = "0.8", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id) for every row: its group under links of similar texts.

    Two texts link if their sets of `words`-word shingles have a Jaccard similarity of at least
    `similarity`. `component_id` is the smallest id reachable by links, itself included. Null
    and wordless texts have no shingles and stay alone. Repeated rows are in one group. Rows
    without an id take part in no group: their component is null.
    """
    checkpoint_dir(docs.sparkSession)
    similarity = Fraction(str(similarity))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keep = TableKeeper(docs.sparkSession, "similar-groups")
    described = keep(describe_sets(docs, words, similarity))
    nodes = keep(described.filter("n > 0 and id is not null").groupBy("node")
                 .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "n_rare", "profile", "pivots")]))

    top, both = similarity.numerator, similarity.numerator + similarity.denominator

    def may_meet(n, at, m, other_at):
        """Whether sets of n and m shingles can link if the first pivot they share has these places in them."""
        return F.least(n - at, m - other_at) * both >= (n + m) * top

    places = nodes.select("node", "n", "n_rare", F.posexplode("pivots").alias("at", "pivot"))
    # Most pivots are in one set only. They go first, by a count that moves little but the pivots.
    shared = places.groupBy("pivot").count().filter("count > 1").select("pivot")
    meeting = keep(join_split(places, shared, "pivot"))
    # may_meet() taken apart: each side bounds the sizes that partners can have. A set stays in a region
    # if its smallest set is not too large for it, and if some set there has enough left after the pivot.
    room = F.col("n") * similarity.denominator - F.col("at") * both
    regions = meeting.groupBy("pivot").agg(F.min(F.struct("n_rare", "node", "n", "at")).alias("leader"),
                                           F.min("n").alias("least_n"), F.max(room).alias("most_room"))
    members = keep(
        join_split(meeting.drop("n_rare"), regions, "pivot")
        .filter(((F.col("n") - F.col("at")) * both >= (F.col("n") + F.col("least_n")) * top)
                & (F.col("most_room") >= F.col("n") * top))
        .select("pivot", "node", "n", "at", F.col("leader.node").alias("leader"),
                may_meet(F.col("n"), F.col("at"), F.col("leader.n"), F.col("leader.at")).alias("near_leader")))
    to_leader = (members.filter("near_leader and node <> leader")
                 .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    links = links_among(to_leader, nodes, docs, words, similarity, keep)

    near = connected_components(links)
    placed = join_split(members.drop("near_leader"), near, "node", "left")
    placed = placed.withColumn("group", F.coalesce("component", "node")).drop("component")
    heads = near.select(F.col("node").alias("leader"), F.col("component").alias("head"))
    placed = keep(join_split(placed, heads, "leader", "left").withColumn("head", F.coalesce("head", "leader")))
    apart = placed.filter("group <> head").select("pivot", F.col("node").alias("a"), F.col("n").alias("m"),
                                                 F.col("at").alias("other_at"), F.col("group").alias("other"))
    rest = (join_split(apart, placed.filter(F.col("node") != F.col("leader")), "pivot")
            .filter((F.col("other") != F.col("group")) & may_meet(F.col("n"), F.col("at"), F.col("m"), F.col("other_at")))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
    links = links.unionByName(links_among(rest, nodes, docs, words, similarity, keep))

    groups = join_split(nodes.select("node", "id"), connected_components(links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = join_split(groups.select("node", "component"), lowest, "component").select("node", "component_id")
    component = F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id"))
    return keep.last(join_split(described.select("id", "n", "node"), named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, similarity: str | float = "0.8", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, without near copies: the smallest id of each group stays.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    groups = similar_groups(docs, words, similarity, id_col, text_col)
    kept = groups.filter(F.col("component_id") == F.col(id_col)).select(id_col).distinct()
    # Whole texts move, so they are packed. Copies of an id are dropped where the join has brought them together.
    second, key = F.pmod(F.xxhash64(id_col), F.lit(2)), unused_name(docs, "second_key")
    moved = docs.withColumn(key, second).withColumn(text_col, packed(text_col))
    rows = moved.join(kept.withColumn(key, second), [id_col, key], "left_semi").dropDuplicates([id_col, key])
    rows = rows.withColumn(text_col, unpacked_text(text_col)).select(*docs.columns)
    return rows.unionByName(docs.filter(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, "0.9")
