"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node reachable from each node that has a link.

    Every round links each node to the smallest one among itself and its neighbours, first for
    the larger neighbours and then for the smaller ones. Components become stars around their
    smallest node in a number of rounds that grows with the logarithm of their size.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        stars = _to_smallest(large, F.lit(True)).checkpoint()
        edges = stars
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(edges: DataFrame, moves) -> DataFrame:
    """Link each neighbour b of a (where `moves` holds), and a itself, to a's smallest neighbour or a."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    key = F.xxhash64("a")
    joined = edges.withColumn("k", key).join(smallest.withColumn("k", key), ["a", "k"])
    moved = joined.filter(moves).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return (moved.unionByName(own).filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
