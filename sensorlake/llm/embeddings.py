"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of at least t are within squared distance 2 - 2t, and each is
within a quarter of that from the point halfway between them. After one random rotation, the
coordinates are split into blocks. A point's cell in a block is its strongest coordinate there,
with the sign. At least one block holds no more than its share of the distance, so each vector
is placed in the cells that lie within its share: both vectors of a close pair are then in the
cell of their halfway point. The pairs of each cell are checked exactly. Crowded cells are cut
into tiles, so that no task gets a whole one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sensorlake.llm.components import connected_components
from sensorlake.session import checkpoint_dir

BLOCKS = 2  # few and wide: a vector of 64 numbers is placed about eight times
TILE = 8192


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads every difference evenly over the coordinates."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))[0]


def unit_rows(vectors: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(float)
    # Powers of two change no digit, and keep the squares of very large and very small numbers in range.
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def touched_cells(x: np.ndarray, budget: float, blocks: int) -> np.ndarray:
    """Which cells of all blocks (columns) lie within a vector's share of a quarter of `budget`."""
    parts = np.array_split(x @ rotation(x.shape[1]), min(blocks, x.shape[1]), axis=1)
    touched = []
    for part in parts:
        size = np.abs(part)
        tops = -np.sort(-size, axis=1)
        # To become the strongest, a coordinate has to meet all stronger ones, at best at their mean.
        cost = np.zeros_like(part)
        for n in range(1, min(12, part.shape[1])):
            top = tops[:, :n]
            meet = (top ** 2).sum(axis=1, keepdims=True) + size ** 2 - (top.sum(axis=1, keepdims=True) + size) ** 2 / (n + 1)
            cost = np.where(size < top[:, -1:], np.maximum(cost, meet), cost)
        top = tops[:, :1]
        turned = np.maximum(cost, np.minimum((top + size) ** 2 / 2, top ** 2))  # and with the other sign
        costs = np.hstack([np.where(part >= 0, cost, turned), np.where(part >= 0, turned, cost)])
        touched.append(costs <= budget / 4 / len(parts))
    return np.hstack(touched)


def spread(vectors: DataFrame, kind: str, budget: float, blocks: int, with_vector: bool) -> DataFrame:
    """Every vector once in each cell that it touches."""
    kept = vectors.columns if with_vector else ["label"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 2048):
                batch = whole.slice(first, 2048)
                sizes = np.array([len(v) for v in batch["vector"].to_pylist()])
                for size in np.unique(sizes):
                    same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    rows, cells = np.nonzero(touched_cells(unit_rows(same["vector"].to_pylist(), kind), budget, blocks))
                    part = same.select(kept).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(rows), size), pa.int32()), pa.array(cells, pa.int32())],
                        names=[*kept, "size", "cell"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in kept) + ", size int, cell int")


def close_pairs(x: np.ndarray, left: np.ndarray, right: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (of `left`, of `right`) whose cosine reaches `least_cosine`: in single precision where that is clear."""
    cosines = x[left].astype(np.float32) @ x[right].astype(np.float32).T
    linked = cosines >= least_cosine + 1e-5
    unsure = ((cosines >= least_cosine - 1e-5) & ~linked).any(axis=1)
    linked[unsure] = x[left[unsure]] @ x[right].T >= least_cosine
    a, b = np.nonzero(linked)
    return left[a], right[b]


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """`group` (the first row of each row's group) after joining the groups of all given pairs."""
    while len(left):
        a, b = group[left], group[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]
    return group


def compare_tile(tile: pa.Table, kind: str, least_cosine: float, budget: float, blocks: int) -> pa.Table:
    """Links within a tile: per vector a link count and a common label.

    A pair is counted in the first cell that both vectors touch, so once in all.
    """
    tile = tile.sort_by("id")
    ids, part = np.array(tile["id"]), np.array(tile["part"])
    x = unit_rows(tile["vector"].to_pylist(), kind)
    cells = touched_cells(x, budget, blocks)
    cell, first, second = (tile[c][0].as_py() for c in ("cell", "x", "y"))
    earlier = np.packbits(cells[:, :cell], axis=1)
    a, b = np.flatnonzero(part == first), np.flatnonzero(part == second)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(a), 256):
        left, right = close_pairs(x, a[at:at + 256], b, least_cosine)
        new = ids[left] < ids[right] if first == second else ids[left] != ids[right]
        left, right = left[new], right[new]
        new = ~(earlier[left] & earlier[right]).any(axis=1)
        left, right = left[new], right[new]
        links += np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
        group = join_groups(group, left, right)
    used = np.flatnonzero(links)
    return pa.table({"id": ids[used], "links": links[used], "low": ids[group[used]]})


def near_duplicates(vectors: DataFrame, least_cosine: float, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", blocks: int = BLOCKS) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every distinct row, linking only rows of equal labels.

    `n_links` counts the other vectors whose cosine reaches `least_cosine`, `component_id` is the
    smallest id reachable by links, and `kept` marks the rows whose id that is. Vectors that are
    null, zero or hold null or non-finite numbers link with nothing, as do those with a null
    label or id. Vectors of different length are not compared. Ids are whole numbers and should be unique.
    """
    checkpoint_dir(vectors.sparkSession)
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind = "<f4" if single else "<f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    fit = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda v: v != 0)
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    usable = rows.filter(fit).select("id", "label", _pack("vector").alias("vector")).distinct().checkpoint()
    budget = (2 - 2 * least_cosine) * 1.001  # squared distance, which the blocks of a vector share
    place = ["label", "size", "cell"]
    crowded = (spread(usable, kind, budget, blocks, False).groupBy(*place).agg(F.count("*").alias("n"))
               .filter(F.col("n") > TILE).select(*place, F.ceil(F.col("n") / TILE).cast("int").alias("parts")))
    # At most a few rows for every TILE vectors, so small enough to send to all tasks.
    placed = spread(usable, kind, budget, blocks, True).join(F.broadcast(crowded), place, "left")
    parts = F.coalesce("parts", F.lit(1))
    tiles = (placed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("id", "vector", *place, "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    found = (tiles.groupBy(*place, "x", "y")
             .applyInArrow(lambda t: compare_tile(t, kind, least_cosine, budget, blocks), "id long, links long, low long")
             .checkpoint())
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    ids = usable.select("id").unionByName(rows.filter(~fit).distinct().select("id"))
    return (ids.join(totals, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


@F.arrow_udf(BinaryType())
def _pack(vectors: pa.Array) -> pa.Array:
    """The numbers of each vector as bytes, negative zeros as zeros."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False) + 0
    ends = np.cumsum([0, *vectors.value_lengths().to_pylist()]) * numbers.itemsize
    data = numbers.tobytes()
    return pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.98)
