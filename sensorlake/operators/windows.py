"""Order-dependent building blocks that stay balanced when one group is very large.

A plain window partitioned by a log file sends the whole file to one task. These helpers
split each group into ordered blocks, work inside the blocks in parallel, and carry what
crosses a block edge through a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import text

# Default block width for time-ordered work: ten seconds of log time.
TIME_BLOCK_NS = 10_000_000_000
# Default block width for write-order work: this many ordinals.
ORDINAL_BLOCK = 100_000
# Block width for reports that come about once a second: an hour of log time.
FAULT_BLOCK_NS = 3_600_000_000_000


def block_of(value: Column | str, width: int) -> Column:
    """Monotone block number of a long value (floor division)."""
    v = F.col(value) if isinstance(value, str) else value
    return text.floor_div(v.cast("long"), width)


def position_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      out: str = "pos", block_width: int = TIME_BLOCK_NS) -> DataFrame:
    """0-based rank of each row within `keys`, ordered by `order` (unique within a group).

    The first order column must be a long; rows are blocked by it, ranked within
    (keys, block), and shifted by the number of rows in earlier blocks of the group.
    """
    keys = list(keys)
    blocked = df.withColumn("_blk", block_of(order[0], block_width))
    in_block = blocked.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*order)) - 1)
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (in_block.join(offsets, keys + ["_blk"])
            .withColumn(out, (F.col("_r") + F.col("_off")).cast("long"))
            .drop("_blk", "_r", "_off"))


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str,
              out: str = "prior_max", block_width: int = ORDINAL_BLOCK) -> DataFrame:
    """Largest `value` among rows of the same group with a smaller `order` (null if none).

    Several rows may have the same `order`; they don't count for each other.
    """
    keys = list(keys)
    blocked = df.withColumn("_blk", block_of(order, block_width))
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1)
    running = blocked.withColumn("_in", F.max(value).over(within))
    block_max = blocked.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_prev"))
    return (running.join(carried, keys + ["_blk"])
            .withColumn(out, F.greatest("_in", "_prev"))
            .drop("_blk", "_in", "_prev"))


def previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      fields: Sequence[str], prefix: str = "prev_",
                      block_width: int = TIME_BLOCK_NS) -> DataFrame:
    """Attach the previous row's `fields` within `keys` ordered by `order` (null for the first).

    Inside a block this is `lag`; a block's first row takes the last row of the nearest
    earlier non-empty block, found through a per-block table.
    """
    keys = list(keys)
    order = list(order)
    blocked = df.withColumn("_blk", block_of(order[0], block_width))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    lagged = blocked
    for f in fields:
        lagged = lagged.withColumn(prefix + f, F.lag(f).over(w))
    lagged = lagged.withColumn("_first", F.row_number().over(w) == 1)
    # With a plain number to compare, and not a struct, Spark aggregates without sorting the rows.
    latest = F.struct(*order) if len(order) > 1 else F.col(order[0])
    last_row = F.struct(*[F.max_by(f, latest).alias("f_" + f) for f in fields])
    tails = blocked.groupBy(*keys, "_blk").agg(last_row.alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_blk")
    carried = tails.select(*keys, "_blk", F.lag("_tail").over(earlier).alias("_ptail"))
    joined = lagged.join(carried, keys + ["_blk"])
    for f in fields:
        joined = joined.withColumn(
            prefix + f, F.when(F.col("_first"), F.col("_ptail")["f_" + f]).otherwise(F.col(prefix + f)))
    return joined.drop("_blk", "_first", "_ptail")


def global_position(df: DataFrame, order: Sequence[str], out: str = "pos") -> DataFrame:
    """1-based position of every row in the global order of `order` (unique keys).

    The rows are range-partitioned and sorted, stamped with a partition-ordered id and
    checkpointed, so every consumer sees the same stamping. A per-partition count table
    (one row per partition) gives each partition's offset; no window spans all rows.
    """
    from sensorlake.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    stamped = (df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_id", 33)).checkpoint(eager=True))
    counts = stamped.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # one offset row per partition of the sort: bounded by the partition count, not the data
    return (stamped.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_id") - F.col("_first") + F.col("_off") + 1).cast("int"))
            .drop("_id", "_part", "_first", "_off"))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "rank",
                  sums: dict[str, Column] | None = None) -> DataFrame:
    """1-based rank of each row within `keys` by `order` (unique within a group), skew-proof.

    Rows are globally sorted by (keys, order), which range-partitions even one huge group
    across many tasks, stamped with a partition-ordered id and checkpointed. A row's rank
    is the number of its group's rows in earlier partitions (from a small per-group,
    per-partition count table) plus its offset inside its own partition. The same table
    gives each row the `sums` over its group, by name.
    """
    from sensorlake.session import checkpoint_dir

    keys = list(keys)
    checkpoint_dir(df.sparkSession)
    stamped = (df.orderBy(*keys, *order).withColumn("_id", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_id", 33)).checkpoint(eager=True))
    sums = sums or {}
    pieces = stamped.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"),
                                                 *[F.sum(value).alias(name) for name, value in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Group keys are renamed on the offset side and matched null-safely, so a null key ranks too.
    offsets = pieces.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"),
                            "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
                            *[F.sum(name).over(Window.partitionBy(*keys)).alias(name) for name in sums])
    on = [stamped[k].eqNullSafe(offsets[f"_k{i}"]) for i, k in enumerate(keys)] + [stamped["_part"] == offsets["_p"]]
    return (stamped.join(offsets, on)
            .withColumn(out, (F.col("_id") - F.col("_first") + F.col("_off") + 1).cast("long"))
            .drop("_id", "_part", "_p", "_first", "_off", *[f"_k{i}" for i in range(len(keys))]))
