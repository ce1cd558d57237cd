"""Continuously maintained reports over streamed messages and transfers.

Both keep their state in Spark's checkpointed state store, so a restart neither counts
a row twice nor loses one. Arrival order is free: copies count once, and the first-seen
type is a min-by over (log time, ordinal), which a late row can still lower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import windows

# Bits in a bitmap of Spark's bitmap functions.
BITMAP_BITS = 32_768


def topic_stats_stream(messages: DataFrame) -> DataFrame:
    """Running state of every (file, topic) by blocks of ordinals; use update output mode.

    A message sets the bit of its ordinal in its block's bitmap, so a copy changes nothing, in
    whatever batch it comes. Tasks send one row per block, not one per message.
    """
    m = messages.select("file", "topic", windows.block_of("ordinal", BITMAP_BITS).alias("block"),
                        "ordinal", "msg_type", "log_time_ns")
    # A missing ordinal has a block of its own, with one bit.
    bit = F.coalesce(F.pmod("ordinal", F.lit(BITMAP_BITS)), F.lit(0))
    seen = F.struct("log_time_ns", "ordinal")
    return m.groupBy("file", "topic", "block").agg(
        F.bitmap_count(F.bitmap_construct_agg(bit)).alias("n_messages"),
        F.min_by("msg_type", seen).alias("first_type"),
        F.min(seen).alias("first_seen"))


def topic_stats(blocks: DataFrame) -> DataFrame:
    """Message counts and first-seen types per (file, topic), from the latest state of its blocks."""
    return blocks.groupBy("file", "topic").agg(
        F.sum("n_messages").alias("n_messages"), F.min_by("first_type", "first_seen").alias("first_type"))


def transfer_files_stream(transfers: DataFrame) -> DataFrame:
    """Running state of every file of a run, so that no row grows with its run; use update output mode."""
    rows = transfers.select(
        "run_id", "transfer_id", "job", "src_path", "status", "elapsed_s",
        ((F.unix_micros("run_finished_at") - F.unix_micros("run_started_at")) / F.lit(1e6)).alias("wall_s"))
    return rows.dropDuplicates(["run_id", "transfer_id"]).groupBy("run_id", "src_path").agg(
        F.max("job").alias("job"), F.max(F.col("status") == "ok").alias("any_ok"),
        F.sum("elapsed_s").alias("secs"), F.max("wall_s").alias("wall_s"))


def transfer_report(files: DataFrame) -> DataFrame:
    """Per-run report of the latest state of its files."""
    return files.groupBy("run_id").agg(
        F.max("job").alias("job"), F.count(F.lit(1)).alias("n_files"), F.count_if(~F.col("any_ok")).alias("n_failed"),
        F.sum("secs").alias("upload_s"), F.max("wall_s").alias("wall_s")).withColumn(
        "idle_s", F.greatest(F.col("wall_s") - F.col("upload_s"), F.lit(0.0)))
