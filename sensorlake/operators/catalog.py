"""Recording inventory: split order, ranges, completeness and the log resource catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths, text
from sensorlake.operators import joins
from sensorlake.operators import messages as msg_ops
from sensorlake.operators import windows

MERGE = "merge"
UPLOAD = "upload"
SEQUENCE = "sequence"


def split_order_key(name_col: str, policy: str) -> list:
    """Sort key of split names: the number after the last `_`, then the name (byte-wise).

    `merge` puts numberless names last, `upload` first (an all-digit stem counts as its
    value), `sequence` ranks them as 10000.
    """
    stem = paths.drop_suffix(name_col, config.LOG_SUFFIX)
    if policy == MERGE:
        return [paths.split_number(stem).asc_nulls_last(), F.col(name_col)]
    if policy == UPLOAD:
        return [paths.upload_number(stem).asc_nulls_first(), F.col(name_col)]
    if policy == SEQUENCE:
        return [F.coalesce(paths.split_number(stem), F.lit(config.SEQUENCE_NUMBERLESS_RANK)),
                F.col(name_col)]
    raise ValueError(f"unknown split order policy {policy!r}")


def order_splits(logs: DataFrame) -> DataFrame:
    """Rank each directory's logs under the merge and upload policies (0-based)."""
    by_dir = Window.partitionBy("recording")
    stem = paths.drop_suffix("name", config.LOG_SUFFIX)
    return logs.select(
        "recording", "name",
        paths.split_number(stem).alias("number"),
        (F.row_number().over(by_dir.orderBy(*split_order_key("name", MERGE))) - 1)
        .cast("int").alias("merge_pos"),
        (F.row_number().over(by_dir.orderBy(*split_order_key("name", UPLOAD))) - 1)
        .cast("int").alias("upload_pos"))


def select_split_range(logs: DataFrame, start: int, end: int) -> DataFrame:
    """Logs at sorted positions start..end (inclusive) of every directory; end is clipped."""
    if start < 0 or end < 0:
        raise ValueError("split range bounds must be >= 0")
    pos = F.row_number().over(Window.partitionBy("recording")
                              .orderBy(*split_order_key("name", MERGE))) - 1
    return (logs.select("recording", "name", pos.cast("int").alias("pos"), "path")
            .filter(F.col("pos").between(start, end)))


def recording_inventory(logs: DataFrame) -> DataFrame:
    """Directories holding logs, sorted, with counts and bytes, plus a `*` total row."""
    per_dir = logs.groupBy("recording").agg(F.count(F.lit(1)).alias("n_logs"),
                                            F.sum("size_bytes").alias("total_bytes"))
    ranked = windows.global_position(per_dir, ["recording"]).select(
        "recording", "pos", "n_logs", F.col("total_bytes").cast("long").alias("total_bytes"))
    total = per_dir.agg(F.lit("*").alias("recording"), F.lit(0).alias("pos"),
                        F.coalesce(F.sum("n_logs"), F.lit(0)).cast("long").alias("n_logs"),
                        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"))
    return ranked.unionByName(total)


def recording_completeness(expected: DataFrame, manifests_dirs: DataFrame,
                           logs: DataFrame) -> DataFrame:
    """Expected split set of each manifest against the splits received in its directory.

    Expected and received splits meet in one join on (recording, split), which no hot
    directory can skew; each directory then keeps counts and only the splits that differ.
    """
    has = manifests_dirs.select("recording").distinct().withColumn("has_manifest", F.lit(True))
    exp = (expected.filter(F.col("rel_path").isNotNull()).select("recording", "rel_path").distinct()
           .join(joins.broadcast_if_small(has.select("recording")), "recording", "left_semi")
           .withColumn("_e", F.lit(True)))
    rec = (logs.filter(F.col("rel_path").isNotNull()).select("recording", "rel_path").distinct()
           .withColumn("_r", F.lit(True)))
    per = (exp.join(rec, ["recording", "rel_path"], "full").groupBy("recording").agg(
        F.count("_e").alias("n_expected"), F.count("_r").alias("n_received"),
        F.sort_array(F.collect_list(F.when(F.col("_r").isNull(), F.col("rel_path")))).alias("missing"),
        F.sort_array(F.collect_list(F.when(F.col("_e").isNull(), F.col("rel_path")))).alias("unexpected")))
    empty = F.array().cast("array<string>")
    both = has.join(per, "recording", "full")
    n_expected = F.coalesce("n_expected", F.lit(0)).cast("int")
    missing = F.coalesce("missing", empty)
    unexpected = F.coalesce("unexpected", empty)
    return both.select(
        "recording", F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"),
        n_expected.alias("n_expected"), F.coalesce("n_received", F.lit(0)).cast("int").alias("n_received"),
        missing.alias("missing"), unexpected.alias("unexpected"),
        (F.coalesce("has_manifest", F.lit(False)) & (n_expected > 0) & (F.size(missing) == 0)
         & (F.size(unexpected) == 0)).alias("complete"))


def resource_catalog(logs: DataFrame, messages: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """One catalog record per listed log: names, size, dates, duration, topic counts and types."""
    listed = logs.select(F.col("rel_path").alias("file"))
    stats = msg_ops.topic_stats(messages.join(listed, "file", "left_semi"))
    per_file = stats.groupBy("file").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("topic", "n_messages")))).alias("topics"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("topic", "first_type")))).alias("types"))
    ranges = msg_ops.file_time_range(messages.join(listed, "file", "left_semi"))
    out = (logs.join(per_file, logs["rel_path"] == per_file["file"], "left").drop("file")
           .join(ranges, logs["rel_path"] == ranges["file"], "left").drop("file"))
    if hashes is not None:
        out = out.join(hashes.select("rel_path", "hash"), "rel_path", "left")
    else:
        out = out.withColumn("hash", F.lit(None).cast("string"))
    return out.select(
        "rel_path", "name",
        paths.drop_suffix("name", config.LOG_SUFFIX).alias("stem"),
        "size_bytes", utc_date(F.col("modified")).alias("modified"),
        text.whole_seconds(F.col("last_ns") - F.col("first_ns")).alias("duration"),
        F.coalesce("topics", F.create_map().cast("map<string,bigint>")).alias("topics"),
        F.coalesce("types", F.create_map().cast("map<string,string>")).alias("types"),
        "hash")


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def catalog_consistency(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """Logs listed without ingested messages, and ingested files no longer listed."""
    ingested = messages.groupBy("file").agg(F.count_distinct("ordinal").alias("n_messages"))
    listed = logs.select(F.col("rel_path").alias("file"), "size_bytes",
                         F.lit(True).alias("in_listing"))
    both = listed.join(ingested, "file", "full")
    return (both.filter(F.col("in_listing").isNull() | F.col("n_messages").isNull())
            .select("file", F.coalesce("in_listing", F.lit(False)).alias("in_listing"),
                    "size_bytes", F.coalesce("n_messages", F.lit(0)).alias("n_messages")))


def recording_summary(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """Time range, files, messages, listed logs and topics per recording directory."""
    m = msg_ops.distinct_messages(messages, "recording", "topic", "log_time_ns")
    per_rec = m.groupBy("recording").agg(
        F.min("log_time_ns").alias("start_ns"), F.max("log_time_ns").alias("end_ns"),
        F.count_distinct("file").alias("n_files"), F.count(F.lit(1)).alias("n_messages"),
        F.sort_array(F.collect_set("topic")).alias("topics"))
    listed = logs.groupBy("recording").agg(F.count(F.lit(1)).alias("n_listed"),
                                           F.sum("size_bytes").alias("listed_bytes"))
    both = per_rec.join(listed, "recording", "full")
    return both.select(
        "recording", "start_ns", "end_ns", F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
        F.coalesce("listed_bytes", F.lit(0)).cast("long").alias("listed_bytes"),
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))


STAGES = ("complete", "exported", "registered", "labelled", "backed_up")


def recording_lifecycle(completeness: DataFrame, expected: DataFrame, sequences: DataFrame,
                        label_registry: DataFrame, backups: DataFrame) -> DataFrame:
    """How far every recording has come, and the first stage that it still waits for.

    Each stage is judged by itself: all splits arrived, all expected splits exported, dataset
    registered, a sample for each of its sequences, everything backed up.
    """
    names = expected.select("recording", paths.base_name("rel_path").alias("name")).distinct()
    sources = sequences.select(F.col("dataset").alias("recording"), F.explode("rosbags").alias("name")).distinct()
    exported = (names.join(sources.withColumn("found", F.lit(True)), ["recording", "name"], "left")
                .groupBy("recording").agg(F.count("*").alias("n_names"), F.count("found").alias("n_found"))
                .select("recording", (F.col("n_names") == F.col("n_found")).alias("exported")))
    is_dataset = F.col("kind") == "dataset"
    registered = label_registry.filter(is_dataset).select(F.col("dataset").alias("recording")).distinct()
    samples = label_registry.filter(F.col("kind") == "sample").select("dataset", "sequence").distinct()
    labelled = (sequences.select("dataset", "sequence").distinct()
                .join(samples.withColumn("sample", F.lit(True)), ["dataset", "sequence"], "left")
                .groupBy(F.col("dataset").alias("recording"))
                .agg(F.count("*").cast("int").alias("n_sequences"), F.count("sample").cast("int").alias("n_labelled")))
    out = (completeness.select("recording", "complete").join(exported, "recording", "left")
           .join(registered.withColumn("registered", F.lit(True)), "recording", "left")
           .join(labelled, "recording", "left")
           .join(backups.select("recording", F.col("complete").alias("backed_up")), "recording", "left")
           .fillna(0, ["n_sequences", "n_labelled"])
           .withColumn("labelled", (F.col("n_sequences") > 0) & (F.col("n_sequences") == F.col("n_labelled")))
           .fillna(False, list(STAGES)))
    waiting = F.coalesce(*[F.when(~F.col(stage), stage) for stage in STAGES], F.lit("done"))
    return out.select("recording", *STAGES, "n_sequences", "n_labelled", waiting.alias("next_step"))
