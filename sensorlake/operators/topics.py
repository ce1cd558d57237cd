"""Topic selection: export routing with thinning, merge profiles, and ranged merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import catalog as cat
from sensorlake.operators import joins
from sensorlake.operators import windows


def route_topics(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages on export-rule topics, with type, output directory, offset and thinning rank."""
    r = rules.select("topic", "type", "topic_dir", "timestamp_offset_ms", "sample_interval")
    routed = (joins.listed_in(messages.select("file", "ordinal", "topic", "log_time_ns"), r, "topic")
              .join(joins.broadcast_if_small(r), "topic")
              .dropDuplicates(["file", "ordinal"]))
    ranked = windows.position_in_group(routed, ["file", "topic"], ["log_time_ns", "ordinal"], out="rank")
    n = F.col("sample_interval")
    keep = (F.when(n == 1, True).when(n == 0, F.col("rank") == 0)
            .when(n > 1, F.pmod(F.col("rank"), n) == 0).otherwise(False))
    return ranked.filter(keep).select(
        "file", "ordinal", "topic", "type", "topic_dir",
        F.when(F.col("type") == "CompressedImage", F.col("timestamp_offset_ms")).alias("timestamp_offset_ms"),
        "rank", "log_time_ns")


def profile_selects(profile: dict, topic: Column, msg_type: Column) -> Column:
    """Whether one merge profile keeps a message, as a constant-folded predicate.

    Included when all_topics, or the topic or type is listed, or a non-empty regex
    matches anywhere in the topic; excluded when the topic or type is listed as
    excluded, or a non-empty exclude regex matches.
    """
    def listed(values) -> list:
        return [v for v in (values or []) if v is not None]

    included = F.lit(bool(profile.get("all_topics")))
    if listed(profile.get("topics")):
        included = included | topic.isin(listed(profile["topics"]))
    if listed(profile.get("topic_types")):
        included = included | msg_type.isin(listed(profile["topic_types"]))
    if profile.get("regex"):
        included = included | topic.rlike(profile["regex"])
    excluded = F.lit(False)
    if listed(profile.get("exclude_topics")):
        excluded = excluded | topic.isin(listed(profile["exclude_topics"]))
    if listed(profile.get("exclude_topic_types")):
        excluded = excluded | msg_type.isin(listed(profile["exclude_topic_types"]))
    if profile.get("exclude_regex"):
        excluded = excluded | topic.rlike(profile["exclude_regex"])
    return F.coalesce(included & ~excluded, F.lit(False))


def profile_tags(profiles: DataFrame, topic: Column, msg_type: Column) -> Column:
    """Array of the uris of every profile that keeps a message (evaluated in one pass)."""
    rows = joins.config_rows(profiles)
    tags = [F.when(profile_selects(p, topic, msg_type), F.lit(p["uri"])) for p in rows]
    if not tags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*tags), lambda u: u.isNotNull())


def filter_topics(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tag every message with each merge profile that selects it, all profiles in one pass."""
    m = messages.select("file", "ordinal", "topic", "msg_type").dropDuplicates(["file", "ordinal"])
    tagged = m.select("*", F.explode(profile_tags(profiles, F.col("topic"), F.col("msg_type"))).alias("uri"))
    return tagged.select("uri", "file", "ordinal", "topic", "msg_type")


def merge_log_range(logs: DataFrame, messages: DataFrame, profiles: DataFrame, start: int, end: int,
                    recording: str | None = None) -> DataFrame:
    """Merge splits start..end (sorted positions) of a recording, or of every recording.

    Splits are chosen before any message is read; messages of the chosen splits are
    tagged by profile and ranked by (log time, split position, ordinal) per output.
    """
    chosen = cat.select_split_range(logs, start, end)
    if recording is not None:
        chosen = chosen.filter(F.col("recording") == recording)
    first = (chosen.groupBy("recording").agg(F.min_by("name", "pos").alias("first_name")))
    base = F.regexp_extract("first_name", r"^(.*)_[^_]*$", 1)
    splits = (chosen.join(first, "recording")
              .select(F.col("recording").alias("split_recording"),
                      F.concat_ws("/", F.col("recording"), F.col("name")).alias("file"),
                      F.col("pos").alias("split_pos"),
                      F.when(base != "", base).otherwise(F.col("first_name")).alias("base")))
    splits = splits.withColumn("file", F.regexp_replace("file", "^/", ""))
    m = (messages.join(joins.broadcast_if_small(splits.select("file")), "file", "left_semi")
         .dropDuplicates(["file", "ordinal"]))
    tagged = (m.join(splits, "file")
              .select("*", F.explode(profile_tags(profiles, F.col("topic"), F.col("msg_type"))).alias("uri")))
    named = tagged.withColumn("output_name", F.format_string("%s_%s_%d-%d", F.col("base"), F.col("uri"),
                                                             F.lit(start), F.lit(end)))
    ranked = windows.position_in_group(named, ["split_recording", "uri", "output_name"], ["log_time_ns", "split_pos", "ordinal"],
                                       out="merge_pos")
    return ranked.select("uri", "output_name", "merge_pos", "file", "ordinal", "topic", "msg_type",
                         "log_time_ns", "payload")


def write_merged_log(merged: DataFrame, out: str) -> None:
    """Write each output under `<uri>/<output_name>` in merge order.

    Partition columns lead both the range partitioning and the in-partition sort, so each
    output directory's files hold a contiguous, ordered run of merge_pos.
    """
    (merged.repartitionByRange("uri", "output_name", "merge_pos")
     .sortWithinPartitions("uri", "output_name", "merge_pos")
     .write.mode("overwrite").partitionBy("uri", "output_name").parquet(out))
