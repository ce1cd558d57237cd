"""Per-log and per-topic statistics over the ingested messages table.

Repeated ingestion leaves identical copies of a message (same file and ordinal). Jobs
that count messages first drop copies on (file, ordinal) over a narrow projection, so
payload bytes are never shuffled; that key spreads evenly however large one log or
topic is. Aggregations then combine map-side before their (small) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths, text
from sensorlake.operators import windows


def distinct_messages(messages: DataFrame, *cols: str) -> DataFrame:
    """One row per (file, ordinal) with the requested columns."""
    wanted = ["file", "ordinal"] + [c for c in cols if c not in ("file", "ordinal")]
    return messages.select(*wanted).dropDuplicates(["file", "ordinal"])


def with_stamp(df: DataFrame) -> DataFrame:
    """Sensor stamp: the header time, or the log time when the header has none."""
    return df.withColumn("stamp_ns", F.coalesce("header_stamp_ns", "log_time_ns"))


def topic_stats(messages: DataFrame) -> DataFrame:
    """Message count, first-seen type and number of types per (file, topic)."""
    m = distinct_messages(messages, "topic", "msg_type", "log_time_ns")
    return m.groupBy("file", "topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by("msg_type", F.struct("log_time_ns", "ordinal")).alias("first_type"),
        F.count_distinct("msg_type").cast("int").alias("n_types"),
    )


def file_time_range(messages: DataFrame) -> DataFrame:
    """First and last log time per file; copies do not change either."""
    return messages.groupBy("file").agg(F.min("log_time_ns").alias("first_ns"),
                                        F.max("log_time_ns").alias("last_ns"))


def log_durations(messages: DataFrame, listed_logs: DataFrame) -> DataFrame:
    """First, last and duration per file, for ingested files and listed logs alike."""
    ranges = file_time_range(messages)
    listed = listed_logs.select(F.col("rel_path").alias("file")).distinct()
    files = ranges.join(listed, "file", "full")
    dur = F.col("last_ns") - F.col("first_ns")
    return files.select("file", "first_ns", "last_ns", dur.alias("duration_ns"),
                        text.whole_seconds(dur).alias("duration"))


def topic_rates(messages: DataFrame) -> DataFrame:
    """Rate and median gap between consecutive messages of each (file, topic)."""
    # Copies are gone after this step, and gaps need only the times, so ordinals are not passed on.
    m = distinct_messages(messages, "topic", "log_time_ns").drop("ordinal")
    gaps = windows.previous_in_group(m, ["file", "topic"], ["log_time_ns"], ["log_time_ns"])
    gaps = gaps.withColumn("gap", F.col("log_time_ns") - F.col("prev_log_time_ns"))
    # The gaps of a topic add up to its time span. Its first message has no gap and ranks before
    # all gaps, so among n messages the lower median gap has rank floor(n / 2) + 1.
    ranked = windows.rank_in_group(
        gaps.select("file", "topic", "gap", "log_time_ns"), ["file", "topic"], ["gap", "log_time_ns"],
        sums={"n_messages": F.lit(1), "span_ns": F.coalesce("gap", F.lit(0))})
    return (ranked.filter(F.col("rank") == F.floor(F.col("n_messages") / 2) + 1)
            .select("file", "topic", "n_messages", "span_ns",
                    F.when(F.col("span_ns") != 0,
                           (F.col("n_messages") - 1).cast("double") / (F.col("span_ns") / F.lit(1e9)))
                    .alias("rate_hz"), F.col("gap").alias("median_gap_ns")))


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages logged after a later-stamped message with a smaller ordinal in the same file."""
    m = messages.select("file", "ordinal", "topic", "log_time_ns")
    prior = windows.prior_max(m, ["file"], "ordinal", "log_time_ns", out="prior_max")
    # Copies change no maximum, so it is enough to drop them from the late messages. These are dealt
    # out first, or the tasks that hold sorted blocks would need memory for a second sort.
    late = prior.filter(F.col("prior_max") > F.col("log_time_ns")).repartition("file", "ordinal")
    return distinct_messages(late, "topic", "log_time_ns", "prior_max").select(
        "file", "ordinal", "topic", "log_time_ns", (F.col("prior_max") - F.col("log_time_ns")).alias("lateness_ns"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Keys ingested more than once, with copy count and whether all copies agree.

    All copies agree exactly when the smallest and the largest row are equal, so one pass of
    partial aggregates settles it: however many copies a key has, each task sends one row per
    key. Payloads are compared by length and SHA-256, so their bytes are never shuffled.
    """
    whole = F.struct(*[F.col(c) for c in messages.columns if c != "payload"],
                     F.octet_length("payload").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_hash"))
    return (messages.dropna(subset=["file", "ordinal"]).groupBy("file", "ordinal")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .filter(F.col("n_copies") > 1)
            .select("file", "ordinal", "n_copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def topic_type_changes(messages: DataFrame) -> DataFrame:
    """Topics whose type changes inside a log, with the types in order of appearance."""
    m = distinct_messages(messages, "topic", "msg_type", "log_time_ns")
    per_type = m.groupBy("file", "topic", "msg_type").agg(
        F.min(F.struct("log_time_ns", "ordinal")).alias("first_seen"),
        F.max(F.struct("log_time_ns", "ordinal")).alias("last_seen"))
    grouped = per_type.groupBy("file", "topic").agg(
        F.count(F.lit(1)).alias("n_types"),
        F.sort_array(F.collect_list(F.struct("first_seen", "msg_type"))).alias("_order"),
        F.max_by("msg_type", "last_seen").alias("last_type"))
    first_type = F.col("_order")[0]["msg_type"]
    switch = F.get(F.filter("_order", lambda e: e["msg_type"] != first_type), 0)
    return (grouped.filter(F.col("n_types") >= 2)
            .select("file", "topic",
                    F.transform("_order", lambda e: e["msg_type"]).alias("types"),
                    first_type.alias("first_type"), "last_type",
                    switch["first_seen"]["log_time_ns"].alias("switch_ns")))


def daily_fleet_volume(messages: DataFrame) -> DataFrame:
    """Recordings, logs, messages, payload bytes and lidar sweeps per UTC day."""
    m = (messages
         .select("file", "ordinal", "recording", "log_time_ns", "msg_type",
                 F.octet_length("payload").alias("bytes"))
         .dropDuplicates(["file", "ordinal"])
         .withColumn("day", F.date_from_unix_date(text.floor_div(F.col("log_time_ns"), text.NS_PER_DAY).cast("int"))))
    per_file = m.groupBy("day", "recording", "file").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"),
        F.count_if(F.col("msg_type") == config.POINTCLOUD_TYPE).alias("s"))
    return per_file.groupBy("day").agg(
        F.count_distinct("recording").alias("n_recordings"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").alias("n_messages"),
        F.sum("b").cast("long").alias("payload_bytes"),
        F.sum("s").alias("n_sweeps"))


def message_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recorder latency (log time minus header stamp) per topic: exact n/min/max, sketched quantiles."""
    # copies are identical, so the filter may run (and be pushed to the scan) before dedupe
    m = (distinct_messages(messages.filter(F.col("header_stamp_ns").isNotNull()),
                           "topic", "log_time_ns", "header_stamp_ns")
         .withColumn("lat", F.col("log_time_ns") - F.col("header_stamp_ns")))
    q = F.percentile_approx("lat", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), F.min("lat").alias("min_ns"), q.alias("_q"),
                 F.max("lat").alias("max_ns"))
            .select("topic", "n", "min_ns", F.col("_q")[0].alias("p50_ns"),
                    F.col("_q")[1].alias("p90_ns"), F.col("_q")[2].alias("p99_ns"), "max_ns"))


def topic_reach(messages: DataFrame) -> DataFrame:
    """Distinct logs and recordings per topic.

    Distinct (topic, recording, file) triples are combined map-side first, so the count is
    exact while the shuffle carries only one row per triple and partition.
    """
    triples = messages.select("topic", "recording", "file").distinct()
    return triples.groupBy("topic").agg(
        F.count_distinct("file").alias("n_files"),
        F.count_distinct("recording").alias("n_recordings"))


def split_continuity(messages: DataFrame) -> DataFrame:
    """Gap (or overlap) between consecutive splits of each recording."""
    per_file = messages.groupBy("recording", "file").agg(
        F.min("log_time_ns").alias("start_ns"), F.max("log_time_ns").alias("end_ns"))
    stem = paths.drop_suffix(paths.base_name("file"), config.LOG_SUFFIX)
    number = paths.split_number(stem)
    w = Window.partitionBy("recording").orderBy(number.asc_nulls_last(), paths.base_name("file"))
    nxt = (per_file.withColumn("next_file", F.lead("file").over(w))
           .withColumn("next_start_ns", F.lead("start_ns").over(w)))
    return (nxt.filter(F.col("next_file").isNotNull())
            .select("recording", F.col("file").alias("prev_file"), "next_file",
                    F.col("end_ns").alias("prev_end_ns"), "next_start_ns",
                    (F.col("next_start_ns") - F.col("end_ns")).alias("gap_ns")))


def component_faults(messages: DataFrame, topic: str = "/diagnostics") -> DataFrame:
    """Every period in which a component kept reporting a level above 0, per recording.

    Payloads are JSON texts with a list `status` of reports (name, level, message). Anything else
    on the topic is skipped, as are reports without a text name or an integer level. Reports of one
    component at the same time count as one, of the highest level. Repeated rows change nothing.
    """
    text = F.col("payload").cast("string")
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(text), text))

    def field(name: str, kind: str) -> Column:
        """A field of a report, if it has the JSON type that is asked for."""
        value = F.try_variant_get("report", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get("report", f"$.{name}", kind.lower()))

    reports = (messages.filter(F.col("topic") == topic)
               .select("recording", "log_time_ns", F.explode(F.try_variant_get(parsed, "$.status", "array<variant>")).alias("report"))
               .select("recording", "log_time_ns", field("name", "STRING").alias("component"), field("level", "BIGINT").alias("level"),
                       field("message", "STRING").alias("message"))
               .filter("component is not null and level is not null"))
    bad = F.col("level") > 0
    times = (reports.groupBy("recording", "component", "log_time_ns")
             .agg(F.max("level").alias("level"), F.collect_set(F.when(bad, F.col("message"))).alias("messages"))
             .withColumn("fine_ns", F.when(~bad, F.col("log_time_ns"))))
    # Reports above 0 belong together if the same fine report came last before them.
    since = windows.prior_max(times, ["recording", "component"], "log_time_ns", "fine_ns", "since_ns", windows.FAULT_BLOCK_NS)
    return (since.filter(bad).groupBy("recording", "component", "since_ns")
            .agg(F.min("log_time_ns").alias("start_ns"), F.max("log_time_ns").alias("end_ns"),
                 F.count(F.lit(1)).cast("int").alias("n_reports"), F.max("level").cast("int").alias("max_level"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("messages")))).alias("messages"))
            .drop("since_ns"))
