"""End-to-end jobs: ingest, compaction, checksums, export, publishing and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import text
from sensorlake import config
from sensorlake.operators import catalog as cat
from sensorlake.operators import copier, files, joins
from sensorlake.operators import messages as msg_ops
from sensorlake.operators import samples as smp
from sensorlake.operators import sequences as sq
from sensorlake.operators import sync
from sensorlake.plans.labelling import ExportTree
from sensorlake.session import work_dir
from sensorlake.sources import listing
from sensorlake.sources.tables import Tables

# Store settings used by publishing when none are given.
DEFAULT_ENDPOINT = "https://labels-store.invalid"
DEFAULT_PROJECT = "fleetlab"
DEFAULT_BUCKET = "raw-assets"


# ---- ingest ----

def clean_messages(messages: DataFrame, log_files: DataFrame,
                   root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """One row per (file, ordinal) with its UTC date, sensor stamp and listing flag."""
    listed = (log_files.select(F.col("path")).distinct()
              .select(listing.paths.strip_root("path", root).alias("file"))
              .filter(F.col("file").isNotNull()).withColumn("listed", F.lit(True)))
    m = messages.dropDuplicates(["file", "ordinal"])
    m = msg_ops.with_stamp(m).withColumn(
        "log_date", F.date_from_unix_date(text.floor_div(F.col("log_time_ns"), text.NS_PER_DAY).cast("int")))
    m = m.join(listed, "file", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return m.select("recording", "file", "ordinal", "topic", "msg_type", "log_time_ns", "header_stamp_ns",
                    "stamp_ns", "payload", "log_date", "listed")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the Hadoop filesystem that serves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_into_messages(spark: SparkSession, clean: DataFrame, table_path: str) -> int:
    """Append rows whose (file, ordinal) the table lacks; a rerun or resumed run adds nothing.

    Only the partitions of recordings that have rows to add are compared.
    Each append is one job commit, so a stopped run leaves no partial rows behind.
    Returns the number of rows appended.
    """
    staged = work_dir(spark, "ingest-stage")
    clean.write.parquet(staged)
    added = spark.read.parquet(staged)
    if path_exists(spark, table_path):
        stored = spark.read.schema(clean.schema).parquet(table_path).select("recording", "file", "ordinal")
        touched = joins.broadcast_if_small(added.select("recording").distinct())
        new = added.join(stored.join(touched, "recording", "left_semi"), ["file", "ordinal"], "left_anti")
        new.select(*clean.columns).write.parquet(f"{staged}-new")
        added = spark.read.parquet(f"{staged}-new")
    count = added.count()
    # Range partitions split a file holding a large share of the rows across several tasks.
    (added.repartitionByRange("recording", "file", "ordinal").sortWithinPartitions("recording", "file", "ordinal")
     .write.mode("append").partitionBy("recording").parquet(table_path))
    return count


def ingest_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean messages table: copies merged, stamps, dates and listing flags added."""
    t = Tables(spark, tables_dir)
    return clean_messages(t.messages, t.log_files)


# ---- compaction and checksums ----

def compact_logs(spark: SparkSession, tables_dir: str, out: str | None = None,
                 block_bytes: int = config.COMPACT_BLOCK_BYTES, with_status: bool = False) -> DataFrame:
    """Rewrite each log's messages as zstd Parquet with large row groups; sizes before and after.

    Output is range-partitioned and sorted by (file, topic, log time, ordinal), so each
    log's folder holds its rows in order across part files, and a large log spreads over
    several tasks instead of one. With `with_status`, each log also gets `ok`, or
    `failed` when no output was found for it.
    """
    t = Tables(spark, tables_dir)
    out = out or work_dir(spark, "compacted-logs")
    m = t.messages.dropDuplicates(["file", "ordinal"])
    keys = ["file", "topic", "log_time_ns", "ordinal"]
    (m.withColumn("log", F.col("file"))
     .repartitionByRange("log", "topic", "log_time_ns", "ordinal")
     .sortWithinPartitions("log", *keys[1:])
     .write.mode("overwrite").option("compression", "zstd")
     .option("parquet.block.size", block_bytes)
     .partitionBy("log").parquet(out))
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(out)
             .groupBy(F.col("log").alias("file")).agg(F.sum("length").alias("compacted_bytes")))
    stats = m.groupBy("file").agg(F.count(F.lit(1)).alias("n_messages"),
                                  F.sum(F.octet_length("payload")).cast("long").alias("payload_bytes"))
    listed = t.log_files.select(listing.paths.strip_root("path", config.RECORDINGS_ROOT).alias("file"),
                                F.col("size_bytes").alias("listed_bytes"))
    report = (stats.join(listed, "file", "left").join(sizes, "file", "left")
              .select("file", "n_messages", "payload_bytes", "listed_bytes",
                      F.col("compacted_bytes").cast("long").alias("compacted_bytes"),
                      F.when(F.col("compacted_bytes").isNotNull(), "ok").otherwise("failed").alias("status")))
    return report if with_status else report.drop("status")


def file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed size, bytes read and MD5 of every listed log, hashed in chunks by the executors."""
    logs = listing.scan_log_files(Tables(spark, tables_dir).log_files)
    hashed = files.file_checksums(logs.select("path", "rel_path", "size_bytes"))
    return hashed.select("rel_path", "path", "size_bytes", "read_bytes", F.col("md5").alias("hash"),
                         F.col("hash_status").alias("status"))


# ---- export ----

def export_matches(logs: DataFrame, manifests: DataFrame, messages: DataFrame, rules: DataFrame,
                   stepwise: bool = False) -> DataFrame:
    """Frames of every complete recording's splits with matched images (camera, ordinal) in rule order.

    With `stepwise`, the narrow rows of splits and frames are checkpointed. Both are used several
    times, and one plan that repeats all their joins takes much of the driver's memory.
    """
    def kept(df: DataFrame) -> DataFrame:
        return df.checkpoint() if stepwise else df

    expected = listing.scan_recording_manifests(manifests)
    manifest_dirs = listing.with_location(manifests)
    state = cat.recording_completeness(expected, manifest_dirs, logs)
    complete = state.filter("complete").select("recording")
    splits = cat.order_splits(logs.join(complete, "recording", "left_semi"))
    splits = splits.select("recording", F.concat_ws("/", "recording", "name").alias("file"), "name",
                           F.concat(F.lit("sequence_"), F.col("merge_pos").cast("string")).alias("sequence"))
    splits = kept(splits)
    chosen = messages.join(splits.select("file"), "file", "left_semi")
    frames, images = sync.sensor_messages(chosen, rules)
    frames = kept(frames)
    cams = (rules.withColumn("rule_pos", F.monotonically_increasing_id())
            .filter(F.col("type") == config.RULE_IMAGE)
            .select(F.element_at(F.split("topic_dir", "/"), -1).alias("camera"), "rule_pos"))
    matches = sync.nearest_images(frames, images, cams)
    per_frame = (matches.join(joins.broadcast_if_small(cams), "camera")
                 .groupBy("file", "frame_idx")
                 .agg(F.sort_array(F.collect_list(F.struct("rule_pos", "camera", "camera_ordinal"))).alias("_c")))
    out = frames.drop("recording").join(per_frame, ["file", "frame_idx"], "left").join(splits, "file")
    empty = F.array().cast("array<struct<rule_pos:bigint,camera:string,camera_ordinal:bigint>>")
    return out.select(F.col("recording").alias("dataset"), "sequence", "file", "name",
                      F.col("frame_idx").cast("int").alias("frame_idx"), "stamp_ns",
                      F.col("ordinal").alias("lidar_ordinal"), F.coalesce("_c", empty).alias("matched"))


def export_frames(logs: DataFrame, manifests: DataFrame, messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Frames of every complete recording's splits, with their matched cameras in rule order."""
    m = export_matches(logs, manifests, messages, rules)
    return m.select("dataset", "sequence", "frame_idx", "stamp_ns", "lidar_ordinal",
                    F.transform("matched", lambda c: c["camera"]).alias("cameras"))


def export_recording_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete recording's splits exported as sequences of synchronised frames."""
    t = Tables(spark, tables_dir)
    return export_frames(listing.scan_log_files(t.log_files), t.manifests, t.messages, t.export_rules)


def export_manifest_documents(frames: DataFrame) -> DataFrame:
    """One `export_metadata.yaml` body per sequence (JSON, which YAML readers accept)."""
    group = F.struct(
        F.struct(text.floor_div(F.col("stamp_ns"), text.NS_PER_S).alias("sec"),
                 F.pmod("stamp_ns", F.lit(1_000_000_000)).alias("nanosec")).alias("stamp"),
        F.struct(F.col("lidar_ordinal").cast("string").alias("global_id"),
                 F.format_string("lidar/top/%d.pcd", "lidar_ordinal").alias("file")).alias("lidar"),
        F.transform("cameras", lambda c: F.struct(c.alias("name"))).alias("cameras"))
    docs = frames.groupBy("dataset", "sequence").agg(
        F.sort_array(F.collect_list(F.struct("frame_idx", group.alias("g")))).alias("_g"))
    body = F.to_json(F.struct(F.transform("_g", lambda e: e["g"]).alias("time_sync_groups")))
    return docs.select(F.concat_ws("/", "dataset", "sequence", F.lit(config.EXPORT_MANIFEST_NAME)).alias("rel_path"),
                       body.alias("body"))


# ---- publishing ----

def written_ledgers(spark: SparkSession, ledger_root: str) -> DataFrame:
    """(dataset, sequence) of every ledger that earlier runs wrote under a folder."""
    if not path_exists(spark, ledger_root):
        return spark.createDataFrame([], "dataset string, sequence string")
    parts = F.split("path", "/")
    return files.list_files(spark, ledger_root, config.LEDGER_NAME).select(F.element_at(parts, -3).alias("dataset"), F.element_at(parts, -2).alias("sequence"))


def publish_plan(spark: SparkSession, tables_dir: str, ledgers: DataFrame | None = None,
                 tree: ExportTree | None = None) -> tuple[DataFrame, DataFrame]:
    """Assets to publish for valid, unpublished sequences, and the sequences skipped as published.

    A sequence is published if its export has a ledger, or if `ledgers` (dataset, sequence) lists it.
    The exports are those of `tree`, or else of the stored tables.
    """
    e = tree or ExportTree(spark, tables_dir)
    flags = e.flags.withColumn("error", sq.manifest_error())
    if ledgers is not None:
        listed = ledgers.select("dataset", "sequence").distinct().withColumn("_listed", F.lit(True))
        flags = (flags.join(listed, ["dataset", "sequence"], "left")
                 .withColumn("has_ledger", F.col("has_ledger") | F.coalesce("_listed", F.lit(False))).drop("_listed"))
    todo = flags.filter(F.col("error").isNull() & ~F.col("has_ledger")).select("dataset", "sequence")
    skipped = flags.filter(F.col("error").isNull() & F.col("has_ledger")).select("dataset", "sequence")
    assets = sq.plan_assets(e.frames.join(todo, ["dataset", "sequence"], "left_semi"))
    return assets, skipped


def publish_sequence_assets(spark: SparkSession, tables_dir: str, store: str | None = None,
                            endpoint: str = DEFAULT_ENDPOINT, project: str = DEFAULT_PROJECT,
                            bucket: str = DEFAULT_BUCKET,
                            exports_root: str = config.EXPORTS_ROOT, ledgers: DataFrame | None = None,
                            tree: ExportTree | None = None) -> DataFrame:
    """Ledger rows of every published asset; a dry run (no copy) without a store."""
    assets, _ = publish_plan(spark, tables_dir, ledgers, tree)
    plan = assets.withColumn("src_path", F.concat(F.lit(exports_root), F.col("key")))
    done = copier.copy_files(plan, store, dry_run=store is None)
    ok = F.col("status") == "ok"
    url = F.concat(F.lit(f"{endpoint}/{project}%3A{bucket}/"), F.col("key"))
    return done.select("dataset", "sequence", "global_id", "local_file", "key", F.col("key").alias("label"),
                       F.when(ok, F.md5("key")).otherwise(F.lit(config.UPLOAD_FAIL)).alias("uuid"),
                       F.when(ok, url).otherwise(F.lit(config.UPLOAD_FAIL)).alias("s3_url"),
                       F.when(ok, "ok").otherwise("failed").alias("status"))


def ledger_documents(published: DataFrame) -> DataFrame:
    """One `upload_metadata.json` per sequence: the asset map by id."""
    entry = F.struct("local_file", "label", "uuid", "s3_url")
    docs = published.groupBy("dataset", "sequence").agg(
        F.map_from_entries(F.collect_list(F.struct("global_id", entry))).alias("assets_ids"))
    return docs.select(F.concat_ws("/", "dataset", "sequence", F.lit(config.LEDGER_NAME)).alias("rel_path"),
                       F.to_json(F.struct("assets_ids")).alias("body"))


# ---- samples ----

def sample_documents(e: ExportTree) -> DataFrame:
    """The nested nine-sensor sample of every accepted sequence, as JSON text."""
    clouds = smp.pointcloud_frames(e.frames, e.poses, e.ledgers, e.shared_rigs, e.accepted).drop("images")
    pictures = smp.labelling_images(e.frames, e.ledgers, e.shared_rigs, e.accepted)
    clouds = clouds.join(pictures, ["dataset", "sequence", "frame_idx"], "left")
    lidar_frame = F.struct(
        F.struct(F.col("url"), F.lit("pcd").alias("type")).alias("pcd"),
        F.coalesce("images", F.array().cast(pictures.schema["images"].dataType)).alias("images"),
        "default_z", "name", "timestamp", F.struct(F.col("position"), F.col("heading")).alias("ego_pose"))
    lidar = (clouds.groupBy("dataset", "sequence")
             .agg(F.sort_array(F.collect_list(F.struct("frame_idx", lidar_frame.alias("f")))).alias("_f"))
             .select("dataset", "sequence", F.to_json(F.struct(
                 F.lit(config.LIDAR_SENSOR_NAME).alias("name"), F.lit(config.POINTCLOUD_TASK).alias("task_type"),
                 F.struct(F.transform("_f", lambda x: x["f"]).alias("frames")).alias("attributes"))).alias("lidar")))
    images = sq.image_sequences(e.frames, e.ledgers, e.accepted, e.layout)
    cam_json = F.to_json(F.struct(
        F.concat(F.lit("camera_"), F.col("camera")).alias("name"), F.lit(config.IMAGE_TASK).alias("task_type"),
        F.struct(F.transform("frames", lambda f: F.struct(F.struct(f["url"].alias("url")).alias("image"),
                                                          f["name"].alias("name"))).alias("frames"))
        .alias("attributes")))
    cams = (images.join(joins.broadcast_if_small(e.layout.select("camera", "camera_pos")), "camera")
            .groupBy("dataset", "sequence")
            .agg(F.sort_array(F.collect_list(F.struct("camera_pos", cam_json.alias("j")))).alias("_c")))
    both = lidar.join(cams, ["dataset", "sequence"], "left")
    sensors = F.concat(F.array("lidar"), F.transform(F.coalesce("_c", F.array()), lambda c: c["j"]))
    return both.select("dataset", "sequence", F.size(sensors).cast("int").alias("n_sensors"),
                       F.concat(F.lit('{"sensors": ['), F.array_join(sensors, ", "), F.lit("]}")).alias("sample"))


def assemble_multisensor_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted sequence's sample document and whether it is added to its dataset."""
    e = ExportTree(spark, tables_dir)
    decisions = smp.write_decisions(e.accepted, e.t.label_registry)
    return sample_documents(e).join(decisions, ["dataset", "sequence"]).select(
        "dataset", "sequence", "action", "n_sensors", "sample")


# ---- raw logs ----

def ingest_raw_logs(spark: SparkSession, recordings_dir: str, topics: list[str] | None = None,
                    n_partitions: int | None = None) -> DataFrame:
    """Message rows read straight from the log files under a recordings folder.

    Unreadable logs come back as rows with a status; `merge_into_messages` takes the
    readable rows (after `clean_messages`) into the messages table.
    """
    from sensorlake.sources import log_files, recording_files

    root_uri = f"file:{recordings_dir.rstrip('/')}/" if "://" not in recordings_dir else recordings_dir.rstrip("/") + "/"
    listing_rows = recording_files.list_files(spark, recordings_dir)
    return log_files.ingest_files(listing_rows, topics, n_partitions, root_uri)
