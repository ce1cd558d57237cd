"""Per-sequence checks and joins of an export: validation, poses, assets and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths
from sensorlake.operators import joins
from sensorlake.sources import exports


def sequence_flags(export_manifests: DataFrame, asset_ledgers: DataFrame,
                   trajectory_files: DataFrame, transform_files: DataFrame,
                   root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One row per export manifest with presence flags for its side files."""
    seqs = exports.sequences(export_manifests, root)
    ledger = exports.ledger_dirs(asset_ledgers, root).withColumn("has_ledger", F.lit(True))
    tum = (exports.with_sequence(trajectory_files, root)
           .filter(F.col("path").endswith(config.TRAJECTORY_SUFFIX))
           .select("seq_dir").distinct().withColumn("has_trajectory", F.lit(True)))
    tf = (transform_files.select(paths.strip_root("path", root).alias("rel"))
          .filter(F.col("rel").endswith("/" + config.TRANSFORMS_SUFFIX))
          .select(F.expr(f"substr(rel, 1, length(rel) - {len(config.TRANSFORMS_SUFFIX) + 1})").alias("seq_dir"))
          .distinct().withColumn("has_transforms", F.lit(True)))
    out = seqs.join(ledger, "seq_dir", "left").join(tum, "seq_dir", "left").join(tf, "seq_dir", "left")
    return out.select("dataset", "sequence", "seq_dir", "rosbags", "time_sync_groups", "n_frames",
                      *[F.coalesce(c, F.lit(False)).alias(c)
                        for c in ("has_ledger", "has_trajectory", "has_transforms")])


def manifest_error() -> F.Column:
    return (F.when(F.coalesce(F.size("rosbags"), F.lit(-1)) <= 0, "no_rosbags")
            .when(F.coalesce(F.size("time_sync_groups"), F.lit(-1)) <= 0, "no_sync_groups"))


def validate_exports(flags: DataFrame) -> DataFrame:
    """First error of each sequence before publishing and before assembly."""
    publish = manifest_error()
    assemble = (F.when(publish.isNotNull(), publish)
                .when(~F.col("has_ledger"), "no_ledger")
                .when(~F.col("has_trajectory"), "no_trajectory")
                .when(~F.col("has_transforms"), "no_transforms"))
    staged = flags.select("dataset", "sequence", F.explode(F.array(
        F.struct(F.lit("publish").alias("stage"), publish.alias("error")),
        F.struct(F.lit("assemble").alias("stage"), assemble.alias("error")))).alias("s"))
    return staged.select("dataset", "sequence", "s.stage", F.col("s.error").isNull().alias("ok"), "s.error")


def link_sequences(export_manifests: DataFrame, log_files: DataFrame,
                   exports_root: str = config.EXPORTS_ROOT,
                   recordings_root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """Source split (`<dataset>/<rosbags[0]>`) of each sequence and whether it is listed."""
    seqs = exports.with_sequence(export_manifests, exports_root).select(
        "dataset", "sequence",
        F.when(F.size("rosbags") > 0, F.concat_ws("/", F.col("dataset"), F.get("rosbags", 0)))
        .alias("source"))
    listed = log_files.select(F.col("path").alias("_p")).distinct().withColumn("found", F.lit(True))
    joined = seqs.join(listed, F.concat(F.lit(recordings_root), F.col("source")) == F.col("_p"), "left")
    return joined.select("dataset", "sequence", "source", F.coalesce("found", F.lit(False)).alias("found"))


def pose_counts(export_manifests: DataFrame, traj_docs: DataFrame,
                root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Frame and pose counts of every sequence directory, with the pose-count verdict."""
    seqs = exports.sequences(export_manifests, root).select("dataset", "sequence", "n_frames")
    poses = traj_docs.select("dataset", "sequence", "n_poses", "parse_ok")
    both = seqs.join(poses, ["dataset", "sequence"], "full")
    n_frames = F.coalesce("n_frames", F.lit(0)).cast("int")
    n_poses = F.coalesce("n_poses", F.lit(0)).cast("int")
    parse_ok = F.coalesce("parse_ok", F.lit(True))
    ok = (n_frames == n_poses) & parse_ok
    return both.select("dataset", "sequence", n_frames.alias("n_frames"), n_poses.alias("n_poses"),
                       parse_ok.alias("parse_ok"), ok.alias("ok"),
                       F.when(ok, None).when(n_frames != n_poses, "InvalidPoseCountError")
                       .otherwise("malformed_trajectory").alias("error"))


def matched_pose_sequences(export_manifests: DataFrame, traj_docs: DataFrame,
                           root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Sequences whose parsed trajectory has exactly one pose per frame."""
    seqs = exports.sequences(export_manifests, root).select("dataset", "sequence", "n_frames")
    return (seqs.join(traj_docs.filter("parse_ok").select("dataset", "sequence", "n_poses"),
                      ["dataset", "sequence"])
            .filter(F.col("n_frames") == F.col("n_poses")).select("dataset", "sequence"))


def attach_poses(frames: DataFrame, poses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Frame i takes pose i, for sequences whose counts agree."""
    f = frames.join(accepted, ["dataset", "sequence"], "left_semi")
    p = poses.withColumnRenamed("pose_idx", "frame_idx")
    return f.join(p, ["dataset", "sequence", "frame_idx"]).select(
        "dataset", "sequence", "frame_idx", "stamp_ns", "x", "y", "z", "qx", "qy", "qz", "qw")


def pose_frame_skew(frames: DataFrame, poses: DataFrame, accepted: DataFrame) -> DataFrame:
    """How far each pose's own timestamp lies from its frame's stamp, per sequence."""
    paired = (frames.join(accepted, ["dataset", "sequence"], "left_semi")
              .join(poses.withColumnRenamed("pose_idx", "frame_idx"), ["dataset", "sequence", "frame_idx"]))
    pose_ns = (F.col("timestamp") * F.lit(1_000_000_000)).cast("decimal(38,0)").cast("long")
    skew = pose_ns - F.col("stamp_ns")
    return (paired.withColumn("skew", skew).groupBy("dataset", "sequence").agg(
        F.count(F.lit(1)).cast("int").alias("n_frames"),
        F.max(F.abs("skew")).alias("max_abs_skew_ns"),
        F.count_if(F.abs("skew") > 10_000_000).cast("int").alias("n_over_10ms")))


def attach_assets(frames: DataFrame, ledgers: DataFrame, ledger_seqs: DataFrame) -> DataFrame:
    """Ledger URL and upload status of every lidar and camera asset of every frame."""
    assets = exports.frame_assets(frames.join(ledger_seqs, ["dataset", "sequence"], "left_semi"))
    led = ledgers.select("dataset", "sequence", "global_id", "s3_url")
    joined = assets.join(led, ["dataset", "sequence", "global_id"], "left")
    status = (F.when(F.col("s3_url").isNull(), "missing")
              .when(F.col("s3_url") == config.UPLOAD_FAIL, "upload_fail").otherwise("ok"))
    return joined.select("dataset", "sequence", "frame_idx", "slot", "sensor", "global_id", "s3_url",
                         status.alias("status"))


def plan_assets(frames: DataFrame) -> DataFrame:
    """Files each sequence must publish: one per asset id, the last entry winning."""
    assets = exports.frame_assets(frames)
    return (assets.groupBy("dataset", "sequence", "global_id").agg(
        F.max_by(F.struct("sensor", "file"), F.struct("frame_idx", "slot")).alias("w"),
        F.count(F.lit(1)).cast("int").alias("n_refs"))
        .select("dataset", "sequence", "global_id", F.col("w.sensor").alias("sensor"),
                F.col("w.file").alias("local_file"),
                F.regexp_replace(F.concat_ws("/", "dataset", "sequence", "w.file"), "/+", "/").alias("key"),
                "n_refs"))


def _id_sorted(ids: F.Column) -> F.Column:
    keyed = F.transform(ids, lambda i: F.struct(i.try_cast("long").alias("n"), i.alias("id")))
    ordered = F.array_sort(keyed, lambda a, b: (
        F.when(a["n"].isNull() & b["n"].isNotNull(), 1)
        .when(a["n"].isNotNull() & b["n"].isNull(), -1)
        .when(a["n"] < b["n"], -1).when(a["n"] > b["n"], 1)
        .when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0)))
    return F.transform(ordered, lambda e: e["id"])


def ledger_failures(asset_ledgers: DataFrame, frames: DataFrame,
                    root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Per ledger: asset count, failed uploads, and frame assets missing from the map."""
    led = exports.with_sequence(asset_ledgers, root).select("dataset", "sequence", "assets_ids")
    ids = (exports.frame_assets(frames).groupBy("dataset", "sequence")
           .agg(F.collect_set("global_id").alias("frame_ids")))
    both = led.join(ids, ["dataset", "sequence"], "left")
    keys = F.map_keys("assets_ids")
    failed = F.filter(keys, lambda k: (F.col("assets_ids")[k]["uuid"] == config.UPLOAD_FAIL)
                      | (F.col("assets_ids")[k]["s3_url"] == config.UPLOAD_FAIL))
    missing = F.filter(F.coalesce("frame_ids", F.array().cast("array<string>")),
                       lambda i: ~F.array_contains(keys, i))
    return both.select("dataset", "sequence", F.size("assets_ids").cast("int").alias("n_assets"),
                       _id_sorted(failed).alias("failed_ids"), _id_sorted(missing).alias("missing_ids"))


def layout_table(spark: SparkSession) -> DataFrame:
    """The fixed camera grid as a tiny table (eight rows), with exact size statistics."""
    rows = ", ".join(f"('{name}', {pos}, {row}, {col})"
                     for pos, (name, row, col) in enumerate(config.CAMERA_LAYOUT))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS grid(camera, camera_pos, row, col)")


def image_sequences(frames: DataFrame, ledgers: DataFrame, ledger_seqs: DataFrame,
                    layout: DataFrame) -> DataFrame:
    """Each published sequence's frames regrouped by camera, gaps kept, silent cameras empty."""
    cams = (frames.join(ledger_seqs, ["dataset", "sequence"], "left_semi")
            .select("dataset", "sequence", "frame_idx", F.posexplode("cameras").alias("slot", "c"))
            .select("dataset", "sequence", "frame_idx", "slot", F.col("c.name").alias("camera"),
                    F.col("c.global_id").alias("global_id")))
    last = (cams.groupBy("dataset", "sequence", "camera", "frame_idx")
            .agg(F.max_by("global_id", "slot").alias("global_id")))
    urls = last.join(ledgers.select("dataset", "sequence", "global_id", "s3_url"),
                     ["dataset", "sequence", "global_id"], "left")
    per_cam = urls.groupBy("dataset", "sequence", "camera").agg(
        F.sort_array(F.collect_list(F.struct("frame_idx", "s3_url"))).alias("fr"))
    grid = joins.for_each_config_row(ledger_seqs, layout.select("camera", "camera_pos"))
    out = grid.join(per_cam, ["dataset", "sequence", "camera"], "left")
    framed = F.transform(F.coalesce("fr", F.array().cast("array<struct<frame_idx:int,s3_url:string>>")),
                         lambda e: F.struct(e["s3_url"].alias("url"),
                                            F.concat(F.lit("frame_"), e["frame_idx"].cast("string")).alias("name")))
    return out.select("dataset", "sequence", "camera", framed.alias("frames"),
                      F.size(framed).cast("int").alias("n_images"))
