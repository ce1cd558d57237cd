"""Export trees: sequences, their sync groups, asset ledgers and sidecar files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths

CAMERA_ASSET = "struct<name:string,global_id:string,file:string>"


def with_sequence(df: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Add dataset, sequence and seq_dir (`<dataset>/<sequence>`) from an export path."""
    rel = paths.strip_root("path", root)
    return (df.withColumn("dataset", paths.export_dataset(rel))
              .withColumn("sequence", paths.export_sequence(rel))
              .withColumn("seq_dir", paths.parent_dir(rel)))


def sequences(export_manifests: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One row per export manifest, with its frame count and validity flags."""
    groups = F.col("time_sync_groups")
    return (with_sequence(export_manifests, root)
            .select("dataset", "sequence", "seq_dir", "rosbags", "time_sync_groups",
                    F.coalesce(F.size(groups).cast("int"), F.lit(0)).alias("n_frames_raw"))
            .withColumn("n_frames", F.greatest(F.col("n_frames_raw"), F.lit(0)))
            .drop("n_frames_raw"))


def scan_sync_groups(export_manifests: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One row per time-synchronised frame: nanosecond stamp, lidar asset, ordered cameras."""
    seqs = with_sequence(export_manifests, root).select(
        "dataset", "sequence", F.posexplode("time_sync_groups").alias("frame_idx", "g"))
    return seqs.select(
        "dataset", "sequence",
        F.col("frame_idx").cast("int").alias("frame_idx"),
        (F.col("g.stamp.sec").cast("long") * F.lit(1_000_000_000)
         + F.col("g.stamp.nanosec").cast("long")).alias("stamp_ns"),
        F.col("g.lidar.global_id").alias("lidar_id"),
        F.col("g.lidar.file").alias("lidar_file"),
        F.coalesce(F.col("g.cameras"), F.array().cast(f"array<{CAMERA_ASSET}>")).alias("cameras"),
    )


def frame_assets(frames: DataFrame) -> DataFrame:
    """Frames flattened to one row per asset: the lidar at slot 0, then cameras at 1, 2, ..."""
    lidar = F.struct(F.lit("lidar").alias("sensor"), F.col("lidar_id").alias("global_id"),
                     F.col("lidar_file").alias("file"))
    cams = F.transform("cameras", lambda c: F.struct(c["name"].alias("sensor"),
                                                      c["global_id"].alias("global_id"),
                                                      c["file"].alias("file")))
    return (frames
            .select("dataset", "sequence", "frame_idx",
                    F.posexplode(F.concat(F.array(lidar), cams)).alias("slot", "a"))
            .select("dataset", "sequence", "frame_idx", F.col("slot").cast("int").alias("slot"),
                    "a.sensor", "a.global_id", "a.file"))


def scan_asset_ledgers(asset_ledgers: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One row per ledger entry, with an upload status."""
    rows = with_sequence(asset_ledgers, root).select(
        "dataset", "sequence", F.explode("assets_ids").alias("global_id", "v"))
    failed = (F.col("v.uuid") == config.UPLOAD_FAIL) | (F.col("v.s3_url") == config.UPLOAD_FAIL)
    return rows.select(
        "dataset", "sequence", "global_id",
        F.col("v.local_file").alias("local_file"), F.col("v.label").alias("label"),
        F.col("v.uuid").alias("uuid"), F.col("v.s3_url").alias("s3_url"),
        F.when(F.coalesce(failed, F.lit(False)), "failed").otherwise("ok").alias("status"))


def ledger_dirs(asset_ledgers: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Sequence directories that hold an `upload_metadata.json`."""
    return (with_sequence(asset_ledgers, root)
            .filter(paths.base_name("path") == config.LEDGER_NAME)
            .select("seq_dir").distinct())
