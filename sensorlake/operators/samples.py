"""Labelling samples: which sequences are accepted, their lidar and camera frames, and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths
from sensorlake.operators import joins


def accepted_sequences(flags: DataFrame, pose_ok: DataFrame, frames: DataFrame,
                       rigs: DataFrame) -> DataFrame:
    """Sequences ready for a sample.

    Non-empty rosbags and sync groups, a ledger, a transforms file, a trajectory with one
    pose per frame, and a placed rig (calibration, grid cell, extrinsics) for every camera
    its frames use.
    """
    base = flags.filter((F.size("rosbags") > 0) & (F.size("time_sync_groups") > 0)
                        & F.col("has_ledger") & F.col("has_transforms"))
    base = base.select("dataset", "sequence").join(pose_ok, ["dataset", "sequence"], "left_semi")
    used = (frames.select("dataset", "sequence", F.explode("cameras").alias("c"))
            .select("dataset", "sequence", F.col("c.name").alias("camera")).distinct())
    placed = rigs.filter(F.col("status") == "ok").select("dataset", "sequence", "camera")
    unplaced = used.join(placed, ["dataset", "sequence", "camera"], "left_anti").select(
        "dataset", "sequence").distinct()
    return base.join(unplaced, ["dataset", "sequence"], "left_anti")


def pointcloud_frames(frames: DataFrame, poses: DataFrame, ledgers: DataFrame, rigs: DataFrame,
                      accepted: DataFrame, default_z: float = config.DEFAULT_Z) -> DataFrame:
    """The lidar sensor's frames: cloud URL, stamp text, ego pose and calibrated images."""
    f = frames.join(accepted, ["dataset", "sequence"], "left_semi")
    urls = ledgers.select("dataset", "sequence", "global_id", "s3_url")
    cams = (f.select("dataset", "sequence", "frame_idx", F.posexplode("cameras").alias("slot", "c"))
            .select("dataset", "sequence", "frame_idx", "slot", F.col("c.name").alias("camera"),
                    F.col("c.global_id").alias("global_id"))
            .join(urls, ["dataset", "sequence", "global_id"], "left")
            .join(rigs, ["dataset", "sequence", "camera"], "left"))
    image = F.struct(
        F.concat(F.lit("camera_"), F.col("camera")).alias("name"), F.col("s3_url").alias("url"),
        "row", "col", "intrinsic_matrix",
        F.struct("x", "y", "z").alias("translation"), F.struct("qx", "qy", "qz", "qw").alias("rotation"))
    images = (cams.groupBy("dataset", "sequence", "frame_idx")
              .agg(F.sort_array(F.collect_list(F.struct("slot", image.alias("img")))).alias("imgs")))
    p = poses.withColumnRenamed("pose_idx", "frame_idx")
    lidar_url = urls.withColumnRenamed("global_id", "lidar_id").withColumnRenamed("s3_url", "url")
    out = (f.join(lidar_url, ["dataset", "sequence", "lidar_id"], "left")
           .join(p, ["dataset", "sequence", "frame_idx"], "left")
           .join(images, ["dataset", "sequence", "frame_idx"], "left"))
    img_type = images.schema["imgs"].dataType
    return out.select(
        "dataset", "sequence", "frame_idx", "url",
        F.col("stamp_ns").cast("string").alias("timestamp"),
        F.concat(F.lit("frame_"), F.col("frame_idx").cast("string")).alias("name"),
        F.struct("x", "y", "z").alias("position"), F.struct("qx", "qy", "qz", "qw").alias("heading"),
        F.lit(default_z).alias("default_z"),
        F.transform(F.coalesce("imgs", F.array().cast(img_type)), lambda e: e["img"]).alias("images"))


def labelling_images(frames: DataFrame, ledgers: DataFrame, rigs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted frame, its calibrated images in the labelling format, in frame order.

    Each image carries url, grid cell, intrinsics, extrinsics (camera to lidar),
    Brown-Conrady distortion, the OpenCV camera convention and `camera_<id>`.
    """
    f = frames.join(accepted, ["dataset", "sequence"], "left_semi")
    urls = ledgers.select("dataset", "sequence", "global_id", "s3_url")
    cams = (f.select("dataset", "sequence", "frame_idx", F.posexplode("cameras").alias("slot", "c"))
            .select("dataset", "sequence", "frame_idx", "slot", F.col("c.name").alias("camera"),
                    F.col("c.global_id").alias("global_id"))
            .join(urls, ["dataset", "sequence", "global_id"], "left")
            .join(rigs, ["dataset", "sequence", "camera"], "left"))
    image = F.struct(
        F.col("s3_url").alias("url"), "row", "col",
        F.struct("intrinsic_matrix").alias("intrinsics"),
        F.struct(F.struct("x", "y", "z").alias("translation"),
                 F.struct("qx", "qy", "qz", "qw").alias("rotation")).alias("extrinsics"),
        F.struct(F.lit(config.DISTORTION_MODEL).alias("model"),
                 F.struct("k1", "k2", "k3", "p1", "p2").alias("coefficients")).alias("distortion"),
        F.lit("OpenCV").alias("camera_convention"),
        F.concat(F.lit("camera_"), F.col("camera")).alias("name"))
    return (cams.groupBy("dataset", "sequence", "frame_idx")
            .agg(F.sort_array(F.collect_list(F.struct("slot", image.alias("img")))).alias("_i"))
            .select("dataset", "sequence", "frame_idx", F.transform("_i", lambda e: e["img"]).alias("images")))


def multisensor_samples(frames: DataFrame, accepted: DataFrame, layout: DataFrame) -> DataFrame:
    """Nine sensors per accepted sequence: the lidar, then the eight cameras in grid order."""
    f = frames.join(accepted, ["dataset", "sequence"], "left_semi")
    n_frames = f.groupBy("dataset", "sequence").agg(F.count(F.lit(1)).cast("int").alias("n"))
    per_cam = (f.select("dataset", "sequence", "frame_idx", F.explode("cameras").alias("c"))
               .groupBy("dataset", "sequence", F.col("c.name").alias("camera"))
               .agg(F.count_distinct("frame_idx").cast("int").alias("n")))
    lidar = n_frames.select("dataset", "sequence", F.lit(0).alias("sensor_pos"),
                            F.lit(config.LIDAR_SENSOR_NAME).alias("sensor"),
                            F.lit(config.POINTCLOUD_TASK).alias("task_type"), F.col("n").alias("n_frames"))
    grid = joins.for_each_config_row(accepted, layout.select("camera", "camera_pos"))
    cams = (grid.join(per_cam, ["dataset", "sequence", "camera"], "left")
            .select("dataset", "sequence", (F.col("camera_pos") + 1).cast("int").alias("sensor_pos"),
                    F.concat(F.lit("camera_"), F.col("camera")).alias("sensor"),
                    F.lit(config.IMAGE_TASK).alias("task_type"),
                    F.coalesce("n", F.lit(0)).cast("int").alias("n_frames")))
    return lidar.unionByName(cams)


def registry_sets(label_registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registered dataset names, and registered (dataset, sequence) samples, deduplicated."""
    datasets = (label_registry.filter(F.col("kind") == "dataset").select("dataset").distinct())
    samples = (label_registry.filter(F.col("kind") == "sample")
               .select("dataset", "sequence").distinct())
    return datasets, samples


def write_decisions(accepted: DataFrame, label_registry: DataFrame) -> DataFrame:
    """For each accepted sequence: `exists`, `added` or `no_dataset`."""
    datasets, samples = registry_sets(label_registry)
    out = (accepted.join(samples.withColumn("_s", F.lit(True)), ["dataset", "sequence"], "left")
           .join(datasets.withColumn("_d", F.lit(True)), "dataset", "left"))
    action = F.when(F.col("_s"), "exists").when(F.col("_d"), "added").otherwise("no_dataset")
    return out.select("dataset", "sequence", action.alias("action"))


def dataset_summary(sequences: DataFrame, accepted: DataFrame, label_registry: DataFrame) -> DataFrame:
    """Per dataset: sequences that became new samples, the total, and the skipped ones in order."""
    _, samples = registry_sets(label_registry)
    created = (accepted.join(samples, ["dataset", "sequence"], "left_anti")
               .withColumn("created", F.lit(True)))
    s = sequences.select("dataset", "sequence").join(created, ["dataset", "sequence"], "left")
    key = F.struct(F.coalesce(
        F.regexp_extract("sequence", r"_([0-9]+)$", 1).try_cast("long"),
        F.lit(config.SEQUENCE_NUMBERLESS_RANK)).alias("n"), F.col("sequence").alias("name"))
    skipped = F.sort_array(F.collect_list(F.when(F.col("created").isNull(), key)))
    return (s.groupBy("dataset").agg(F.count("created").cast("int").alias("n_created"),
                                     F.count(F.lit(1)).cast("int").alias("n_total"),
                                     skipped.alias("_sk"))
            .select("dataset", "n_created", "n_total",
                    F.transform("_sk", lambda e: e["name"]).alias("skipped")))


def readme_text(dataset: F.Column) -> F.Column:
    return F.format_string(
        "Multi-sensor sequences of recording %s: one lidar sweep per frame with the matched "
        "images of eight cameras, for 3D cuboid and image labelling.", dataset)


def register_datasets(sequences: DataFrame, label_registry: DataFrame) -> DataFrame:
    """One labelling dataset per export directory; existing names are left untouched."""
    datasets, _ = registry_sets(label_registry)
    names = sequences.select("dataset").distinct()
    out = names.join(datasets.withColumn("_d", F.lit(True)), "dataset", "left")
    return out.select(
        "dataset", F.when(F.col("_d"), "exists").otherwise("created").alias("status"),
        F.lit(config.DATASET_TASK).alias("task_type"), F.lit(config.DATASET_CATEGORY).alias("category"),
        F.lit(True).alias("cuboid_rotation"), readme_text(F.col("dataset")).alias("readme"))


def labelling_datasets(sequences: DataFrame, label_registry: DataFrame, log_files: DataFrame,
                       recordings_root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """Registration status, ordered sequences and the first source split per dataset."""
    reg = register_datasets(sequences, label_registry).select("dataset", "status", "task_type")
    key = F.struct(F.coalesce(
        F.regexp_extract("sequence", r"_([0-9]+)$", 1).try_cast("long"),
        F.lit(config.SEQUENCE_NUMBERLESS_RANK)).alias("n"), F.col("sequence").alias("name"),
        F.when(F.size("rosbags") > 0, F.concat_ws("/", F.col("dataset"), F.get("rosbags", 0))).alias("split"))
    per = (sequences.groupBy("dataset").agg(F.sort_array(F.collect_list(key)).alias("_k"))
           .select("dataset", F.size("_k").cast("int").alias("n_sequences"),
                   F.transform("_k", lambda e: e["name"]).alias("sequences"),
                   F.col("_k")[0]["split"].alias("first_split")))
    listed = (log_files.filter(paths.is_log_path("path")).select(F.col("path").alias("_p")).distinct()
              .withColumn("_found", F.lit(True)))
    per = per.join(listed, F.concat(F.lit(recordings_root), F.col("first_split")) == F.col("_p"), "left")
    return (reg.join(per, "dataset")
            .select("dataset", "status", "task_type", "n_sequences", "sequences", "first_split",
                    F.coalesce("_found", F.lit(False)).alias("split_found")))
