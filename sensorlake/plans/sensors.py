"""Jobs over sensor messages: routing, merging, synchronisation, decoding and trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import pointclouds as pc
from sensorlake.operators import sweeps
from sensorlake.operators import sync
from sensorlake.operators import topics
from sensorlake.plans.labelling import ExportTree
from sensorlake.sources import documents, listing
from sensorlake.sources.tables import Tables


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the export rules keep, with type, directory, offset and thinning rank."""
    t = Tables(spark, tables_dir)
    return topics.route_topics(t.messages, t.export_rules)


def filter_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message tagged with each merge profile that selects it."""
    t = Tables(spark, tables_dir)
    return topics.filter_topics(t.messages, t.merge_profiles)


def merge_log_range(spark: SparkSession, tables_dir: str, start: int = 1, end: int = 3,
                    recording: str | None = None) -> DataFrame:
    """Ranged, profile-filtered, time-ordered merge of every recording's splits (or one)."""
    t = Tables(spark, tables_dir)
    return topics.merge_log_range(listing.scan_log_files(t.log_files), t.messages, t.merge_profiles,
                                  start, end, recording)


def sync_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest camera image of every lidar sweep within the tolerance."""
    t = Tables(spark, tables_dir)
    return sync.sync_sensors(t.messages, t.export_rules)


def camera_sync_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lidar frames per log and camera that found an image."""
    t = Tables(spark, tables_dir)
    return sync.camera_sync_coverage(t.messages, t.export_rules)


def sync_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual distribution between matched images and frames per camera."""
    t = Tables(spark, tables_dir)
    return sync.sync_residual_quantiles(t.messages, t.export_rules)


def sensor_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long gaps in lidar and camera streams, and cameras absent from a log."""
    t = Tables(spark, tables_dir)
    return sync.sensor_dropouts(t.messages, t.export_rules)


def decode_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lidar message decoded into a typed point cloud."""
    return pc.decode_sensors(Tables(spark, tables_dir).messages)


def sweep_point_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep counts, sizes and maximum range per log."""
    return pc.sweep_point_stats(Tables(spark, tables_dir).messages)


def ego_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ego pose per lidar sweep from registering consecutive sweeps."""
    return pc.ego_trajectory(Tables(spark, tables_dir).messages)


def camera_info_calibrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrations decoded from every logged CameraInfo message."""
    return pc.decode_camera_info(Tables(spark, tables_dir).messages)


def tf_static_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rigid edges decoded from every logged static transform message."""
    return pc.decode_tf_static(Tables(spark, tables_dir).messages)


def sequence_point_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxel map of every exported sequence, its sweeps placed along the ego trajectory."""
    e = ExportTree(spark, tables_dir)
    return sweeps.sequence_point_maps(e.t.messages, e.sequences, e.poses)


def lidar_camera_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the lidar's points each placed camera of a sequence sees."""
    e = ExportTree(spark, tables_dir)
    return sweeps.lidar_camera_coverage(e.t.messages, e.sequences, e.rigs, documents.image_sizes(e.t.calibration_files))


def export_tree_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file the export of the complete recordings would write, with its size in bytes."""
    from pyspark.sql import functions as F

    from sensorlake.plans.export_tree import export_documents

    t = Tables(spark, tables_dir)
    docs = export_documents(listing.scan_log_files(t.log_files), t.manifests, t.messages, t.export_rules)
    return docs.select("rel_path", F.octet_length("body").alias("n_bytes"))
