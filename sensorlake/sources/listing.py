"""The recordings listing: logs, manifests and the directories that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths


def with_location(listing: DataFrame, root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """Add rel_path, recording (parent directory) and name to listing rows."""
    rel = paths.strip_root("path", root)
    return (listing
            .withColumn("rel_path", rel)
            .withColumn("recording", paths.parent_dir("rel_path"))
            .withColumn("name", paths.base_name("rel_path")))


def scan_log_files(log_files: DataFrame, root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """Every log under the root: `.mcap` files outside staging directories.

    A nested log belongs to its own directory only (`<rec>/sub`). Zero-length and
    `_`-prefixed names are logs too; partial uploads (`.mcap.part`) are not.
    """
    logs = log_files.filter(paths.is_log_path("path") & F.col("path").startswith(root))
    return (with_location(logs, root)
            .select("path", "recording", "rel_path", "name", "size_bytes", "modified"))


def manifest_files(log_files: DataFrame, root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """Listed recording manifests (`metadata.yaml`)."""
    rows = with_location(log_files.filter(F.col("path").startswith(root)), root)
    return rows.filter(F.col("name") == config.MANIFEST_NAME).select(
        "path", "recording", "rel_path", "name", "size_bytes", "modified")


def scan_recording_manifests(manifests: DataFrame, root: str = config.RECORDINGS_ROOT) -> DataFrame:
    """One row per manifest entry: the splits a recording expects, in list order."""
    rel = paths.strip_root("path", root)
    return (manifests
            .select(paths.parent_dir(rel).alias("recording"),
                    F.posexplode(F.col("rosbag2_bagfile_information.relative_file_paths")))
            .select("recording", F.col("pos").cast("int").alias("pos"),
                    F.concat_ws("/", "recording", "col").alias("rel_path")))
