"""Read a recordings folder directly: the file listing, manifests, and arrivals as a stream.

The listing uses the `binaryFile` source without selecting `content`, so only file
metadata is read. Manifests are read whole and parsed from YAML. The arrival stream is
the union of two file streams over the same root: logs (metadata only) and manifests
(with content, which is small). Both give rows shaped like the stored `log_files` and
`manifests` tables, so every listing job runs on them unchanged.

Spark lists a file as soon as it appears, so producers must write under a hidden or
temporary name and rename when the file is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.sources.documents import yaml_to_json
from sensorlake.streaming import completion

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
MANIFEST_TEXT = ("rosbag2_bagfile_information struct<version:string,storage_identifier:string,"
                 "starting_time:struct<nanoseconds_since_epoch:string>,relative_file_paths:array<string>>")


def _uri(col: str = "path") -> F.Column:
    return F.regexp_replace(F.col(col), "^file:/+", "file:/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under `root` as (path, size_bytes, modified); file bytes are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .select(_uri().alias("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified")))


def _parse_manifests(raw: DataFrame) -> DataFrame:
    doc = F.from_json(yaml_to_json(F.col("content").cast("string")), MANIFEST_TEXT)
    info = doc["rosbag2_bagfile_information"]
    return raw.select(
        _uri().alias("path"), F.col("modificationTime").alias("modified"),
        F.struct(info["version"].try_cast("int").alias("version"),
                 info["storage_identifier"].alias("storage_identifier"),
                 F.struct(info["starting_time"]["nanoseconds_since_epoch"].try_cast("long")
                          .alias("nanoseconds_since_epoch")).alias("starting_time"),
                 info["relative_file_paths"].alias("relative_file_paths")).alias("rosbag2_bagfile_information"))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every `metadata.yaml` under `root`, parsed into the manifests table's columns."""
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
           .option("pathGlobFilter", config.MANIFEST_NAME).load(root))
    return _parse_manifests(raw)


def arrivals_stream(spark: SparkSession, root: str, root_uri: str | None = None) -> DataFrame:
    """Completed files under `root` as a stream of classified arrivals (see `completion`)."""
    root_uri = root_uri or f"file:{root.rstrip('/')}/"
    logs = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*" + config.LOG_SUFFIX).load(root)
            .select(_uri().alias("path"), F.col("modificationTime").alias("modified"),
                    F.lit(None).cast("array<string>").alias("entries")))
    manifests = _parse_manifests(
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
        .option("pathGlobFilter", config.MANIFEST_NAME).load(root))
    lists = manifests.select("path", "modified",
                             F.col("rosbag2_bagfile_information.relative_file_paths").alias("entries"))
    return completion.classify(logs.unionByName(lists), root_uri)
