"""Access to the fleet's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "messages", "log_files", "manifests", "export_manifests", "trajectory_files",
    "calibration_files", "transform_files", "asset_ledgers", "label_registry",
    "transfers", "export_rules", "merge_profiles", "label_taxonomy", "raw_files",
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: `Tables(spark, dir).messages` reads `<dir>/messages.parquet`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
