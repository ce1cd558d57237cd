"""Jobs that move recordings: upload to the ingest server, backup, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.operators import copier
from sensorlake.operators import transfers as tr
from sensorlake.sources.tables import Tables


def transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, failures, upload, wall and idle time per upload or backup run."""
    return tr.transfer_report(Tables(spark, tables_dir).transfers)


def transfer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer's position in its run and its throughput."""
    return tr.transfer_progress(Tables(spark, tables_dir).transfers)


def transfer_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of per-file throughput per transfer job."""
    return tr.transfer_rate_quantiles(Tables(spark, tables_dir).transfers)


def plan_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that still have to be copied to the ingest server."""
    t = Tables(spark, tables_dir)
    return tr.plan_mirror(t.log_files, t.transfers)


def backup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which logs and manifests of each directory are safely backed up."""
    t = Tables(spark, tables_dir)
    return tr.backup_coverage(t.log_files, t.transfers)


def upload_recordings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Send every pending log (staged copy if any) and manifest to the ingest server.

    With no `store` the run is a dry run: the plan is returned with status `ok`. With a
    store, files are copied by the executors and each attempt gets a status row.
    """
    t = Tables(spark, tables_dir)
    plan = tr.upload_plan(t.log_files, t.transfers).withColumn(
        "key", F.expr(f"substr(dst_uri, {len(config.INGEST_ROOT) + 1})"))
    done = copier.copy_files(plan, store, dry_run=store is None)
    return done.select("recording", "seq_no", "src_path", "dst_uri", "size_bytes", "status", "elapsed_s")


def backup_recordings(spark: SparkSession, tables_dir: str, store: str | None = None,
                      bucket: str = config.BACKUP_BUCKET) -> DataFrame:
    """Back up each directory's top-level logs, then its manifest; a dry run without a store."""
    t = Tables(spark, tables_dir)
    plan = tr.backup_plan(t.log_files, bucket)
    done = copier.copy_files(plan, store, dry_run=store is None)
    uuid = F.lit(config.DRYRUN_UUID) if store is None else F.when(
        F.col("status") == "ok", F.md5("key")).otherwise(F.lit(config.UPLOAD_FAIL))
    return done.select("recording", "item_pos", "src_path", "key", "dst_uri", uuid.alias("uuid"))
