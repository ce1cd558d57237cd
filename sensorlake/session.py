"""Spark session settings for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for dates, ANSI semantics, adaptive execution for
# skewed joins and coalesced shuffles, Arrow for the few vectorised Python steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (dedupe keys, per-recording sets) lives on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sensorlake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (time zone above all)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled"):
        spark.conf.set(key, JOB_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir`; jobs never invent a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = _local_fallback(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def _local_fallback(spark: SparkSession) -> str:
    """A fresh checkpoint folder for a local session that has none; clusters must set one."""
    import tempfile

    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")
    value = tempfile.mkdtemp(prefix="sensorlake-")
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, under the shared checkpoint folder.

    On a local session with no checkpoint folder configured, a new temporary folder is
    taken and recorded as the checkpoint folder; clusters must configure a shared one.
    """
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or _local_fallback(spark)
    return f"{base.rstrip('/')}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"
