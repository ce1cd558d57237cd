"""Jobs over the recordings listing and the ingested messages.

Each job takes a session and the folder holding the fleet tables, and returns a lazy
DataFrame; nothing runs until a sink or an action asks for rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import catalog as cat
from sensorlake.operators import messages as msg
from sensorlake.operators import transfers
from sensorlake.sources import exports, listing
from sensorlake.sources.tables import Tables


def scan_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log under the recordings root, staged copies left out."""
    return listing.scan_log_files(Tables(spark, tables_dir).log_files)


def scan_recording_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest expanded into the split paths it expects, in order."""
    return listing.scan_recording_manifests(Tables(spark, tables_dir).manifests)


def topic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, first-seen type and type count per log file and topic."""
    return msg.topic_stats(Tables(spark, tables_dir).messages)


def log_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last message time and duration of every ingested or listed log."""
    t = Tables(spark, tables_dir)
    return msg.log_durations(t.messages, listing.scan_log_files(t.log_files))


def catalog_log_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resource catalog: one record per listed log with its topic counts and types."""
    t = Tables(spark, tables_dir)
    return cat.resource_catalog(listing.scan_log_files(t.log_files), t.messages)


def recording_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories holding logs with counts and bytes, plus the fleet total."""
    return cat.recording_inventory(listing.scan_log_files(Tables(spark, tables_dir).log_files))


def order_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of each directory's logs under the merge and upload orderings."""
    return cat.order_splits(listing.scan_log_files(Tables(spark, tables_dir).log_files))


def select_split_range(spark: SparkSession, tables_dir: str, start: int = 1, end: int = 3) -> DataFrame:
    """Logs at sorted positions start..end of every directory."""
    return cat.select_split_range(listing.scan_log_files(Tables(spark, tables_dir).log_files),
                                  start, end)


def recording_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against received splits per recording directory."""
    t = Tables(spark, tables_dir)
    manifests = t.manifests
    dirs = listing.scan_recording_manifests(manifests)
    manifest_dirs = listing.with_location(manifests).filter("name = 'metadata.yaml'")
    return cat.recording_completeness(dirs, manifest_dirs, listing.scan_log_files(t.log_files))


def catalog_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed logs without messages and ingested files missing from the listing."""
    t = Tables(spark, tables_dir)
    return cat.catalog_consistency(listing.scan_log_files(t.log_files), t.messages)


def recording_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time range, files, messages and listed bytes per recording directory."""
    t = Tables(spark, tables_dir)
    return cat.recording_summary(listing.scan_log_files(t.log_files), t.messages)


def topic_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message rate and median gap per log and topic."""
    return msg.topic_rates(Tables(spark, tables_dir).messages)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages written after a later-stamped one in the same log."""
    return msg.late_messages(Tables(spark, tables_dir).messages)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages ingested more than once, and whether their copies agree."""
    return msg.duplicate_messages(Tables(spark, tables_dir).messages)


def topic_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics whose message type changes inside a log."""
    return msg.topic_type_changes(Tables(spark, tables_dir).messages)


def daily_fleet_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the fleet recorded per UTC day."""
    return msg.daily_fleet_volume(Tables(spark, tables_dir).messages)


def message_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorder latency distribution per topic."""
    return msg.message_latency_quantiles(Tables(spark, tables_dir).messages)


def topic_reach_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many logs and recordings each topic appears."""
    return msg.topic_reach(Tables(spark, tables_dir).messages)


def split_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time gap or overlap between consecutive splits of each recording."""
    return msg.split_continuity(Tables(spark, tables_dir).messages)


def recording_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each recording has come from arrival to backup, and what it waits for."""
    t = Tables(spark, tables_dir)
    return cat.recording_lifecycle(
        recording_completeness(spark, tables_dir), listing.scan_recording_manifests(t.manifests),
        exports.sequences(t.export_manifests), t.label_registry, transfers.backup_coverage(t.log_files, t.transfers))


def component_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a vehicle component reported a fault."""
    return msg.component_faults(Tables(spark, tables_dir).messages)
