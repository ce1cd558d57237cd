"""Jobs over export trees: documents, validation, poses, assets, rigs and samples."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.operators import samples as smp
from sensorlake.operators import sequences as sq
from sensorlake.operators import transforms as tfm
from sensorlake.sources import documents, exports, trajectories
from sensorlake.session import checkpoint_dir
from sensorlake.sources.tables import Tables


class _TableSet:
    """Fleet tables by name: given DataFrames first, else `<tables_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, tables_dir: str | None, given: dict[str, DataFrame]):
        self._tables = Tables(spark, tables_dir) if tables_dir else None
        self._given = given

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._given:
            return self._given[name]
        if self._tables is None:
            raise AttributeError(f"no table {name!r}")
        return getattr(self._tables, name)


class ExportTree:
    """The export tables of one fleet and the views derived from them.

    Views are lazy, except the camera rigs and the accepted sequences, which several
    outputs share: those are checkpointed to the shared checkpoint folder on first use,
    so later stages neither recompute the YAML parsing and transform folding nor carry
    their lineage.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 root: str = config.EXPORTS_ROOT, tables: dict[str, DataFrame] | None = None):
        """Read the export tables from `tables_dir`, or take them from `tables` (for example
        an export tree read from files by `sources.export_files`), with paths under `root`."""
        self.spark = spark
        self.root = root
        self.t = _TableSet(spark, tables_dir, tables or {})

    def _materialized(self, df: DataFrame) -> DataFrame:
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def frames(self) -> DataFrame:
        return exports.scan_sync_groups(self.t.export_manifests, self.root)

    @cached_property
    def sequences(self) -> DataFrame:
        return exports.sequences(self.t.export_manifests, self.root)

    @cached_property
    def traj_docs(self) -> DataFrame:
        return trajectories.trajectory_docs(self.t.trajectory_files, self.root)

    @cached_property
    def poses(self) -> DataFrame:
        return trajectories.poses_of(self.traj_docs)

    @cached_property
    def flags(self) -> DataFrame:
        t = self.t
        return sq.sequence_flags(t.export_manifests, t.asset_ledgers, t.trajectory_files, t.transform_files,
                                 self.root)

    @cached_property
    def ledgers(self) -> DataFrame:
        return exports.scan_asset_ledgers(self.t.asset_ledgers, self.root)

    @cached_property
    def ledger_seqs(self) -> DataFrame:
        return self.flags.filter("has_ledger").select("dataset", "sequence")

    @cached_property
    def pose_ok(self) -> DataFrame:
        return sq.matched_pose_sequences(self.t.export_manifests, self.traj_docs, self.root)

    @cached_property
    def calibrations(self) -> DataFrame:
        return documents.scan_calibrations(self.t.calibration_files, self.root)

    @cached_property
    def rigs(self) -> DataFrame:
        return tfm.camera_rigs(self.calibrations, self.t.transform_files, root=self.root)

    @cached_property
    def shared_rigs(self) -> DataFrame:
        return self._materialized(self.rigs)

    @cached_property
    def layout(self) -> DataFrame:
        return sq.layout_table(self.spark)

    @cached_property
    def accepted(self) -> DataFrame:
        return self._materialized(
            smp.accepted_sequences(self.flags, self.pose_ok, self.frames, self.shared_rigs))


def scan_sync_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per synchronised frame of every export manifest."""
    return ExportTree(spark, tables_dir).frames


def scan_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pose per trajectory line, for sequences whose chosen file parses."""
    return ExportTree(spark, tables_dir).poses


def trajectory_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences whose chosen trajectory file has a malformed line."""
    return trajectories.trajectory_rejects(Tables(spark, tables_dir).trajectory_files)


def scan_calibrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intrinsics and distortion per sequence and camera."""
    return ExportTree(spark, tables_dir).calibrations


def scan_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winning rigid edge per sequence and child frame."""
    return documents.scan_transforms(Tables(spark, tables_dir).transform_files)


def scan_asset_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per published asset of every ledger."""
    return ExportTree(spark, tables_dir).ledgers


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First error per sequence before publishing and before assembly."""
    return sq.validate_exports(ExportTree(spark, tables_dir).flags)


def link_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source split of each sequence and whether it is listed."""
    t = Tables(spark, tables_dir)
    return sq.link_sequences(t.export_manifests, t.log_files)


def check_pose_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pose per frame check for every sequence."""
    e = ExportTree(spark, tables_dir)
    return sq.pose_counts(e.t.export_manifests, e.traj_docs)


def attach_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ego pose of every frame, by position."""
    e = ExportTree(spark, tables_dir)
    return sq.attach_poses(e.frames, e.poses, e.pose_ok)


def pose_frame_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between pose timestamps and frame stamps per sequence."""
    e = ExportTree(spark, tables_dir)
    return sq.pose_frame_skew(e.frames, e.poses, e.pose_ok)


def trajectory_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, time span and mean speed of every trajectory."""
    return trajectories.trajectory_distance(ExportTree(spark, tables_dir).traj_docs)


def attach_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published URL and status of every frame asset."""
    e = ExportTree(spark, tables_dir)
    return sq.attach_assets(e.frames, e.ledgers, e.ledger_seqs)


def plan_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each sequence must publish, keyed by store key."""
    return sq.plan_assets(ExportTree(spark, tables_dir).frames)


def ledger_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed uploads and missing assets per ledger."""
    e = ExportTree(spark, tables_dir)
    return sq.ledger_failures(e.t.asset_ledgers, e.frames)


def image_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames regrouped by camera for every published sequence."""
    e = ExportTree(spark, tables_dir)
    return sq.image_sequences(e.frames, e.ledgers, e.ledger_seqs, e.layout)


def resolve_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform from every named frame into the lidar frame."""
    return tfm.resolve_transforms(Tables(spark, tables_dir).transform_files)


def camera_rigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intrinsics, distortion, grid cell and extrinsics per camera."""
    return ExportTree(spark, tables_dir).rigs


def transform_tree_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated children, roots, cycles and bad quaternions per tree."""
    return tfm.transform_tree_checks(Tables(spark, tables_dir).transform_files)


def pointcloud_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lidar frames of every accepted sequence with calibrated images."""
    e = ExportTree(spark, tables_dir)
    return smp.pointcloud_frames(e.frames, e.poses, e.ledgers, e.shared_rigs, e.accepted)


def multisensor_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine sensors of every accepted sequence's sample."""
    e = ExportTree(spark, tables_dir)
    return smp.multisensor_samples(e.frames, e.accepted, e.layout)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created, total and skipped sequences per dataset."""
    e = ExportTree(spark, tables_dir)
    return smp.dataset_summary(e.sequences, e.accepted, e.t.label_registry)


def write_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each accepted sequence's sample is added, exists, or has no dataset."""
    e = ExportTree(spark, tables_dir)
    return smp.write_decisions(e.accepted, e.t.label_registry)


def register_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelling dataset per export directory."""
    e = ExportTree(spark, tables_dir)
    return smp.register_datasets(e.sequences, e.t.label_registry)


def create_labelling_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration and ordered sequences of each dataset."""
    e = ExportTree(spark, tables_dir)
    return smp.labelling_datasets(e.sequences, e.t.label_registry, e.t.log_files)


def accepted_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences ready for a labelling sample."""
    return ExportTree(spark, tables_dir).accepted.select("dataset", "sequence").withColumn(
        "accepted", F.lit(True))


def calibration_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a camera's mounting or lens values changed from one sequence of a vehicle to the next."""
    return tfm.calibration_drift(ExportTree(spark, tables_dir).rigs)
