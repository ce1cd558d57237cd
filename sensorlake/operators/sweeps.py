"""Lidar sweeps placed in space: voxel maps along the ego trajectory, and what each camera sees of them.

Points never leave the task that reads their sweep. What comes out is one small row per voxel or
camera, and copies of a repeated message are dropped from those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import geometry as geo
from sensorlake.operators import joins
from sensorlake.operators import messages as msg_ops
from sensorlake.operators.pointclouds import POINT_BYTES, finite_points, quaternion_to_rotation

VOXEL_M = 0.5
SWEEP = ["dataset", "sequence", "file", "ordinal"]


def sequence_logs(sequences: DataFrame) -> DataFrame:
    """(dataset, sequence, file): the log that each sequence was exported from."""
    return (sequences.filter(F.size("rosbags") > 0)
            .select("dataset", "sequence", F.concat_ws("/", "dataset", F.get("rosbags", 0)).alias("file")))


def decodable_sweeps(messages: DataFrame, *columns: str) -> DataFrame:
    """Lidar messages with whole points; copies are still in."""
    return (msg_ops.with_stamp(messages.filter(F.col("msg_type") == config.POINTCLOUD_TYPE))
            .filter(F.coalesce(F.octet_length("payload"), F.lit(0)) % POINT_BYTES == 0)
            .select("file", "ordinal", "stamp_ns", *columns))


def per_sweep(rows: DataFrame, reduce: Callable[[np.ndarray, dict], list[tuple]], schema: str) -> DataFrame:
    """Reduce every sweep's finite points to a few rows that begin with the columns of `SWEEP`.

    `reduce` gets the points and the sweep's other columns. The payload column is `payload`.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}[part.split()[1]]
             for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                found = reduce(finite_points(row.pop("payload")), row)
                if found:
                    key = tuple(row[k] for k in SWEEP)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(zip(*(key + f for f in found)), types)], names=names)

    return rows.mapInArrow(run, schema)


# ---- maps ----

def poses_around(sweeps: DataFrame, poses: DataFrame) -> DataFrame:
    """Every sweep with the poses on both sides of its stamp, `before` and `after`.

    A sweep at the time of a pose has that pose on both sides. Of poses with equal timestamps the
    first line counts. Sweeps outside the trajectory are left out.
    """
    t = (F.col("timestamp") * F.lit(1_000_000_000)).cast("decimal(38,0)").cast("long")
    pose = F.struct(t.alias("t"), *geo.FIELDS)
    lines = poses.groupBy("dataset", "sequence", t.alias("stamp_ns")).agg(F.min_by(pose, "pose_idx").alias("pose"))
    both = sweeps.unionByName(lines, allowMissingColumns=True)
    in_time = Window.partitionBy("dataset", "sequence").orderBy("stamp_ns")
    back, ahead = in_time.rangeBetween(Window.unboundedPreceding, 0), in_time.rangeBetween(0, Window.unboundedFollowing)
    return (both.withColumn("before", F.last("pose", ignorenulls=True).over(back))
            .withColumn("after", F.first("pose", ignorenulls=True).over(ahead))
            .filter("ordinal is not null and before is not null and after is not null").drop("pose"))


def interpolate(before: dict, after: dict, stamp_ns: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotation and position at a time between two poses: linear, and spherical along the shorter arc."""
    share = (stamp_ns - before["t"]) / (after["t"] - before["t"]) if after["t"] > before["t"] else 0.0
    place = [np.array([p[k] for k in ("x", "y", "z")]) for p in (before, after)]
    a, b = (np.array([p[k] for k in ("qx", "qy", "qz", "qw")]) for p in (before, after))
    a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
    dot = float(a @ b)
    if dot < 0:
        b, dot = -b, -dot
    angle = np.arccos(min(dot, 1.0))
    if angle > 1e-9:
        q = (np.sin((1 - share) * angle) * a + np.sin(share * angle) * b) / np.sin(angle)
    else:
        q = (1 - share) * a + share * b
    return quaternion_to_rotation(*(q / np.linalg.norm(q))), place[0] + share * (place[1] - place[0])


def voxel_sums(points: np.ndarray, size: float) -> list[tuple]:
    """(ix, iy, iz, n, sum x, sum y, sum z) of every voxel that holds a point."""
    if not len(points):
        return []
    cells, which, n = np.unique(np.floor(points / size).astype(np.int64), axis=0, return_inverse=True, return_counts=True)
    sums = [np.bincount(which.ravel(), points[:, k], len(n)) for k in range(3)]
    return list(zip(*(c.tolist() for c in (*cells.T, n, *sums))))


def sequence_point_maps(messages: DataFrame, sequences: DataFrame, poses: DataFrame, voxel_m: float = VOXEL_M) -> DataFrame:
    """One row per sequence and voxel: points, sweeps and the points' mean place in the trajectory's frame."""
    stamps = decodable_sweeps(messages).dropDuplicates(["file", "ordinal"])
    placed = poses_around(stamps.join(sequence_logs(sequences), "file"), poses)
    payloads = decodable_sweeps(messages, "payload").drop("stamp_ns")
    rows = payloads.join(placed, ["file", "ordinal"])

    def place(points: np.ndarray, row: dict) -> list[tuple]:
        rotation, position = interpolate(row["before"], row["after"], row["stamp_ns"])
        return voxel_sums(points @ rotation.T + position, voxel_m)

    voxel = ["ix", "iy", "iz"]
    parts = per_sweep(rows, place, "dataset string, sequence string, file string, ordinal long, ix int, iy int, iz int, "
                                   "n long, x double, y double, z double").dropDuplicates(SWEEP + voxel)
    return parts.groupBy("dataset", "sequence", *voxel).agg(
        F.sum("n").alias("n_points"), F.count("*").alias("n_sweeps"),
        *[(F.sum(c) / F.sum("n")).alias(c) for c in ("x", "y", "z")])


# ---- cameras ----

def lidar_camera_coverage(messages: DataFrame, sequences: DataFrame, rigs: DataFrame, image_sizes: DataFrame) -> DataFrame:
    """Per sequence and placed camera: how many lidar points its images show, and how far away they are.

    `rigs` come from `camera_rigs`; `image_sizes` has each camera's width and height in pixels.
    """
    camera = F.struct("camera", "intrinsic_matrix", "width", "height", *geo.FIELDS)
    cameras = (rigs.filter("status = 'ok'").join(image_sizes, ["dataset", "sequence", "camera"])
               .groupBy("dataset", "sequence").agg(F.sort_array(F.collect_list(camera)).alias("cameras")))
    # A sequence has a few cameras, so this table is far smaller than the sweeps.
    logs = joins.broadcast_if_small(sequence_logs(sequences).join(cameras, ["dataset", "sequence"]))
    rows = decodable_sweeps(messages, "payload").join(logs, "file")

    def look(points: np.ndarray, row: dict) -> list[tuple]:
        out = []
        for c in row["cameras"]:
            rotation = quaternion_to_rotation(c["qx"], c["qy"], c["qz"], c["qw"])
            x, y, z = ((points - [c["x"], c["y"], c["z"]]) @ rotation).T
            ahead = z > 0
            x, y, z = x[ahead], y[ahead], z[ahead]
            (fx, _, cx), (_, fy, cy), _ = c["intrinsic_matrix"]
            u, v = fx * x / z + cx, fy * y / z + cy
            z = z[(u >= 0) & (u < c["width"]) & (v >= 0) & (v < c["height"])]
            out.append((c["camera"], len(points), len(z), float(z.min()) if len(z) else None, float(z.sum())))
        return out

    parts = per_sweep(rows, look, "dataset string, sequence string, file string, ordinal long, camera string, n long, "
                                  "seen long, nearest double, depth double").dropDuplicates([*SWEEP, "camera"])
    seen: Column = F.sum("seen")
    return parts.groupBy("dataset", "sequence", "camera").agg(
        F.sum("n").alias("n_points"), seen.alias("n_seen"), F.count_if(F.col("seen") > 0).alias("n_sweeps_seen"),
        F.min("nearest").alias("min_depth_m"), F.when(seen > 0, F.sum("depth") / seen).alias("mean_depth_m"))
