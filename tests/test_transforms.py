"""Transform-tree resolution against hand-computed and NumPy results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import transforms as tfm
from sensorlake.sources import documents

H = math.sqrt(0.5)
TREE = f"""transforms:
- {{parent_frame: base_link, child_frame: roof, transform: {{x: 1, y: 0, z: 2, qx: 0, qy: 0, qz: 0, qw: 1}}}}
- {{parent_frame: roof, child_frame: lidar_top, transform: {{x: 0, y: 0, z: 0.5, qx: 0, qy: 0, qz: {H}, qw: {H}}}}}
- {{parent_frame: roof, child_frame: cam_front, transform: {{x: 1, y: 0.25, z: 0, qx: 0, qy: 0, qz: 0, qw: 1}}}}
- {{parent_frame: base_link, child_frame: cam_rear, transform: {{x: -1, y: 0, z: 1, qx: 0, qy: 0, qz: 1, qw: 0}}}}
- {{parent_frame: trailer, child_frame: hitch, transform: {{x: 0, y: 0, z: 0, qx: 0, qy: 0, qz: 0, qw: 1}}}}
"""


def files(spark, content, seq="s0"):
    return spark.createDataFrame([(f"file:/fleet/exports/d/{seq}/extrinsics/transforms.yaml", content)],
                                 "path string, content string")


def by_source(spark, content):
    rows = tfm.resolve_transforms(files(spark, content)).collect()
    return {r["source_frame"]: r for r in rows}


def test_known_results(spark):
    got = by_source(spark, TREE)
    front = got["cam_front"]
    assert front["status"] == "ok"
    assert (front["x"], front["y"], front["z"]) == pytest.approx((0.25, -1.0, -0.5), abs=1e-12)
    assert (front["qx"], front["qy"], front["qz"], front["qw"]) == pytest.approx((0, 0, -H, H), abs=1e-12)
    rear = got["cam_rear"]
    assert (rear["x"], rear["y"], rear["z"]) == pytest.approx((0.0, 2.0, -1.5), abs=1e-12)
    assert (rear["qx"], rear["qy"], rear["qz"], rear["qw"]) == pytest.approx((0, 0, H, H), abs=1e-12)
    assert got["hitch"]["status"] == "disconnected" and got["hitch"]["x"] is None
    lidar = got["lidar_top"]
    assert lidar["status"] == "ok" and lidar["qw"] == pytest.approx(1.0)


def test_identity_and_unknown_target(spark):
    docs = documents.transform_docs(files(spark, TREE)).withColumn("tree", documents.winning_edges(F.col("edges")))
    pairs = docs.select("tree", F.lit("ghost").alias("source_frame"), F.lit("ghost").alias("target_frame"))
    pairs = pairs.unionByName(docs.select("tree", F.lit("roof").alias("source_frame"),
                                          F.lit("ghost").alias("target_frame")))
    rows = {r["source_frame"]: r for r in tfm.resolve_pairs(pairs).collect()}
    assert rows["ghost"]["status"] == "ok" and rows["ghost"]["_r"]["qw"] == pytest.approx(1.0)
    assert rows["roof"]["status"] == "unknown_frame"


def test_cycle_repeat_and_zero_quaternion(spark):
    # made up for the test: a loop a -> b -> a, a repeated child and a zero quaternion
    content = """transforms:
- {parent_frame: lidar_top, child_frame: a, transform: {x: 0, y: 0, z: 0, qx: 0, qy: 0, qz: 0, qw: 1}}
- {parent_frame: a, child_frame: b, transform: {x: 0, y: 0, z: 0, qx: 0, qy: 0, qz: 0, qw: 1}}
- {parent_frame: b, child_frame: a, transform: {x: 0, y: 0, z: 0, qx: 0, qy: 0, qz: 0, qw: 1}}
- {parent_frame: lidar_top, child_frame: z, transform: {x: 1, y: 0, z: 0, qx: 0, qy: 0, qz: 0, qw: 0}}
"""
    got = by_source(spark, content)
    assert got["b"]["status"] == "cycle"
    assert got["z"]["status"] == "bad_quaternion"
    edges = {r["child_frame"]: r for r in documents.scan_transforms(files(spark, content)).collect()}
    assert edges["a"]["edge_pos"] == 2 and edges["a"]["n_listed"] == 2 and edges["a"]["parent_frame"] == "b"
    checks = tfm.transform_tree_checks(files(spark, content)).collect()[0]
    assert checks["repeated_children"] == ["a"] and checks["has_cycle"] and checks["n_zero_quat"] == 1


def quat_matrix(q):
    x, y, z, w = q
    return np.array([[1 - 2 * (y * y + z * z), 2 * (x * y - z * w), 2 * (x * z + y * w)],
                     [2 * (x * y + z * w), 1 - 2 * (x * x + z * z), 2 * (y * z - x * w)],
                     [2 * (x * z - y * w), 2 * (y * z + x * w), 1 - 2 * (x * x + y * y)]])


def test_random_tree_matches_numpy(spark):
    rng = np.random.default_rng(7)
    names = ["base_link"] + [f"f{i}" for i in range(12)]
    parents, lines, mats = {}, ["transforms:"], {"base_link": np.eye(4)}
    for i, name in enumerate(names[1:], start=1):
        parent = names[rng.integers(0, i)]
        q = [float(v) for v in rng.normal(size=4) * rng.uniform(0.5, 2.0)]  # unnormalised on purpose
        t = [float(v) for v in rng.normal(size=3)]
        parents[name] = parent
        lines.append(f"- {{parent_frame: {parent}, child_frame: {name}, transform: "
                     f"{{x: {t[0]!r}, y: {t[1]!r}, z: {t[2]!r}, qx: {q[0]!r}, qy: {q[1]!r}, qz: {q[2]!r}, qw: {q[3]!r}}}}}")
        m = np.eye(4)
        m[:3, :3] = quat_matrix(np.array(q) / np.linalg.norm(q))
        m[:3, 3] = t
        mats[name] = mats[parent] @ m
    target = names[5]
    content = "\n".join(lines)
    docs = documents.transform_docs(files(spark, content)).withColumn("tree", documents.winning_edges(F.col("edges")))
    pairs = docs.select("tree", F.explode(F.array(*[F.lit(n) for n in names])).alias("source_frame"),
                        F.lit(target).alias("target_frame"))
    for r in tfm.resolve_pairs(pairs).collect():
        want = np.linalg.inv(mats[target]) @ mats[r["source_frame"]]
        p = r["_r"]
        got = np.eye(4)
        got[:3, :3] = quat_matrix((p["qx"], p["qy"], p["qz"], p["qw"]))
        got[:3, 3] = (p["x"], p["y"], p["z"])
        assert r["status"] == "ok"
        assert np.allclose(got, want, atol=1e-9)
        lead = next(v for v in (p["qw"], p["qx"], p["qy"], p["qz"]) if abs(v) > 1e-12)
        assert lead > 0
