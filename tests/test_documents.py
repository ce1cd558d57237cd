"""Calibration YAML and trajectory text parsing, including malformed inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from sensorlake.sources import documents, trajectories

CALIB = """camera_name: front
camera_frame_id: cam_front
camera_matrix: {rows: 3, cols: 3, data: [1000, 0, 640, 0, 1010, 360, 0, 0, 1]}
distortion_coefficients: {data: [-0.1, 0.02, 0.003, 0.004, 0.5]}
"""
CALIB_ODD = """camera_frame_id: cam_rear
camera_matrix:
  data: [1e-05, 0, 2.5e2, 0, oops, 360, 0, 0, 1]
distortion_coefficients:
  data: [1e-05, -0.2, 0, 7]
"""


def test_calibrations(spark):
    df = spark.createDataFrame([
        ("file:/fleet/exports/d/sequence_0/camera/fsp_l/camera_calibration.yaml", CALIB),
        ("file:/fleet/exports/d/sequence_0/camera/rsp_l/camera_calibration.yaml", CALIB_ODD)],
        "path string, content string")
    rows = {r["camera"]: r for r in documents.scan_calibrations(df).collect()}
    a = rows["fsp_l"]
    assert (a["fx"], a["fy"], a["cx"], a["cy"]) == (1000.0, 1010.0, 640.0, 360.0)
    assert (a["k1"], a["k2"], a["p1"], a["p2"], a["k3"]) == (-0.1, 0.02, 0.003, 0.004, 0.5)
    assert a["model"] == "brown-conrady" and a["frame_id"] == "cam_front"
    b = rows["rsp_l"]
    assert b["fx"] == pytest.approx(1e-05) and b["cx"] == 250.0 and b["fy"] is None and b["cy"] == 360.0
    assert b["k1"] == pytest.approx(1e-05) and b["p2"] == 7.0 and b["k3"] is None


TUM = "# timestamp x y z qx qy qz qw\r\n1704067200.000000005 0.0 0.0 0.0 0 0 0 1\r\n\n  \t\n" \
      "1704067200.100000005\t1.5  0.0 0.0 0 0 0 1   \n1704067200.050000005 3 4 0 0 0 0 1\n"


def test_trajectory_lines(spark):
    df = spark.createDataFrame([
        ("file:/fleet/exports/d/sequence_0/r_0_trajectory.tum", TUM),
        ("file:/fleet/exports/d/sequence_0/r_0_trajectory_v0.tum", "1 2 3\n"),
        ("file:/fleet/exports/d/sequence_1/r_1_trajectory.tum", "1 0 0 0 0 0 0 1\n2 0 0 0 0 0 1\n")],
        "path string, content string")
    poses = trajectories.scan_trajectories(df).orderBy("pose_idx").collect()
    assert [(p["sequence"], p["pose_idx"]) for p in poses] == [("sequence_0", 0), ("sequence_0", 1), ("sequence_0", 2)]
    assert poses[0]["timestamp"] == Decimal("1704067200.000000005")
    assert poses[1]["x"] == 1.5 and poses[2]["y"] == 4.0
    rejects = trajectories.trajectory_rejects(df).collect()
    assert [(r["sequence"], r["line_no"]) for r in rejects] == [("sequence_1", 2)]
    dist = {r["sequence"]: r for r in trajectories.trajectory_distance(trajectories.trajectory_docs(df)).collect()}
    assert dist["sequence_0"]["path_m"] == pytest.approx(1.5 + (1.5 ** 2 + 16) ** 0.5)
    assert dist["sequence_0"]["duration_s"] == pytest.approx(0.1)
