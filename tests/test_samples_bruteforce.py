"""Camera rigs and sample acceptance against a plain-Python recomputation (PyYAML and NumPy)."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import yaml

from sensorlake import config
from sensorlake.plans import labelling

NUMERIC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
GRID = {name: (row, col) for name, row, col in config.CAMERA_LAYOUT}


def rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def num(v):
    try:
        return float(str(v))
    except (TypeError, ValueError):
        return None


def seq_of(path, root="file:/fleet/exports/"):
    parts = path[len(root):].split("/")
    return parts[0], parts[1]


def matrix(e):
    q = np.array([e["qx"], e["qy"], e["qz"], e["qw"]], dtype=float)
    x, y, z, w = q / np.linalg.norm(q)
    m = np.eye(4)
    m[:3, :3] = [[1 - 2 * (y * y + z * z), 2 * (x * y - z * w), 2 * (x * z + y * w)],
                 [2 * (x * y + z * w), 1 - 2 * (x * x + z * z), 2 * (y * z - x * w)],
                 [2 * (x * z - y * w), 2 * (y * z + x * w), 1 - 2 * (x * x + y * y)]]
    m[:3, 3] = [e["x"], e["y"], e["z"]]
    return m


def resolve(edges, source, target):
    """Status and 4x4 matrix of source -> target, walking parent links."""
    names = {e["parent_frame"] for e in edges.values()} | set(edges)
    if source == target:
        return "ok", np.eye(4)
    if target not in names:
        return "unknown_frame", None

    def chain(f):
        seen, out = [f], []
        while f in edges:
            e = edges[f]
            if e["parent_frame"] in seen:
                return seen, out, True
            out.append(e)
            f = e["parent_frame"]
            seen.append(f)
        return seen, out, False

    fs, es, cs = chain(source)
    ft, et, ct = chain(target)
    if cs or ct:
        return "cycle", None
    common = next((f for f in fs if f in ft), None)
    need = (es[:fs.index(common)] + et[:ft.index(common)]) if common else es + et
    if any(all(e[k] == 0 for k in ("qx", "qy", "qz", "qw")) for e in need):
        return "bad_quaternion", None
    if common is None:
        return "disconnected", None
    a_s = np.eye(4)
    for e in es[:fs.index(common)]:
        a_s = matrix(e) @ a_s
    a_t = np.eye(4)
    for e in et[:ft.index(common)]:
        a_t = matrix(e) @ a_t
    return "ok", np.linalg.inv(a_t) @ a_s


def expected_rigs(tables_dir):
    trees = {}
    for r in rows(tables_dir, "transform_files"):
        if not r["path"].endswith("/extrinsics/transforms.yaml"):
            continue
        doc = yaml.safe_load(r["content"]) or {}
        edges = {}
        for t in doc.get("transforms") or []:
            tr = {k: num((t.get("transform") or {}).get(k)) for k in ("x", "y", "z", "qx", "qy", "qz", "qw")}
            edges[str(t["child_frame"])] = {"parent_frame": str(t["parent_frame"]), **tr}
        trees[seq_of(r["path"])] = edges
    out = {}
    for r in rows(tables_dir, "calibration_files"):
        ds, sq = seq_of(r["path"])
        camera = r["path"].split("/")[-2]
        doc = yaml.safe_load(r["content"]) or {}
        frame = doc.get("camera_frame_id")
        if camera not in GRID:
            status, m = "no_layout", None
        elif (ds, sq) not in trees or frame is None:
            status, m = "no_extrinsics", None
        else:
            status, m = resolve(trees[(ds, sq)], str(frame), config.LIDAR_FRAME)
            status = "ok" if status == "ok" else "no_extrinsics"
        out[(ds, sq, camera)] = (status, m)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_camera_rigs(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    want = expected_rigs(tables_dir)
    got = {(r["dataset"], r["sequence"], r["camera"]): r for r in labelling.camera_rigs(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, (status, m) in want.items():
        r = got[key]
        assert r["status"] == status, key
        if status == "ok":
            assert np.allclose([r["x"], r["y"], r["z"]], m[:3, 3], atol=1e-9)
            q = np.array([r["qx"], r["qy"], r["qz"], r["qw"]])
            assert math.isclose(np.linalg.norm(q), 1.0, rel_tol=1e-9)
            got_m = matrix({"x": 0, "y": 0, "z": 0, "qx": q[0], "qy": q[1], "qz": q[2], "qw": q[3]})[:3, :3]
            assert np.allclose(got_m, m[:3, :3], atol=1e-9)
        else:
            assert r["x"] is None


def parsed_pose_count(content):
    n = 0
    for line in content.split("\n"):
        t = line.replace("\r", "").strip()
        if not t or t.startswith("#"):
            continue
        fields = re.split(r"[ \t]+", t)
        if len(fields) != 8 or not all(NUMERIC.fullmatch(f) for f in fields):
            return None
        n += 1
    return n


def expected_accepted(tables_dir):
    rigs = expected_rigs(tables_dir)
    ledgers = {seq_of(r["path"]) for r in rows(tables_dir, "asset_ledgers") if r["path"].endswith("/upload_metadata.json")}
    transforms = {seq_of(r["path"]) for r in rows(tables_dir, "transform_files")
                  if r["path"].endswith("/extrinsics/transforms.yaml")}
    chosen = {}
    for r in rows(tables_dir, "trajectory_files"):
        if r["path"].endswith(".tum"):
            key, name = seq_of(r["path"]), r["path"].split("/")[-1]
            if key not in chosen or name < chosen[key][0]:
                chosen[key] = (name, r["content"])
    accepted = set()
    for r in rows(tables_dir, "export_manifests"):
        key = seq_of(r["path"])
        groups = r["time_sync_groups"] or []
        if not r["rosbags"] or not groups or key not in ledgers or key not in transforms or key not in chosen:
            continue
        if parsed_pose_count(chosen[key][1]) != len(groups):
            continue
        cams = {c["name"] for g in groups for c in (g["cameras"] or [])}
        if all(rigs.get((*key, c), ("missing",))[0] == "ok" for c in cams):
            accepted.add(key)
    return accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_sequences(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    want = expected_accepted(tables_dir)
    samples = labelling.multisensor_samples(spark, tables_dir).collect()
    assert {(r["dataset"], r["sequence"]) for r in samples} == want
    assert len(samples) == 9 * len(want)
    decisions = labelling.write_samples(spark, tables_dir).collect()
    assert {(r["dataset"], r["sequence"]) for r in decisions} == want
