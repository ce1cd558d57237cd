"""YAML-, text- and order-dependent jobs against plain-Python recomputations."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct

import numpy as np
import pytest
import yaml

from sensorlake import config
from sensorlake.plans import labelling, pipeline, sensors
from test_samples_bruteforce import GRID, expected_accepted, expected_rigs, num, resolve, rows, seq_of

SCALES = ["sf0.01", "odd"]


def at(values, i):
    return num(values[i]) if i < len(values) else None


def tree_edges(content):
    doc = yaml.safe_load(content) or {}
    listed = []
    for t in doc.get("transforms") or []:
        tr = {k: num((t.get("transform") or {}).get(k)) for k in ("x", "y", "z", "qx", "qy", "qz", "qw")}
        listed.append({"parent_frame": str(t["parent_frame"]), "child_frame": str(t["child_frame"]), **tr})
    return listed


@pytest.mark.parametrize("scale", SCALES)
def test_calibrations(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = {}
    for r in rows(d, "calibration_files"):
        doc = yaml.safe_load(r["content"]) or {}
        m = (doc.get("camera_matrix") or {}).get("data") or []
        k = (doc.get("distortion_coefficients") or {}).get("data") or []
        want[(*seq_of(r["path"]), r["path"].split("/")[-2])] = (
            doc.get("camera_frame_id"), at(m, 0), at(m, 4), at(m, 2), at(m, 5), at(k, 0), at(k, 1), at(k, 2), at(k, 3), at(k, 4))
    got = {(r["dataset"], r["sequence"], r["camera"]):
           (r["frame_id"], r["fx"], r["fy"], r["cx"], r["cy"], r["k1"], r["k2"], r["p1"], r["p2"], r["k3"])
           for r in labelling.scan_calibrations(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_transforms_and_checks(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want_edges, want_checks, want_resolved = {}, {}, {}
    for r in rows(d, "transform_files"):
        if not r["path"].endswith("/extrinsics/transforms.yaml"):
            continue
        key = seq_of(r["path"])
        listed = tree_edges(r["content"])
        win = {}
        for pos, e in enumerate(listed):
            win[e["child_frame"]] = (pos, e)
        counts = {}
        for e in listed:
            counts[e["child_frame"]] = counts.get(e["child_frame"], 0) + 1
        for child, (pos, e) in win.items():
            want_edges[(*key, child)] = (e["parent_frame"], pos, counts[child], e["x"], e["qw"])
        tree = {c: e for c, (_, e) in win.items()}
        names = {e["parent_frame"] for e in tree.values()} | set(tree)
        roots = sorted(n for n in names if n not in tree)

        def loops(f):
            seen = {f}
            while f in tree:
                f = tree[f]["parent_frame"]
                if f in seen:
                    return True
                seen.add(f)
            return False

        norms = [math.sqrt(sum(e[k] ** 2 for k in ("qx", "qy", "qz", "qw"))) for e in listed]
        want_checks[key] = (len(listed), sorted(c for c, n in counts.items() if n > 1), roots,
                            any(loops(c) for c in tree), sum(1 for n in norms if n == 0),
                            sum(1 for n in norms if n != 0 and abs(n - 1) > 1e-6))
        for name in names:
            status, m = resolve(tree, name, config.LIDAR_FRAME)
            want_resolved[(*key, name)] = (status, None if m is None else m[:3, 3])
    got_edges = {(r["dataset"], r["sequence"], r["child_frame"]): (r["parent_frame"], r["edge_pos"], r["n_listed"], r["x"], r["qw"])
                 for r in labelling.scan_transforms(spark, d).collect()}
    assert got_edges == want_edges
    got_checks = {(r["dataset"], r["sequence"]): (r["n_edges"], r["repeated_children"], r["roots"], r["has_cycle"],
                                                   r["n_zero_quat"], r["n_non_unit"])
                  for r in labelling.transform_tree_checks(spark, d).collect()}
    assert got_checks == want_checks
    got = {(r["dataset"], r["sequence"], r["source_frame"]): r for r in labelling.resolve_transforms(spark, d).collect()}
    assert set(got) == set(want_resolved)
    for key, (status, t) in want_resolved.items():
        assert got[key]["status"] == status, key
        if t is not None:
            assert np.allclose([got[key]["x"], got[key]["y"], got[key]["z"]], t, atol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_pointcloud_frames_and_summary(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    accepted = expected_accepted(d)
    rigs = expected_rigs(d)
    ledger = {}
    for r in rows(d, "asset_ledgers"):
        for gid, v in (r["assets_ids"] or []):
            ledger[(*seq_of(r["path"]), gid)] = v["s3_url"]
    got = {(r["dataset"], r["sequence"], r["frame_idx"]): r for r in labelling.pointcloud_frames(spark, d).collect()}
    n = 0
    for em in rows(d, "export_manifests"):
        key = seq_of(em["path"])
        if key not in accepted:
            continue
        for i, g in enumerate(em["time_sync_groups"]):
            r = got[(*key, i)]
            n += 1
            assert r["url"] == ledger.get((*key, g["lidar"]["global_id"]))
            assert r["timestamp"] == str(g["stamp"]["sec"] * 1_000_000_000 + g["stamp"]["nanosec"])
            assert r["name"] == f"frame_{i}" and r["default_z"] == -1.78
            cams = g["cameras"] or []
            assert [im["name"] for im in r["images"]] == [f"camera_{c['name']}" for c in cams]
            for im, c in zip(r["images"], cams):
                assert im["url"] == ledger.get((*key, c["global_id"]))
                assert (im["row"], im["col"]) == GRID[c["name"]]
                status, m = rigs[(*key, c["name"])]
                assert np.allclose([im["translation"]["x"], im["translation"]["y"], im["translation"]["z"]], m[:3, 3])
    assert n == len(got)
    registry = rows(d, "label_registry")
    samples = {(r["dataset"], r["sequence"]) for r in registry if r["kind"] == "sample"}
    datasets = {}
    for em in rows(d, "export_manifests"):
        ds, sq = seq_of(em["path"])
        datasets.setdefault(ds, []).append(sq)
    summary = {r["dataset"]: r for r in labelling.dataset_summary(spark, d).collect()}
    assert set(summary) == set(datasets)
    for ds, seqs in datasets.items():
        created = [s for s in seqs if (ds, s) in accepted and (ds, s) not in samples]

        def rank(s):
            m = re.search(r"_([0-9]+)$", s)
            return (int(m.group(1)) if m else 10000, s)
        assert summary[ds]["n_total"] == len(seqs) and summary[ds]["n_created"] == len(created)
        assert summary[ds]["skipped"] == sorted((s for s in seqs if s not in created), key=rank)


@pytest.mark.parametrize("scale", SCALES)
def test_sweep_point_stats(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    seen, per = set(), {}
    for m in rows(d, "messages"):
        if m["msg_type"] != config.POINTCLOUD_TYPE or (m["file"], m["ordinal"]) in seen:
            continue
        seen.add((m["file"], m["ordinal"]))
        s = per.setdefault(m["file"], {"n": 0, "empty": 0, "bad": 0, "pts": [], "rng": None})
        s["n"] += 1
        b = m["payload"] or b""
        if len(b) % 16:
            s["bad"] += 1
            continue
        s["empty"] += len(b) == 0
        pts = [struct.unpack_from("<3f", b, i) for i in range(0, len(b), 16)]
        s["pts"].append(len(pts))
        ranges = [math.sqrt(x * x + y * y + z * z) for x, y, z in pts if all(math.isfinite(v) for v in (x, y, z))]
        if ranges:
            s["rng"] = max(ranges) if s["rng"] is None else max(s["rng"], max(ranges))
    got = {r["file"]: r for r in sensors.sweep_point_stats(spark, d).collect()}
    assert set(got) == set(per)
    for f, s in per.items():
        r = got[f]
        assert (r["n_sweeps"], r["n_empty"], r["n_bad"]) == (s["n"], s["empty"], s["bad"])
        if s["pts"]:
            assert (r["min_points"], r["max_points"]) == (min(s["pts"]), max(s["pts"]))
            assert r["mean_points"] == pytest.approx(sum(s["pts"]) / len(s["pts"]))
        assert (r["max_range_m"] is None) == (s["rng"] is None)
        if s["rng"] is not None:
            assert r["max_range_m"] == pytest.approx(s["rng"], rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_publish_sequence_assets(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    ledgers = {seq_of(r["path"]) for r in rows(d, "asset_ledgers")}
    want = {}
    for em in rows(d, "export_manifests"):
        key = seq_of(em["path"])
        if not em["rosbags"] or not em["time_sync_groups"] or key in ledgers:
            continue
        for g in em["time_sync_groups"]:
            for a in [g["lidar"]] + list(g["cameras"] or []):
                k = re.sub("/+", "/", f"{key[0]}/{key[1]}/{a['file']}")
                want[(*key, a["global_id"])] = (a["file"], k, hashlib.md5(k.encode()).hexdigest(),
                                                f"{pipeline.DEFAULT_ENDPOINT}/{pipeline.DEFAULT_PROJECT}%3A{pipeline.DEFAULT_BUCKET}/{k}")
    got = {(r["dataset"], r["sequence"], r["global_id"]): (r["local_file"], r["key"], r["uuid"], r["s3_url"])
           for r in pipeline.publish_sequence_assets(spark, d).collect()}
    assert got == want
