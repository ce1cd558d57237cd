"""Point maps and camera coverage against plain loops over the generated tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from sensorlake.operators import sweeps
from sensorlake.plans import sensors
from sensorlake.plans.labelling import ExportTree


@pytest.fixture(scope="module")
def tree(spark, sf001):
    return ExportTree(spark, sf001)


@pytest.fixture(scope="module")
def clouds(tree):
    """Log file -> [(ordinal, stamp, points)] of its decodable sweeps, each once."""
    found = defaultdict(dict)
    rows = tree.t.messages.filter("msg_type = 'sensor_msgs/msg/PointCloud2'").collect()
    for r in rows:
        if len(r.payload) % 16 == 0:
            points = np.frombuffer(r.payload, "<f4").reshape(-1, 4)[:, :3].astype(float)
            stamp = r.log_time_ns if r.header_stamp_ns is None else r.header_stamp_ns
            found[r.file][r.ordinal] = (stamp, [p for p in points.tolist() if all(map(math.isfinite, p))])
    return found


def rotate(q, v):
    """The product q v q*, with q as (x, y, z, w)."""
    x, y, z, w = (c / math.hypot(*q) for c in q)
    a, b, c = v
    s, i, j, k = -x * a - y * b - z * c, w * a + y * c - z * b, w * b + z * a - x * c, w * c + x * b - y * a
    return (-s * x + i * w - j * z + k * y, -s * y + j * w - k * x + i * z, -s * z + k * w - i * y + j * x)


def test_maps_equal_plain_ones(spark, sf001, tree, clouds):
    poses = defaultdict(dict)
    for p in tree.poses.orderBy("pose_idx").collect():
        poses[p.dataset, p.sequence].setdefault(int(p.timestamp * 10 ** 9), p)
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for s in tree.sequences.filter("size(rosbags) > 0").collect():
        times = sorted(poses[s.dataset, s.sequence])
        for stamp, points in clouds.get(f"{s.dataset}/{s.rosbags[0]}", {}).values():
            if not times or not times[0] <= stamp <= times[-1]:
                continue
            low, high = max(t for t in times if t <= stamp), min(t for t in times if t >= stamp)
            one, two = (poses[s.dataset, s.sequence][t] for t in (low, high))
            share = (stamp - low) / (high - low) if high > low else 0.0
            a, b = ([c / math.hypot(*q) for c in q] for q in ((p.qx, p.qy, p.qz, p.qw) for p in (one, two)))
            dot = sum(x * y for x, y in zip(a, b))
            b, dot = ([-x for x in b], -dot) if dot < 0 else (b, dot)
            angle = math.acos(min(1.0, dot))
            u, v = (math.sin((1 - share) * angle) / math.sin(angle), math.sin(share * angle) / math.sin(angle)) \
                if angle > 1e-9 else (1 - share, share)
            q = [u * x + v * y for x, y in zip(a, b)]
            base = [x + share * (y - x) for x, y in ((one.x, two.x), (one.y, two.y), (one.z, two.z))]
            cells = set()
            for point in points:
                at = [x + y for x, y in zip(rotate(q, point), base)]
                cell = (s.dataset, s.sequence, *(math.floor(x / 0.5) for x in at))
                cells.add(cell)
                expected[cell][0] += 1
                for k in range(3):
                    expected[cell][2 + k] += at[k]
            for cell in cells:
                expected[cell][1] += 1
    found = {tuple(r)[:5]: tuple(r)[5:] for r in sensors.sequence_point_maps(spark, sf001).collect()}
    assert found.keys() == expected.keys() and found
    for cell, (n, n_sweeps, *sums) in expected.items():
        assert found[cell] == (n, n_sweeps, *(pytest.approx(x / n, abs=1e-6) for x in sums))


def test_coverage_equals_a_plain_projection(spark, sf001, tree, clouds):
    logs = {(s.dataset, s.sequence): f"{s.dataset}/{s.rosbags[0]}" for s in tree.sequences.filter("size(rosbags) > 0").collect()}
    expected = {}
    for rig in tree.rigs.filter("status = 'ok'").collect():
        held = clouds.get(logs.get((rig.dataset, rig.sequence)))
        if not held:
            continue
        (fx, _, cx), (_, fy, cy), _ = rig.intrinsic_matrix
        depths = []
        for _, points in held.values():
            seen = []
            for p in points:
                x, y, z = rotate((-rig.qx, -rig.qy, -rig.qz, rig.qw), (p[0] - rig.x, p[1] - rig.y, p[2] - rig.z))
                if z > 0 and 0 <= fx * x / z + cx < 1920 and 0 <= fy * y / z + cy < 1080:
                    seen.append(z)
            depths.append(seen)
        every = [z for seen in depths for z in seen]
        expected[rig.dataset, rig.sequence, rig.camera] = (
            sum(len(points) for _, points in held.values()), len(every), sum(map(bool, depths)),
            pytest.approx(min(every)) if every else None, pytest.approx(sum(every) / len(every)) if every else None)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sensors.lidar_camera_coverage(spark, sf001).collect()}
    assert found == expected and found


def test_heading_turns_along_the_shorter_arc():
    pose = lambda t, degrees, sign=1: {"t": t, "x": float(t), "y": 0.0, "z": 0.0, "qx": 0.0, "qy": 0.0,
                                       "qz": 2 * sign * math.sin(math.radians(degrees / 2)),
                                       "qw": 2 * sign * math.cos(math.radians(degrees / 2))}
    rotation, position = sweeps.interpolate(pose(0, 10), pose(4, 50, -1), 1)
    assert math.degrees(math.atan2(rotation[1, 0], rotation[0, 0])) == pytest.approx(20)
    assert position.tolist() == [1, 0, 0]
    assert sweeps.interpolate(pose(2, 30), pose(2, 30), 2)[1].tolist() == [2, 0, 0]
