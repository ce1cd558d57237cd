"""A recordings folder read directly: listing, manifests, and completion over a file stream."""

from __future__ import annotations

import os
from sensorlake.sources import listing, recording_files

MANIFEST = """rosbag2_bagfile_information:
  version: 8
  storage_identifier: mcap
  starting_time: {nanoseconds_since_epoch: 1704067200000000000}
  relative_file_paths:
  - r_0.mcap
  - r_1.mcap
"""


def put(root, rel, data=b"x"):
    """Write like a recorder does: to a hidden name first, then rename into place."""
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = os.path.join(os.path.dirname(path), "." + os.path.basename(path) + ".tmp")
    with open(tmp, "wb") as fh:
        fh.write(data)
    os.rename(tmp, path)


def test_listing_and_manifests(spark, scratch):
    root = os.path.join(scratch, "recordings")
    put(root, "r/r_0.mcap", b"abc")
    put(root, "r/compressed_rosbags/r_0.mcap")
    put(root, "r/metadata.yaml", MANIFEST.encode())
    prefix = f"file:{root}/"
    files = recording_files.list_files(spark, root)
    logs = {r["rel_path"]: r["size_bytes"] for r in listing.scan_log_files(files, prefix).collect()}
    assert logs == {"r/r_0.mcap": 3}
    man = recording_files.read_manifests(spark, root).collect()[0]
    assert man["rosbag2_bagfile_information"]["relative_file_paths"] == ["r_0.mcap", "r_1.mcap"]
    expected = listing.scan_recording_manifests(recording_files.read_manifests(spark, root), prefix).collect()
    assert [r["rel_path"] for r in sorted(expected, key=lambda r: r["pos"])] == ["r/r_0.mcap", "r/r_1.mcap"]
