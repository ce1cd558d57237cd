"""Documents and registry rows that jobs write, against the same things built in plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from sensorlake.plans import catalog, registry
from sensorlake.plans.labelling import ExportTree


class Plain(float):
    """A number that is written as the documents write it."""

    def __repr__(self):
        text = format(Decimal(repr(float(self))).quantize(Decimal("1e-9"), ROUND_HALF_UP), "f").rstrip("0").rstrip(".")
        return "0" if text == "-0" else text


def plain_json(node) -> str:
    if isinstance(node, dict):
        return "{" + ",".join(f'"{k}":{plain_json(v)}' for k, v in node.items()) + "}"
    if isinstance(node, list):
        return "[" + ",".join(map(plain_json, node)) + "]"
    return repr(Plain(node)) if isinstance(node, float) else json.dumps(node, ensure_ascii=False)


def test_lifecycle(spark, sf001):
    t = ExportTree(spark, sf001).t
    sequences = ExportTree(spark, sf001).sequences.collect()
    known = {(r.kind, r.dataset, r.sequence) for r in t.label_registry.collect()}
    backups = {r.recording: r.complete for r in catalog.transfers.backup_coverage(t.log_files, t.transfers).collect()}
    expected = {}
    manifests = {r.path.removeprefix("file:/fleet/recordings/").rpartition("/")[0]:
                 set(r.rosbag2_bagfile_information.relative_file_paths or []) for r in t.manifests.collect()}
    for r in catalog.recording_completeness(spark, sf001).collect():
        own = [s for s in sequences if s.dataset == r.recording]
        held = {bag for s in own for bag in s.rosbags or []}
        names = manifests.get(r.recording, set())
        n_labelled = len({s.sequence for s in own if ("sample", s.dataset, s.sequence) in known})
        stages = {"complete": r.complete, "exported": bool(names) and names <= held,
                  "registered": ("dataset", r.recording, None) in known, "labelled": bool(own) and n_labelled == len(own),
                  "backed_up": backups.get(r.recording, False)}
        waiting = next((name for name, done in stages.items() if not done), "done")
        expected[r.recording] = (*stages.values(), len(own), n_labelled, waiting)
    assert {tuple(r)[0]: tuple(r)[1:] for r in catalog.recording_lifecycle(spark, sf001).collect()} == expected
