"""Fault periods of components, from made-up diagnostic reports."""

from __future__ import annotations

import json

from sensorlake.operators import messages as msg

HOUR_NS = 3_600_000_000_000


def test_faults_across_blocks_and_odd_reports(spark):
    def report(name, level, message="broken"):
        return {"name": name, "level": level, "message": message}

    bodies = [(0, [report("fan", 1), report("fan", 0), report("pump", 0)]),  # the higher level of one moment counts
              (HOUR_NS * 3, [report("fan", 2, "b"), report("Fan", 1, None)]),
              (HOUR_NS * 5, [report("fan", 0)]),
              (HOUR_NS * 6, [report("fan", 3, "é"), report("fan", 1, "Z"), report("fan", 1, "Z")]),
              (HOUR_NS * 7, [report("fan", "9"), report("fan", 9.5), report(7, 9), "text", None])]
    rows = [("r", "/diagnostics", at, json.dumps({"status": status}, ensure_ascii=False).encode()) for at, status in bodies]
    rows += [("r", "/diagnostics", 1, body) for body in (b"", b"{", b"[1]", b'{"status": 5}', b'{"status": "\xff"}')]
    rows += [("r", "/other", 1, rows[0][3])]
    table = spark.createDataFrame(rows + rows[:3], "recording string, topic string, log_time_ns long, payload binary")
    got = {(r.component, r.start_ns): tuple(r)[3:] for r in msg.component_faults(table).collect()}
    assert got == {("fan", 0): (HOUR_NS * 3, 2, 2, ["b", "broken"]), ("Fan", HOUR_NS * 3): (HOUR_NS * 3, 1, 1, []),
                   ("fan", HOUR_NS * 6): (HOUR_NS * 6, 1, 3, ["Z", "é"])}
