"""Sketched quantiles return real values whose rank is within 1% of the exact rank."""

from __future__ import annotations

import math
import os

import duckdb

from sensorlake.plans import catalog, sensors, transfer
from sensorlake.plans.reference import REFERENCE_SQL


def check(values_by_key, rows, qs, cols, n_col):
    for r in rows:
        vals = sorted(values_by_key[r[0]])
        n = len(vals)
        assert r[n_col] == n
        for q, c in zip(qs, cols):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[c]]
            assert ranks, f"{c} is not an actual value"
            assert min(abs(k - exact_rank) for k in ranks) <= max(0.01 * n, 0)


def test_latency_quantiles(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "messages.parquet")
    lat = con.sql(f"SELECT topic, log_time_ns - header_stamp_ns FROM (SELECT DISTINCT file, ordinal, topic, log_time_ns, "
                  f"header_stamp_ns FROM '{path}') WHERE header_stamp_ns IS NOT NULL").fetchall()
    by = {}
    for t, v in lat:
        by.setdefault(t, []).append(v)
    rows = catalog.message_latency_quantiles(spark, sf001).collect()
    assert {r["topic"] for r in rows} == set(by)
    check(by, rows, [0.5, 0.9, 0.99], ["p50_ns", "p90_ns", "p99_ns"], "n")
    for r in rows:
        assert r["min_ns"] == min(by[r["topic"]]) and r["max_ns"] == max(by[r["topic"]])


def test_sync_residual_quantiles(spark, sf001):
    con = duckdb.connect()
    for name in ("messages", "export_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
    matches = con.sql(f"SELECT camera, abs(delta_ns) FROM ({REFERENCE_SQL['sync_sensors']})").fetchall()
    by = {}
    for c, v in matches:
        by.setdefault(c, []).append(v)
    rows = sensors.sync_residual_quantiles(spark, sf001).collect()
    check(by, rows, [0.5, 0.95, 0.99], ["p50_ns", "p95_ns", "p99_ns"], "n_matches")


def test_transfer_rate_quantiles(spark, sf001):
    path = os.path.join(sf001, "transfers.parquet")
    rates = duckdb.sql(f"SELECT job, size_bytes * 8 / 1e6 / elapsed_s FROM '{path}' WHERE status = 'ok' "
                       f"AND size_bytes IS NOT NULL AND elapsed_s > 0").fetchall()
    by = {}
    for j, v in rates:
        by.setdefault(j, []).append(v)
    rows = transfer.transfer_rate_quantiles(spark, sf001).collect()
    check(by, rows, [0.1, 0.5, 0.9], ["p10_mbps", "p50_mbps", "p90_mbps"], "n")
