"""Reference SQL of the jobs whose result SQL can state, one `.sql` file per job in `sql/`.

The statements read the fleet tables as views named after them (DuckDB dialect); the
test suite checks each job against its statement.
"""

from __future__ import annotations

from pathlib import Path

TABLES = ("messages", "log_files", "manifests", "export_manifests", "trajectory_files",
          "calibration_files", "transform_files", "asset_ledgers", "label_registry",
          "transfers", "export_rules", "merge_profiles")

SQL_DIR = Path(__file__).with_name("sql")

REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
