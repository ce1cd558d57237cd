"""Join helpers: broadcast only what the optimizer can prove small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size for an explicit broadcast hint.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the estimate is under `limit`; otherwise let the planner shuffle."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def listed_in(df: DataFrame, config_table: DataFrame, column: str, max_inlined: int = 10_000) -> DataFrame:
    """The rows of `df` whose `column` has a value that a configuration table lists.

    Up to `max_inlined` values become an `IN` predicate that reaches the Parquet scan (row
    groups are skipped by their statistics). More values are joined, with the same result.
    """
    values = config_table.select(column).distinct()
    found = [r[0] for r in values.limit(max_inlined + 1).collect()]
    if len(found) <= max_inlined:
        return df.filter(F.col(column).isin(found))
    return df.join(values, column, "left_semi")


def for_each_config_row(df: DataFrame, config_rows: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Repeat every row of `df` once per row of a small configuration table (cameras, topics).

    The configuration rows are size-checked, read once and written into the plan as a
    literal array that each row explodes: a narrow Generate step inside the same stage,
    with no join and no pairing of data with data. Larger tables are refused, never cut.
    """
    if estimated_bytes(config_rows) > BROADCAST_LIMIT_BYTES:
        raise ValueError("configuration table is too large to pair with every row")
    rows = config_rows.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} rows in a configuration table")
    fields = config_rows.schema.fields
    if not rows:
        return df.filter(F.lit(False)).select(
            *df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    items = F.array(*[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields])
                      for r in rows])
    return df.select(*df.columns, F.inline(items))


def config_rows(df: DataFrame, max_rows: int = 1_000) -> list[dict]:
    """All rows of a small configuration table (merge profiles, rules) as dictionaries.

    The size estimate and a row cap are checked first; the rows become literals in
    column expressions, so the optimizer sees constant predicates and regexes are
    compiled once per task instead of once per row.
    """
    if estimated_bytes(df) > BROADCAST_LIMIT_BYTES:
        raise ValueError("configuration table is too large to inline")
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} rows in a configuration table")
    return [r.asDict() for r in rows]
