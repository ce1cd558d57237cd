"""Number formatting: half-to-even durations and hour/minute/second text."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.functions import text


def test_duration_rounding(spark):
    df = spark.createDataFrame([(500_000_000,), (2_500_000_000,), (3_500_000_000,), (1_499_999_999,), (None,)],
                               "ns long")
    got = [r[0] for r in df.select(text.whole_seconds(F.col("ns"))).collect()]
    assert got == ["0s", "2s", "4s", "1s", None]


def test_hours_minutes_seconds(spark):
    df = spark.createDataFrame([(0.4,), (65.9,), (3600.0,), (3725.0,)], "s double")
    got = [r[0] for r in df.select(text.hours_minutes_seconds(F.col("s"))).collect()]
    assert got == ["0 seconds", "1 minutes 5 seconds", "1 hours 0 minutes 0 seconds", "1 hours 2 minutes 5 seconds"]
