"""Writers: reruns add nothing, merged logs keep their order, documents land whole."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sensorlake.operators import topics
from sensorlake.plans import pipeline, sensors


def test_ingest_rerun_adds_nothing(spark, sf001, scratch):
    table_path = os.path.join(scratch, "messages")
    clean = pipeline.ingest_log_messages(spark, sf001)
    first = pipeline.merge_into_messages(spark, clean, table_path)
    second = pipeline.merge_into_messages(spark, clean, table_path)
    stored = spark.read.parquet(table_path)
    assert second == 0
    assert first == stored.count() == stored.select("file", "ordinal").distinct().count()
    raw = spark.read.parquet(f"{sf001}/messages.parquet").select("file", "ordinal").distinct().count()
    assert first == raw


def test_ingest_spreads_a_large_file_over_tasks(spark, sf001, scratch):
    clean = pipeline.ingest_log_messages(spark, sf001)
    # A made-up log holding most of the rows, beside the generated ones.
    hot_file = "hot_2026_01_01-00_00_00/hot_2026_01_01-00_00_00_0.mcap"
    given = {"recording": F.lit("hot_2026_01_01-00_00_00"), "file": F.lit(hot_file),
             "ordinal": F.col("id"), "topic": F.lit("/drv/imu/main/data"),
             "log_time_ns": F.col("id") * 1000}
    hot = spark.range(50_000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                       for f in clean.schema.fields])
    table_path = os.path.join(scratch, "messages-hot")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        added = pipeline.merge_into_messages(spark, clean.unionByName(hot), table_path)
    finally:
        spark.conf.set(key, before)
    stored = spark.read.parquet(table_path).withColumn("part", F.input_file_name())
    assert added == stored.count() == clean.count() + 50_000
    hot_rows = stored.filter(F.col("file") == hot_file)
    assert hot_rows.select("part").distinct().count() > 1
    spans = hot_rows.groupBy("part").agg(F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"),
                                         F.count(F.lit(1)).alias("n")).orderBy("lo").collect()
    assert sum(s["n"] for s in spans) == 50_000
    assert all(s["hi"] - s["lo"] + 1 == s["n"] for s in spans)
    assert all(a["hi"] < b["lo"] for a, b in zip(spans, spans[1:]))


def test_merged_log_written_in_order(spark, sf001, scratch):
    merged = sensors.merge_log_range(spark, sf001, 1, 3)
    out = os.path.join(scratch, "merged")
    topics.write_merged_log(merged, out)
    back = spark.read.parquet(out).withColumn("part", F.input_file_name())
    rows = back.select("uri", "output_name", "merge_pos", "part").collect()
    assert len(rows) == merged.count()
    seen = {}
    for r in rows:
        seen.setdefault((r["uri"], r["output_name"]), []).append((r["part"], r["merge_pos"]))
    for parts in seen.values():
        ordered = [p for _, p in sorted(parts)]
        assert ordered == sorted(ordered) == list(range(len(ordered)))


def test_compacted_logs_hold_sorted_copies_free_messages(spark, sf001, scratch):
    out = os.path.join(scratch, "compacted")
    report = {r["file"]: r for r in pipeline.compact_logs(spark, sf001, out, with_status=True).collect()}
    assert all(r["status"] == "ok" and r["compacted_bytes"] > 0 for r in report.values())
    back = spark.read.parquet(out).withColumn("part", F.input_file_name())
    raw = spark.read.parquet(f"{sf001}/messages.parquet")
    assert back.count() == raw.select("file", "ordinal").distinct().count()
    assert back.drop("part", "log").exceptAll(raw.dropDuplicates(["file", "ordinal"])).count() == 0
    rows = back.select("file", "topic", "log_time_ns", "ordinal", "part").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r)
    for file_rows in by_file.values():
        in_files = sorted(file_rows, key=lambda r: r["part"])
        keys = [(r["topic"], r["log_time_ns"], r["ordinal"]) for r in in_files]
        assert sorted(keys) == keys or len({r["part"] for r in file_rows}) == 1
        assert report[file_rows[0]["file"]]["n_messages"] == len(file_rows)
