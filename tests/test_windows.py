"""Blocked window helpers equal plain windows, with blocks small enough to split every group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators import messages as msg_ops
from sensorlake.operators import windows


@pytest.fixture(scope="module")
def msgs(spark, sf001):
    m = msg_ops.distinct_messages(spark.read.parquet(f"{sf001}/messages.parquet"),
                                  "topic", "log_time_ns", "header_stamp_ns")
    return m.cache()


@pytest.mark.parametrize("width", [1_000_000, 37_000_000, 10_000_000_000])
def test_position_in_group(msgs, width):
    got = windows.position_in_group(msgs, ["file", "topic"], ["log_time_ns", "ordinal"], out="pos",
                                    block_width=width)
    w = Window.partitionBy("file", "topic").orderBy("log_time_ns", "ordinal")
    want = msgs.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
    assert got.select("file", "ordinal", "pos").exceptAll(want.select("file", "ordinal", "pos")).count() == 0
    assert got.count() == want.count()


@pytest.mark.parametrize("width", [1, 3, 100_000])
def test_prior_max(msgs, width):
    got = windows.prior_max(msgs, ["file"], "ordinal", "log_time_ns", out="m", block_width=width)
    w = Window.partitionBy("file").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    want = msgs.withColumn("m", F.max("log_time_ns").over(w))
    assert got.select("file", "ordinal", "m").exceptAll(want.select("file", "ordinal", "m")).count() == 0
    assert got.count() == want.count()


def test_prior_max_of_equal_orders(spark):
    df = spark.createDataFrame([(1, 5), (1, 9), (2, 7), (2, 3), (3, 1)], "o long, v long").withColumn("g", F.lit("g"))
    for width in (1, 2, 100):
        got = windows.prior_max(df, ["g"], "o", "v", out="m", block_width=width)
        assert {(r["v"], r["m"]) for r in got.collect()} == {(5, None), (9, None), (7, 9), (3, 9), (1, 9)}


@pytest.mark.parametrize("width", [1_000_000, 50_000_000])
def test_previous_in_group(msgs, width):
    got = windows.previous_in_group(msgs, ["file", "topic"], ["log_time_ns", "ordinal"], ["log_time_ns", "ordinal"],
                                    block_width=width)
    w = Window.partitionBy("file", "topic").orderBy("log_time_ns", "ordinal")
    want = (msgs.withColumn("prev_log_time_ns", F.lag("log_time_ns").over(w))
            .withColumn("prev_ordinal", F.lag("ordinal").over(w)))
    cols = ["file", "ordinal", "prev_log_time_ns", "prev_ordinal"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == want.count()


def test_rank_in_group(msgs):
    got = windows.rank_in_group(msgs, ["topic"], ["log_time_ns", "file", "ordinal"])
    w = Window.partitionBy("topic").orderBy("log_time_ns", "file", "ordinal")
    want = msgs.withColumn("rank", F.row_number().over(w).cast("long"))
    cols = ["file", "ordinal", "rank"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_rank_in_group_null_and_large_groups(spark):
    # Made-up rows: one group holding most rows, a null group and a one-row group.
    rows = ([("big", i % 7, i) for i in range(3000)] + [(None, 1, i) for i in range(5)] + [("one", 0, 0)])
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(8)
    ranked = windows.rank_in_group(df, ["g"], ["t", "id"], sums={"n": F.lit(1), "ids": F.col("id")}).collect()
    assert {(r["g"], r["n"], r["ids"]) for r in ranked} == {("big", 3000, 4_498_500), (None, 5, 10), ("one", 1, 0)}
    got = {(r["g"], r["id"]): r["rank"] for r in ranked}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): k + 1 for k, r in enumerate(ordered)})
    assert got == want
