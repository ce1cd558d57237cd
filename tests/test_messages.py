"""Message statistics on small hand-built message rows."""

from __future__ import annotations

from collections import defaultdict

from sensorlake.operators import messages as msg_ops

SCHEMA = ("recording string, file string, ordinal long, topic string, msg_type string, "
          "log_time_ns long, header_stamp_ns long, payload binary")


def _expected(rows):
    copies = defaultdict(list)
    for r in rows:
        copies[(r[1], r[2])].append(r)
    return {k: (len(v), len(set(v)) == 1) for k, v in copies.items() if len(v) > 1}


def test_duplicate_messages_matches_python(spark):
    rows = [
        # exact copies, including a null header stamp and an empty payload
        ("r1", "a.mcap", 0, "/lidar", "PointCloud2", 10, None, b""),
        ("r1", "a.mcap", 0, "/lidar", "PointCloud2", 10, None, b""),
        ("r1", "a.mcap", 0, "/lidar", "PointCloud2", 10, None, b""),
        # copies that differ only in the payload bytes
        ("r1", "a.mcap", 1, "/cam", "Image", 20, 19, b"\x00\x01"),
        ("r1", "a.mcap", 1, "/cam", "Image", 20, 19, b"\x00\x02"),
        # copies that differ in whether the stamp is null
        ("r1", "b.mcap", 0, "/tf", "TFMessage", 5, None, b"x"),
        ("r1", "b.mcap", 0, "/tf", "TFMessage", 5, 5, b"x"),
        # a null payload on both copies
        ("r2", "c.mcap", 7, "/imu", "Imu", 1, 1, None),
        ("r2", "c.mcap", 7, "/imu", "Imu", 1, 1, None),
        # keys seen once are not reported
        ("r2", "c.mcap", 8, "/imu", "Imu", 2, 2, b"y"),
        ("r2", "d.mcap", 0, "/imu", "Imu", 3, 3, b"z"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["file"], r["ordinal"]): (r["n_copies"], r["identical"])
           for r in msg_ops.duplicate_messages(df).collect()}
    assert got == _expected(rows)


def test_duplicate_messages_many_copies_of_one_key(spark):
    hot = [("r", "hot.mcap", 0, "/t", "T", 1, 1, b"p")] * 5000
    rows = hot + [("r", "hot.mcap", 0, "/t", "T", 1, 1, b"q")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    got = msg_ops.duplicate_messages(df).collect()
    assert [(r["n_copies"], r["identical"]) for r in got] == [(5001, False)]


def test_topic_rates_of_odd_rows(spark):
    # Made-up rows (file, ordinal, topic, log time): copies, equal times, blocks 10 s wide, missing values.
    second = 1_000_000_000
    rows = [("a", 0, "/t", 9 * second), ("a", 1, "/t", 11 * second), ("a", 1, "/t", 11 * second),
            ("a", 2, "/t", 45 * second), ("a", 3, "/t", 10 * second), ("a", 4, "/once", 5),
            ("b", 0, "/t", 7), ("b", 1, "/t", 7), ("b", None, "/t", second + 7), ("b", None, "/t", second + 7),
            ("c", 0, "/t", -3), ("c", 1, "/t", None), (None, 0, "/t", 1), ("c", 2, None, 1)]
    df = spark.createDataFrame(rows, "file string, ordinal long, topic string, log_time_ns long")
    got = {tuple(r) for r in msg_ops.topic_rates(df).collect()}
    assert got == {("a", "/t", 4, 36 * second, 3 / 36, second), ("a", "/once", 1, 0, None, None),
                   ("b", "/t", 3, second, 2.0, 0), ("c", "/t", 1, 0, None, None)}
    assert msg_ops.topic_rates(df.limit(0)).collect() == []


def test_topic_rates_prepare_the_gaps_once(spark, sf001):
    """Counts, spans and medians all come from the ranked gaps, so the table is not read again for them."""
    rates = msg_ops.topic_rates(spark.read.parquet(f"{sf001}/messages.parquet"))
    assert "parquet" not in rates._jdf.queryExecution().executedPlan().toString()


def test_late_messages_of_odd_rows(spark):
    # Made-up rows (file, ordinal, topic, log time): copies, a block's edge, missing values.
    rows = [("a", 0, "/t", 50), ("a", 1, "/u", 40), ("a", 1, "/u", 40), ("a", 1, "/u", 40), ("a", 2, "/t", 50),
            ("a", 100_000, "/t", 49), ("a", 100_001, None, 60), ("a", 100_002, None, 51), ("a", 250_000, "/t", 60),
            ("b", 3, "/t", 1), ("b", 2, "/t", 2), ("b", 2, "/t", 2), ("b", 4, "/t", None), ("b", None, "/t", 0),
            (None, 0, "/t", 9), (None, 1, "/t", 8)]
    df = spark.createDataFrame(rows, "file string, ordinal long, topic string, log_time_ns long").repartition(4)
    assert sorted(tuple(r) for r in msg_ops.late_messages(df).collect()) == [
        ("a", 1, "/u", 40, 10), ("a", 100_000, "/t", 49, 1), ("a", 100_002, None, 51, 9), ("b", 3, "/t", 1, 1)]
    assert msg_ops.late_messages(df.limit(0)).collect() == []


def test_only_late_messages_are_searched_for_copies(spark, sf001):
    late = msg_ops.late_messages(spark.read.parquet(f"{sf001}/messages.parquet"))
    above, below = late._jdf.queryExecution().executedPlan().toString().split("Window", 1)
    assert "first(" in above and "first(" not in below
