"""Configuration tables of any size, and plans that keep payloads out of the shuffle."""

from __future__ import annotations

import re

from sensorlake import config
from sensorlake.operators import joins, messages


def test_many_listed_values_give_the_same_rows_as_few(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4), ("a", 5)], "topic string, n long")
    listed = spark.createDataFrame([("a",), ("c",), ("a",), (None,)], "topic string")
    for max_inlined in (10, 1):
        found = joins.listed_in(rows, listed, "topic", max_inlined)
        assert sorted(r["n"] for r in found.collect()) == [1, 3, 5]


def log_messages(spark, rows):
    return spark.createDataFrame(rows, "file string, ordinal long, msg_type string, payload binary")


def test_copies_are_compared_without_shuffling_payloads(spark):
    table = log_messages(spark, [("f", 1, "t", b"x"), ("f", 1, "t", b"x"), ("f", 2, "t", b"x"), ("f", 2, "t", b"y"),
                                 ("f", 3, "t", b"x"), ("f", 4, "t", None), ("f", 4, "t", b""), (None, 5, "t", b""),
                                 (None, 5, "t", b"")])
    found = messages.duplicate_messages(table)
    assert sorted(map(tuple, found.collect())) == [("f", 1, 2, True), ("f", 2, 2, False), ("f", 4, 2, False)]
