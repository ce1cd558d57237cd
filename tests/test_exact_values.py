"""Times a nanosecond before a boundary, and YAML scalars that look like other types."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sensorlake.functions.text import NS_PER_DAY, NS_PER_S, floor_div
from sensorlake.sources.documents import yaml_text_to_json


def test_floor_div_is_exact_next_to_boundaries(spark):
    day, second = 20_000 * NS_PER_DAY, 1_700_000_001 * NS_PER_S
    rows = spark.createDataFrame([(day - 1,), (day,), (second - 1,), (second,), (-1,)], "ns long")
    found = rows.select(floor_div(F.col("ns"), NS_PER_DAY), floor_div(F.col("ns"), NS_PER_S)).collect()
    assert [r[0] for r in found[:2]] == [19_999, 20_000]
    assert [r[1] for r in found[2:]] == [1_700_000_000, 1_700_000_001, -1]


def test_yaml_scalars_stay_as_written():
    # Made-up frame names and a value that is no date.
    text = "frames: [010, yes, 1e-05]\nvalue: 2024-13-45\nempty:"
    assert json.loads(yaml_text_to_json(text)) == {
        "frames": ["010", "yes", "1e-05"], "value": "2024-13-45", "empty": None}
