"""Registry appends are idempotent; the resources document reassembles into one JSON object."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sensorlake.plans import catalog, labelling, registry


def test_dataset_registration_appends_once(spark, sf001, scratch):
    reg, ds = os.path.join(scratch, "registry"), os.path.join(scratch, "datasets")
    first = registry.register_new_datasets(spark, sf001, reg, ds).count()
    want = labelling.register_datasets(spark, sf001).filter(F.col("status") == "created").count()
    assert first == want
    saved = [json.loads(r["task_attributes"]) for r in spark.read.parquet(ds).collect()]
    assert saved and all("car" in {c["name"] for c in s["categories"]} for s in saved)
    registry.register_new_datasets(spark, sf001, reg, ds)
    assert spark.read.parquet(reg).count() == want
    after = registry.current_registry(spark, sf001, reg)
    names = {r["dataset"] for r in after.filter("kind = 'dataset'").collect()}
    assert names >= {r["dataset"] for r in labelling.register_datasets(spark, sf001).collect()}
