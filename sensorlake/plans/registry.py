"""Side effects on the labelling registry and the resource catalog.

Registry rows are appended with a job commit per run; every append first removes the
keys the registry already holds, so a rerun, or a replayed micro-batch, adds nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sensorlake.operators import samples as smp
from sensorlake.plans.labelling import ExportTree
from sensorlake.plans.pipeline import path_exists, sample_documents
from sensorlake.session import work_dir
from sensorlake.sources.tables import Tables

REGISTRY_COLUMNS = ("kind", "dataset", "sequence", "created_at")


def current_registry(spark: SparkSession, tables_dir: str, registry_path: str) -> DataFrame:
    """The registry table plus everything this library appended to `registry_path`."""
    base = Tables(spark, tables_dir).label_registry.select(*REGISTRY_COLUMNS)
    if path_exists(spark, registry_path):
        base = base.unionByName(spark.read.parquet(registry_path).select(*REGISTRY_COLUMNS))
    return base


def register_new_datasets(spark: SparkSession, tables_dir: str, registry_path: str, datasets_path: str,
                          taxonomy_json: str | None = None, tree: ExportTree | None = None) -> DataFrame:
    """Append each not-yet-registered export directory as a dataset, with its settings and taxonomy.

    The exports are those of `tree`, or else of the stored tables. Without
    `taxonomy_json`, the label categories come from the `label_taxonomy` table.
    """
    e = tree or ExportTree(spark, tables_dir)
    if taxonomy_json is None:
        taxonomy_json = Tables(spark, tables_dir).label_taxonomy.first()["content"]
    registry = current_registry(spark, tables_dir, registry_path)
    created = smp.register_datasets(e.sequences, registry).filter(F.col("status") == "created")
    rows = created.select(F.lit("dataset").alias("kind"), "dataset", F.lit(None).cast("string").alias("sequence"),
                          F.current_timestamp().alias("created_at"))
    settings = created.withColumn("task_attributes", F.lit(taxonomy_json))
    if path_exists(spark, datasets_path):
        settings = settings.join(spark.read.parquet(datasets_path).select("dataset"), "dataset", "left_anti")
    # Settings go first: a run that stops in between is completed by the next one.
    settings.select(*created.columns, "task_attributes").write.mode("append").parquet(datasets_path)
    rows.write.mode("append").parquet(registry_path)
    return spark.read.parquet(datasets_path)


def label_categories(label_taxonomy: DataFrame) -> DataFrame:
    """One row with the taxonomy's `categories`: id, name and attribute names, in file order."""
    schema = "categories array<struct<id:int,name:string,attributes:array<struct<name:string>>>>"
    listed = F.transform(F.from_json("content", schema)["categories"], lambda c: F.struct(
        c["id"].alias("id"), c["name"].alias("name"),
        F.coalesce(c["attributes"]["name"], F.array().cast("array<string>")).alias("attributes")))
    return label_taxonomy.select(listed.alias("categories")).limit(1)


def resources_document_parts(catalog: DataFrame, name: str = "fleet recordings") -> tuple[str, DataFrame, str]:
    """The resources document as a head, one text line per log (sorted), and a tail.

    The head holds the dataset-level keys; each entry line is `, "<rel_path>": {record}`.
    Concatenated in order they form one JSON object, and no task ever holds more than its
    own share of the entries.
    """
    head = json.dumps({"identifier": name, "title": name, "description": f"Log files of {name}",
                       "format": "mcap", "licence": "internal"})[:-1]
    record = F.to_json(F.struct(
        "name", F.col("stem").alias("resource:identifier"), F.lit("mcap").alias("resource:format"),
        F.col("size_bytes").alias("resource:size"), F.col("hash").alias("resource:hash"),
        F.date_format("modified", "yyyy-MM-dd").alias("resource:modified"),
        "duration", "topics", "types"))
    key = F.regexp_replace(F.to_json(F.array("rel_path")), r"^\[|\]$", "")
    lines = catalog.select("rel_path", F.concat(F.lit(", "), key, F.lit(": "), record).alias("value"))
    return head, lines, "}"
