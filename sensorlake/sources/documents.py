"""YAML side files of an export: camera calibrations and static transform trees.

YAML is turned into JSON by a vectorised Arrow UDF (one document per row, never
grouped), with every scalar written as text. Spark's `from_json` then applies an
explicit schema and `try_cast` reads numbers, so `1e-05`, `-0.1` and `7` all parse
and one bad number nulls only its own field.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import config
from sensorlake.functions import paths
from sensorlake.sources import exports


def _as_text_tree(node):
    if isinstance(node, dict):
        return {str(k): _as_text_tree(v) for k, v in node.items()}
    if isinstance(node, (list, tuple)):
        return [_as_text_tree(v) for v in node]
    return node or None


def yaml_text_to_json(text: str | None) -> str | None:
    """One YAML document as JSON, all scalars kept as written; null if it does not parse.

    Scalars are never read as numbers, dates or booleans. Empty ones are null.
    """
    import yaml
    if text is None:
        return None
    loader = getattr(yaml, "CBaseLoader", yaml.BaseLoader)
    try:
        doc = yaml.load(text, Loader=loader)
    except yaml.YAMLError:
        return None
    return json.dumps(_as_text_tree(doc))


@F.pandas_udf(T.StringType())
def yaml_to_json(content: pd.Series) -> pd.Series:
    return content.map(yaml_text_to_json)


CALIBRATION_SCHEMA = (
    "camera_name string, camera_frame_id string, camera_matrix struct<data: array<string>>, "
    "distortion_model string, distortion_coefficients struct<data: array<string>>")
POSE_TEXT = "struct<x:string,y:string,z:string,qx:string,qy:string,qz:string,qw:string>"
TRANSFORMS_SCHEMA = (
    f"transforms array<struct<parent_frame:string,child_frame:string,transform:{POSE_TEXT}>>")


def number(c: Column) -> Column:
    return c.try_cast("double")


def scan_calibrations(calibration_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Intrinsics and Brown-Conrady distortion per sequence and camera directory."""
    docs = exports.with_sequence(calibration_files, root).select(
        "dataset", "sequence",
        F.element_at(paths.path_parts(paths.strip_root("path", root)), -2).alias("camera"),
        F.from_json(yaml_to_json("content"), CALIBRATION_SCHEMA).alias("doc"))
    m = F.col("doc.camera_matrix.data")
    d = F.col("doc.distortion_coefficients.data")
    return docs.select(
        "dataset", "sequence", "camera",
        F.col("doc.camera_frame_id").alias("frame_id"),
        number(F.get(m, 0)).alias("fx"), number(F.get(m, 4)).alias("fy"),
        number(F.get(m, 2)).alias("cx"), number(F.get(m, 5)).alias("cy"),
        F.lit(config.DISTORTION_MODEL).alias("model"),
        number(F.get(d, 0)).alias("k1"), number(F.get(d, 1)).alias("k2"),
        number(F.get(d, 2)).alias("p1"), number(F.get(d, 3)).alias("p2"),
        number(F.get(d, 4)).alias("k3"))


def image_sizes(calibration_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """(dataset, sequence, camera, width, height): image sizes in pixels that the calibrations name."""
    doc = F.from_json(yaml_to_json("content"), "image_width string, image_height string")
    return exports.with_sequence(calibration_files, root).select(
        "dataset", "sequence", F.element_at(paths.path_parts(paths.strip_root("path", root)), -2).alias("camera"),
        doc["image_width"].try_cast("int").alias("width"), doc["image_height"].try_cast("int").alias("height"))


EDGE_FIELDS = ("x", "y", "z", "qx", "qy", "qz", "qw")


def transform_docs(transform_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One row per transforms file with its listed edges (`edges`, in list order, with `pos`)."""
    rows = exports.with_sequence(transform_files, root)
    rows = rows.filter(F.col("path").endswith("/" + config.TRANSFORMS_SUFFIX))
    doc = F.from_json(yaml_to_json("content"), TRANSFORMS_SCHEMA)
    listed = F.coalesce(doc["transforms"], F.array().cast(f"array<struct<parent_frame:string,child_frame:string,transform:{POSE_TEXT}>>"))
    edges = F.transform(listed, lambda e, i: F.struct(
        i.alias("pos"), e["parent_frame"].alias("parent_frame"), e["child_frame"].alias("child_frame"),
        *[number(e["transform"][f]).alias(f) for f in EDGE_FIELDS]))
    return rows.select("dataset", "sequence", "seq_dir", "path", edges.alias("edges"))


def winning_edges(edges: Column) -> Column:
    """Edges after the last listed edge per child wins, each with `n_listed`."""
    kept = F.filter(edges, lambda e: ~F.exists(
        edges, lambda f: (f["child_frame"] == e["child_frame"]) & (f["pos"] > e["pos"])))
    return F.transform(kept, lambda e: e.withField(
        "n_listed", F.size(F.filter(edges, lambda f: f["child_frame"] == e["child_frame"])).cast("int")))


def scan_transforms(transform_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """One rigid edge per sequence and child frame, the last listed edge winning."""
    docs = transform_docs(transform_files, root)
    return (docs.select("dataset", "sequence", F.explode(winning_edges(F.col("edges"))).alias("e"))
            .select("dataset", "sequence", "e.child_frame", "e.parent_frame",
                    F.col("e.pos").cast("int").alias("edge_pos"), "e.n_listed",
                    *[F.col("e." + f).alias(f) for f in EDGE_FIELDS]))
