"""Ego trajectory files (`timestamp x y z qx qy qz qw` per line, TUM layout).

A file is one row; its lines are split, cleaned and validated with higher-order
functions inside that row, so parsing never shuffles. Line order is the pose index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import paths
from sensorlake.sources import exports

NUMERIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
POSE_FIELDS = ("x", "y", "z", "qx", "qy", "qz", "qw")


def _clean(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "\r", ""), r"^\s+|\s+$", "")


def chosen_trajectory_files(trajectory_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """The `.tum` file with the smallest name in each sequence directory."""
    tum = (exports.with_sequence(trajectory_files, root)
           .filter(F.col("path").endswith(config.TRAJECTORY_SUFFIX))
           .withColumn("name", paths.base_name("path")))
    return (tum.groupBy("dataset", "sequence", "seq_dir")
            .agg(F.min_by(F.struct("path", "content"), "name").alias("f"))
            .select("dataset", "sequence", "seq_dir", "f.path", "f.content"))


def trajectory_docs(trajectory_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Per sequence: the chosen file, its pose lines, and whether every line parses.

    `lines` holds the kept lines (not blank, not `#`) as structs of line number, text,
    fields and a validity flag; `first_bad` is the first invalid one.
    """
    chosen = chosen_trajectory_files(trajectory_files, root)
    raw = F.split(F.col("content"), "\n")
    numbered = F.transform(raw, lambda l, i: F.struct((i + 1).alias("line_no"), _clean(l).alias("text")))
    kept = F.filter(numbered, lambda l: (l["text"] != "") & ~l["text"].startswith("#"))
    lines = F.transform(kept, lambda l: F.struct(
        l["line_no"].alias("line_no"), l["text"].alias("text"),
        F.split(l["text"], "[ \t]+").alias("fields")))
    lines = F.transform(lines, lambda l: l.withField(
        "valid", (F.size(l["fields"]) == 8) & F.forall(l["fields"], lambda f: f.rlike(NUMERIC))))
    return (chosen.select("dataset", "sequence", "seq_dir", "path", lines.alias("lines"))
            .withColumn("first_bad", F.get(F.filter("lines", lambda l: ~l["valid"]), 0))
            .withColumn("parse_ok", F.col("first_bad").isNull())
            .withColumn("n_poses", F.size("lines").cast("int")))


def poses_of(docs: DataFrame) -> DataFrame:
    """One row per pose of every sequence whose chosen file parses."""
    exploded = (docs.filter("parse_ok")
                .select("dataset", "sequence", F.posexplode("lines").alias("pose_idx", "l")))
    f = F.col("l.fields")
    return exploded.select(
        "dataset", "sequence", F.col("pose_idx").cast("int").alias("pose_idx"),
        F.get(f, 0).try_cast("decimal(19,9)").alias("timestamp"),
        *[F.get(f, i + 1).try_cast("double").alias(name) for i, name in enumerate(POSE_FIELDS)])


def scan_trajectories(trajectory_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    return poses_of(trajectory_docs(trajectory_files, root))


def trajectory_rejects(trajectory_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Sequences whose chosen file has a malformed line, with that file and line."""
    docs = trajectory_docs(trajectory_files, root)
    return docs.filter(~F.col("parse_ok")).select(
        "dataset", "sequence", "path", F.col("first_bad.line_no").alias("line_no"),
        F.col("first_bad.text").alias("line"))


def trajectory_distance(docs: DataFrame) -> DataFrame:
    """Path length, time span and mean speed per parsed trajectory (computed inside each row)."""
    ok = docs.filter("parse_ok").withColumn(
        "p", F.transform("lines", lambda l: F.struct(
            F.get(l["fields"], 0).try_cast("decimal(19,9)").alias("t"),
            F.get(l["fields"], 1).try_cast("double").alias("x"),
            F.get(l["fields"], 2).try_cast("double").alias("y"),
            F.get(l["fields"], 3).try_cast("double").alias("z"))))
    steps = F.transform(F.slice("p", 2, 1 << 30), lambda b, i: F.sqrt(
        (b["x"] - F.col("p")[i]["x"]) ** 2 + (b["y"] - F.col("p")[i]["y"]) ** 2
        + (b["z"] - F.col("p")[i]["z"]) ** 2))
    path_m = F.aggregate(steps, F.lit(0.0), lambda acc, s: acc + s)
    ts = F.transform("p", lambda q: q["t"])
    duration = (F.array_max(ts) - F.array_min(ts)).cast("double")
    return ok.select(
        "dataset", "sequence", "n_poses", path_m.alias("path_m"), duration.alias("duration_s"),
        F.when(duration != 0, path_m / duration).alias("mean_speed_mps"))
