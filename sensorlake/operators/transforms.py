"""Transform-tree resolution, camera rigs and tree checks.

A sequence's tree is one document (one row). Parent chains, common ancestors and the
composed transforms are computed inside that row with higher-order functions: no
shuffle and no recursion depth limit beyond the number of edges in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import geometry as geo
from sensorlake.sources import documents

EDGE_STRUCT = ("struct<pos:int,parent_frame:string,child_frame:string,x:double,y:double,"
               "z:double,qx:double,qy:double,qz:double,qw:double,n_listed:int>")


def parent_map(tree: Column) -> Column:
    """Child frame -> its winning edge (children are unique after last-wins)."""
    named = F.filter(tree, lambda e: e["child_frame"].isNotNull())
    return F.map_from_entries(F.transform(named, lambda e: F.struct(e["child_frame"].alias("k"), e.alias("v"))))


def parent_chain(parents: Column, n_edges: Column, frame: Column) -> Column:
    """Walk parent links from `frame`: visited frames, edges taken, and whether it loops."""
    init = F.struct(frame.alias("cur"), F.array(frame).alias("frames"),
                    F.array().cast(f"array<{EDGE_STRUCT}>").alias("edges"),
                    F.lit(False).alias("cycle"), F.lit(False).alias("done"))

    def step(acc, _i):
        e = F.try_element_at(parents, acc["cur"])
        loops = F.array_contains(acc["frames"], e["parent_frame"])
        return (F.when(acc["done"], acc)
                .when(e.isNull(), acc.withField("done", F.lit(True)))
                .when(loops, acc.withField("cycle", F.lit(True)).withField("done", F.lit(True)))
                .otherwise(F.struct(e["parent_frame"].alias("cur"),
                                    F.concat(acc["frames"], F.array(e["parent_frame"])).alias("frames"),
                                    F.concat(acc["edges"], F.array(e)).alias("edges"),
                                    F.lit(False).alias("cycle"), F.lit(False).alias("done"))))

    return F.aggregate(F.sequence(F.lit(0), n_edges), init, step)


def _zero(e: Column) -> Column:
    return (e["qx"] == 0) & (e["qy"] == 0) & (e["qz"] == 0) & (e["qw"] == 0)


def frame_names(tree: Column) -> Column:
    return F.array_distinct(F.concat(F.transform(tree, lambda e: e["parent_frame"]),
                                     F.transform(tree, lambda e: e["child_frame"])))


def resolve_pairs(pairs: DataFrame) -> DataFrame:
    """Resolve (tree, source_frame, target_frame) rows into a status and a transform (`_r`).

    `tree` is the sequence's winning edges. The result maps source coordinates into the
    target frame: inverse(A_target) o A_source, with A_f from f up to the deepest common
    ancestor.
    """
    keep = [c for c in pairs.columns]
    s = pairs.select("*", parent_map(F.col("tree")).alias("_pm"), frame_names(F.col("tree")).alias("_names"))
    n = F.size("tree")
    s = s.select(*keep, "_names",
                 parent_chain(F.col("_pm"), n, F.col("source_frame")).alias("_cs"),
                 parent_chain(F.col("_pm"), n, F.col("target_frame")).alias("_ct"))
    common = F.get(F.filter("_cs.frames", lambda f: F.array_contains(F.col("_ct.frames"), f)), 0)
    s = s.select("*", common.alias("_c"))
    up_s = F.slice("_cs.edges", 1, F.coalesce(F.array_position("_cs.frames", F.col("_c")) - 1, F.lit(0)).cast("int"))
    up_t = F.slice("_ct.edges", 1, F.coalesce(F.array_position("_ct.frames", F.col("_c")) - 1, F.lit(0)).cast("int"))
    s = s.select("*", up_s.alias("_up_s"), up_t.alias("_up_t"))
    needed = F.when(F.col("_c").isNotNull(), F.concat("_up_s", "_up_t")).otherwise(
        F.concat("_cs.edges", "_ct.edges"))
    same = F.col("source_frame") == F.col("target_frame")
    status = (F.when(same, "ok")
              .when(~F.array_contains("_names", F.col("target_frame")), "unknown_frame")
              .when(F.col("_cs.cycle") | F.col("_ct.cycle"), "cycle")
              .when(F.exists(needed, _zero), "bad_quaternion")
              .when(F.col("_c").isNull(), "disconnected")
              .otherwise("ok"))
    s = s.select(*keep, "_up_s", "_up_t", status.alias("status"))
    ok = F.col("status") == "ok"
    s = s.select(*keep, "status", F.when(ok, geo.fold_chain(F.col("_up_s"))).alias("_a_s"),
                 F.when(ok, geo.fold_chain(F.col("_up_t"))).alias("_a_t"))
    s = s.select(*keep, "status", "_a_s", geo.inverse(F.col("_a_t")).alias("_inv_t"))
    s = s.select(*keep, "status", geo.compose(F.col("_inv_t"), F.col("_a_s")).alias("_raw"))
    return s.select(*keep, "status", F.when(ok, geo.canonical_sign(F.col("_raw"))).alias("_r"))


def resolve_transforms(transform_files: DataFrame, target: str = config.LIDAR_FRAME,
                       root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Transform from every named frame of each tree into `target`, with a status."""
    docs = documents.transform_docs(transform_files, root).withColumn(
        "tree", documents.winning_edges(F.col("edges")))
    pairs = docs.select("dataset", "sequence", "tree", F.explode(frame_names(F.col("tree"))).alias("source_frame"),
                        F.lit(target).alias("target_frame"))
    out = resolve_pairs(pairs)
    return out.select("dataset", "sequence", "source_frame", "target_frame", "status",
                      *[F.col("_r")[f].alias(f) for f in geo.FIELDS])


def camera_layout_map() -> Column:
    """Camera name -> (row, col) of the sample grid, as a literal map."""
    entries = []
    for name, row, col in config.CAMERA_LAYOUT:
        entries += [F.lit(name), F.struct(F.lit(row).alias("row"), F.lit(col).alias("col"))]
    return F.create_map(*entries)


def camera_rigs(calibrations: DataFrame, transform_files: DataFrame,
                target: str = config.LIDAR_FRAME, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Intrinsic matrix, distortion, grid cell and camera-to-lidar extrinsics per camera."""
    docs = documents.transform_docs(transform_files, root).select(
        "dataset", "sequence", documents.winning_edges(F.col("edges")).alias("tree"),
        F.lit(True).alias("_f"))
    pairs = (calibrations.join(docs, ["dataset", "sequence"], "left")
             .withColumn("source_frame", F.col("frame_id"))
             .withColumn("target_frame", F.lit(target))
             .withColumn("tree", F.coalesce("tree", F.array().cast(f"array<{EDGE_STRUCT}>"))))
    resolved = resolve_pairs(pairs)
    cell = F.try_element_at(camera_layout_map(), F.col("camera"))
    intrinsic = F.array(F.array(F.col("fx"), F.lit(0.0), F.col("cx")),
                        F.array(F.lit(0.0), F.col("fy"), F.col("cy")),
                        F.array(F.lit(0.0), F.lit(0.0), F.lit(1.0)))
    status = (F.when(cell.isNull(), "no_layout")
              .when(F.col("_f").isNull() | F.col("frame_id").isNull()
                    | (F.coalesce(F.col("status"), F.lit("")) != "ok"), "no_extrinsics")
              .otherwise("ok"))
    out = resolved.select("dataset", "sequence", "camera", "frame_id", intrinsic.alias("intrinsic_matrix"),
                          "k1", "k2", "k3", "p1", "p2", cell["row"].alias("row"), cell["col"].alias("col"),
                          status.alias("rig_status"), "_r")
    return out.select("dataset", "sequence", "camera", "frame_id", "intrinsic_matrix", "k1", "k2", "k3",
                      "p1", "p2", "row", "col", F.col("rig_status").alias("status"),
                      *[F.when(F.col("rig_status") == "ok", F.col("_r")[f]).alias(f) for f in geo.FIELDS])


def transform_tree_checks(transform_files: DataFrame, root: str = config.EXPORTS_ROOT) -> DataFrame:
    """Repeated children, roots, cycles and bad quaternions per transforms file."""
    docs = documents.transform_docs(transform_files, root).withColumn(
        "tree", documents.winning_edges(F.col("edges")))
    docs = docs.withColumn("_pm", parent_map(F.col("tree")))
    children = F.transform("edges", lambda e: e["child_frame"])
    repeated = F.array_sort(F.array_distinct(F.filter(
        children, lambda c: F.size(F.filter(children, lambda d: d == c)) > 1)))
    tree_children = F.transform("tree", lambda e: e["child_frame"])
    frames = F.array_distinct(F.concat(F.transform("tree", lambda e: e["parent_frame"]), tree_children))
    roots = F.array_sort(F.filter(frames, lambda f: ~F.array_contains(tree_children, f)))
    cycle = F.exists(tree_children, lambda c: parent_chain(F.col("_pm"), F.size("tree"), c)["cycle"])
    norm = F.transform("edges", lambda e: F.sqrt(e["qx"] ** 2 + e["qy"] ** 2 + e["qz"] ** 2 + e["qw"] ** 2))
    n_zero = F.size(F.filter("edges", _zero))
    n_non_unit = F.size(F.filter(norm, lambda n: (n != 0) & (F.abs(n - 1) > 1e-6)))
    return docs.select("dataset", "sequence", F.size("edges").cast("int").alias("n_edges"),
                       repeated.alias("repeated_children"), roots.alias("roots"),
                       cycle.alias("has_cycle"), n_zero.cast("int").alias("n_zero_quat"),
                       n_non_unit.cast("int").alias("n_non_unit"))


def calibration_drift(rigs: DataFrame) -> DataFrame:
    """How each placed camera's mounting and lens values differ from the vehicle's previous sequence that has it.

    Datasets named `<vehicle>_<YYYY_MM_DD-HH_MM_SS>` count. A vehicle's sequences stand in the order
    of that time and of their numbers. Cameras without an earlier calibration have no row.
    """
    name = r"(?s)^(.+)_(\d{4}_\d{2}_\d{2}-\d{2}_\d{2}_\d{2})$"
    number = F.coalesce(F.regexp_extract("sequence", r"_([0-9]+)$", 1).try_cast("decimal(38,0)"),
                        F.lit(config.SEQUENCE_NUMBERLESS_RANK))
    k = F.col("intrinsic_matrix")
    placed = (rigs.filter("status = 'ok'").filter(F.col("dataset").rlike(name))
              .select("dataset", "sequence", "camera", F.regexp_extract("dataset", name, 1).alias("vehicle"),
                      F.regexp_extract("dataset", name, 2).alias("began"), number.alias("number"),
                      F.array("x", "y", "z").alias("place"), F.array("qx", "qy", "qz", "qw").alias("turn"),
                      k[0][0].alias("fx"), k[1][1].alias("fy"), k[0][2].alias("cx"), k[1][2].alias("cy")))
    in_order = Window.partitionBy("vehicle", "camera").orderBy("began", "number", "sequence")
    both = placed.withColumn("prev", F.lag(F.struct("dataset", "sequence", "place", "turn", "fx", "fy", "cx", "cy")).over(in_order))

    def length(v: Column) -> Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))

    # Opposite quaternions are the same turn. This form of the angle keeps its digits for small turns.
    apart = length(F.zip_with("turn", "prev.turn", lambda a, b: a - b))
    across = length(F.zip_with("turn", "prev.turn", lambda a, b: a + b))
    turned = 4 * F.degrees(F.atan2(F.least(apart, across), F.greatest(apart, across)))
    return both.filter("prev is not null").select(
        "vehicle", "camera", "dataset", "sequence", F.col("prev.dataset").alias("prev_dataset"),
        F.col("prev.sequence").alias("prev_sequence"),
        F.round(length(F.zip_with("place", "prev.place", lambda a, b: a - b)), 4).alias("moved_m"),
        F.round(turned, 4).alias("turned_deg"),
        *[(F.col(c) - F.col(f"prev.{c}")).alias(f"{c}_change") for c in ("fx", "fy", "cx", "cy")])
