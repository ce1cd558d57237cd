"""Rigid transforms as column arithmetic on `pose` structs (x, y, z, qx, qy, qz, qw).

A pose maps child coordinates to parent ones: p = R(q) c + t. Composition and inverse
are plain expressions, so they work on columns and on lambda variables inside
`aggregate` alike. Their arguments should be column references or lambda variables:
every output field reads each input field, so passing a large expression copies it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("x", "y", "z", "qx", "qy", "qz", "qw")
QUAT_EPS = 1e-12


def pose(x, y, z, qx, qy, qz, qw) -> Column:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(float(v))
    return F.struct(*[lit(v).alias(n) for v, n in zip((x, y, z, qx, qy, qz, qw), FIELDS)])


def identity() -> Column:
    return pose(0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)


def quat_norm(p: Column) -> Column:
    return F.sqrt(p["qx"] ** 2 + p["qy"] ** 2 + p["qz"] ** 2 + p["qw"] ** 2)


def normalized(p: Column) -> Column:
    n = quat_norm(p)
    return pose(p["x"], p["y"], p["z"], p["qx"] / n, p["qy"] / n, p["qz"] / n, p["qw"] / n)


def _qmul(a, b):
    aw, ax, ay, az = a
    bw, bx, by, bz = b
    return (aw * bw - ax * bx - ay * by - az * bz,
            aw * bx + ax * bw + ay * bz - az * by,
            aw * by - ax * bz + ay * bw + az * bx,
            aw * bz + ax * by - ay * bx + az * bw)


def _rotate(q, v):
    w, qx, qy, qz = q
    vx, vy, vz = v
    # t = 2 * (q_vec x v); v' = v + w t + q_vec x t
    tx = 2 * (qy * vz - qz * vy)
    ty = 2 * (qz * vx - qx * vz)
    tz = 2 * (qx * vy - qy * vx)
    return (vx + w * tx + (qy * tz - qz * ty),
            vy + w * ty + (qz * tx - qx * tz),
            vz + w * tz + (qx * ty - qy * tx))


def compose(a: Column, b: Column) -> Column:
    """a after b: maps b's child frame into a's parent frame."""
    qa = (a["qw"], a["qx"], a["qy"], a["qz"])
    qb = (b["qw"], b["qx"], b["qy"], b["qz"])
    rx, ry, rz = _rotate(qa, (b["x"], b["y"], b["z"]))
    w, x, y, z = _qmul(qa, qb)
    return pose(rx + a["x"], ry + a["y"], rz + a["z"], x, y, z, w)


def inverse(a: Column) -> Column:
    qc = (a["qw"], -a["qx"], -a["qy"], -a["qz"])
    rx, ry, rz = _rotate(qc, (a["x"], a["y"], a["z"]))
    return pose(-rx, -ry, -rz, qc[1], qc[2], qc[3], qc[0])


def canonical_sign(p: Column) -> Column:
    """Flip the quaternion so that the first of (qw, qx, qy, qz) above 1e-12 in size is positive."""
    lead = (F.when(F.abs(p["qw"]) > QUAT_EPS, p["qw"])
            .when(F.abs(p["qx"]) > QUAT_EPS, p["qx"])
            .when(F.abs(p["qy"]) > QUAT_EPS, p["qy"])
            .otherwise(p["qz"]))
    s = F.when(lead < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return pose(p["x"], p["y"], p["z"], p["qx"] * s, p["qy"] * s, p["qz"] * s, p["qw"] * s)


def fold_chain(edges: Column) -> Column:
    """Compose an array of edges listed from a frame upward: E_k o ... o E_1.

    Quaternions are normalised first, so the fold body only ever reads lambda variables
    (composing larger expressions would copy them into every output field).
    """
    unit = F.transform(edges, normalized)
    return F.aggregate(unit, identity(), lambda acc, e: compose(e, acc))
