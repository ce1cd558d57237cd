"""Column expressions over file paths: roots, directories, names and split numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_root(path: Column | str, root: str) -> Column:
    """Path relative to `root`, or null when the path lies elsewhere."""
    p = _col(path)
    return F.when(p.startswith(root), F.substring(p, len(root) + 1, 1 << 30))


def parent_dir(rel: Column | str) -> Column:
    """Directory part of a relative path ('' for a top-level file)."""
    r = _col(rel)
    return F.when(F.instr(r, "/") > 0, F.regexp_extract(r, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def base_name(path: Column | str) -> Column:
    return F.substring_index(_col(path), "/", -1)


def drop_suffix(name: Column | str, suffix: str) -> Column:
    return F.regexp_replace(_col(name), re.escape(suffix) + "$", "")


def path_parts(path: Column | str) -> Column:
    return F.split(_col(path), "/")


def is_log_path(path: Column | str) -> Column:
    """A log is a `.mcap` file outside any staging directory (case-sensitive)."""
    p = _col(path)
    return p.endswith(config.LOG_SUFFIX) & ~F.array_contains(path_parts(p), config.STAGING_DIR)


def split_number(stem: Column | str) -> Column:
    """Integer after the last `_` of a stem when that part is all digits, else null."""
    digits = F.regexp_extract(_col(stem), r"_([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def upload_number(stem: Column | str) -> Column:
    """Split number under the uploader's policy: an all-digit stem counts as its value."""
    s = _col(stem)
    whole = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))
    return F.coalesce(split_number(s), whole)


def export_dataset(rel: Column | str) -> Column:
    """First directory below the export root."""
    return F.get(path_parts(rel), 0)


def export_sequence(rel: Column | str) -> Column:
    """Second directory below the export root."""
    return F.get(path_parts(rel), 1)
