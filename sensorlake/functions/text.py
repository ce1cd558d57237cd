"""Column expressions that format numbers the way the fleet tools print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_S = 1_000_000_000
NS_PER_DAY = 86_400 * NS_PER_S


def floor_div(value: Column, unit: int) -> Column:
    """Whole units in a long value, rounded down. Integer arithmetic only: doubles lose nanoseconds."""
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def round_half_even_seconds(ns: Column) -> Column:
    """Nanoseconds to whole seconds, rounding halves to the even neighbour (exact, integer only)."""
    q = floor_div(ns, NS_PER_S)
    r = ns - q * F.lit(NS_PER_S)
    half = NS_PER_S // 2
    return (F.when(r > half, q + 1)
            .when(r < half, q)
            .otherwise(q + F.pmod(q, F.lit(2))))


def whole_seconds(ns: Column) -> Column:
    """Duration text such as `4s`; null stays null."""
    return F.concat(round_half_even_seconds(ns).cast("string"), F.lit("s"))


def hours_minutes_seconds(seconds: Column) -> Column:
    """`H hours M minutes S seconds`, leading zero units dropped, from truncated whole seconds."""
    total = F.floor(seconds).cast("long")
    h = F.floor(total / 3600).cast("long")
    m = F.floor(F.pmod(total, F.lit(3600)) / 60).cast("long")
    s = F.pmod(total, F.lit(60))
    return (F.when(h > 0, F.format_string("%d hours %d minutes %d seconds", h, m, s))
            .when(m > 0, F.format_string("%d minutes %d seconds", m, s))
            .otherwise(F.format_string("%d seconds", s)))
