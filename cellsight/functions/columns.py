"""Small column helpers. Each returns a Column, so it stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = ["series", "cell_id"]
CYCLE_KEY = ["series", "cell_id", "cycle_index"]


def nan_to_null(name: str) -> Column:
    """NaN marks a missing reading in cycler exports; Spark treats NaN as a
    number larger than all others, so it becomes NULL before any aggregate."""
    c = F.col(name)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def path_part(path: Column, part: int) -> Column:
    """The ``part``-th '/'-separated piece of a path, counted from 1."""
    return F.split_part(path, F.lit("/"), F.lit(part))


def clip(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to [lo, hi]; NULL stays NULL (``greatest`` would turn it into ``lo``)."""
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI mode raises on a zero divisor)."""
    return F.try_divide(a, b)

