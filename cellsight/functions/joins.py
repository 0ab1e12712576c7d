"""Join helpers with an explicit size rule for broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """``dim`` marked for broadcast only after counting it under ``max_rows``.

    Used for dimension tables that stay small by nature (one row per series);
    above the bound the join falls back to a shuffle join instead of shipping
    a table that grew with the data to every executor.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
