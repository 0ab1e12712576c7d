"""Row-position windows per cell that stay balanced when one cell is huge.

Trailing features ("the last w rows", "k rows earlier", "running total")
need each cell's rows in order. A window partitioned by cell alone sends a
whole cell to one task, and one long-running cell can hold a large share of all
cycles. Here the rows of a cell are cut into blocks of ``block_rows``
consecutive positions; each block also receives copies of the ``halo`` rows
before it, so any window that looks back at most ``halo`` rows gives, inside
the block, exactly the value it would give over the whole cell. Work per task
is bounded by ``block_rows + halo`` rows, however long a cell runs.

Positions are found in two passes without a per-cell window: rows are first
counted per coarse range of the ordering value, a running count over those
(small) per-range rows gives each range its offset, and a row number inside
the range completes the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
ORDER_SPAN = 4096

POS, BLOCK, HALO = "pos", "_block", "_halo"


def with_positions(df: DataFrame, keys: list[str], order: str,
                   order_span: int = ORDER_SPAN) -> DataFrame:
    """Adds ``pos``: 1-based row number within ``keys`` by ascending ``order``.

    ``order`` must be a whole number unique within each key group (a cycle
    index in a cycle table).
    """
    rng = "_range"
    ranged = df.withColumn(rng, F.floor(F.col(order) / F.lit(order_span)).cast("long"))
    before = Window.partitionBy(*keys).orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*keys, rng).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    inside = Window.partitionBy(*keys, rng).orderBy(order)
    return (ranged.join(offsets, [*keys, rng])
            .withColumn(POS, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop(rng, "_offset"))


def blocked(df: DataFrame, halo: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assigns rows (which carry ``pos``) to blocks and adds halo copies.

    Output columns: the input plus ``_block`` and ``_halo`` (true on copies
    that only serve as look-back context for the next block).
    """
    if halo > block_rows:
        raise ValueError("halo must not exceed block_rows")
    offset = (F.col(POS) - 1) % block_rows
    copies = F.when(offset >= block_rows - halo, F.array(F.lit(0), F.lit(1))) \
        .otherwise(F.array(F.lit(0)))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(BLOCK, (F.floor((F.col(POS) - 1) / block_rows) + F.col("_copy")).cast("long"))
            .withColumn(HALO, F.col("_copy") == 1)
            .drop("_copy"))


def block_window(keys: list[str], order: str) -> Window:
    """The window to use over :func:`blocked` rows: per key and block, by ``order``."""
    return Window.partitionBy(*keys, BLOCK).orderBy(order)


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: running total of ``value`` through each row, over blocked rows.

    Each block's total (halo copies excluded) is summed over earlier blocks on
    the small per-block table, then added to the running total inside the block.
    """
    own = F.when(~F.col(HALO), F.col(value)).otherwise(F.lit(0.0))
    prior = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*keys, BLOCK).agg(F.sum(own).alias("_block_total"))
              .withColumn("_carried", F.coalesce(F.sum("_block_total").over(prior), F.lit(0.0)))
              .drop("_block_total"))
    through = block_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(totals, [*keys, BLOCK])
            .withColumn(out, F.col("_carried") + F.sum(own).over(through))
            .drop("_carried"))
