"""The in-service cycle feed as a stream: per-cell recent-cycle buffers, the merged table, health.

The buffer of a cell holds its 30 highest distinct cycle indices, each with
its counting record (greatest ``arrived_at``, then greatest ``update_id``).
Buffers are a table that every batch merges its cells into: repeats change
nothing, and records older than a full buffer are ignored, so the final
buffer does not depend on arrival order. The stream holds no state for a
cell between batches. An idle cell is 30 rows in a file, and one that returns
after months, or an old file that comes late, is merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.operators import updates as UP
from cellsight.schemas import CYCLE_FIELDS
from cellsight.streaming.sinks import merge_batch, run_available, write_batch

BUFFER = 30
BUFFER_SCHEMA = ("cell_id string, cycle_index bigint, position bigint, update_id bigint, "
                 "arrived_at timestamp, event_time timestamp, "
                 + ", ".join(f"{f} double" for f in CYCLE_FIELDS))
RECORD_COLS = ["cell_id", "cycle_index", "update_id", "arrived_at", "event_time", *CYCLE_FIELDS]


def merge_buffers(path: str, size: int = BUFFER):
    """A batch writer that merges updates into the buffers at ``path`` and returns those of the batch's cells."""
    return merge_batch(path, "cell_id", RECORD_COLS, lambda rows: latest_buffers(rows, size))


def merged_stream(updates: DataFrame) -> DataFrame:
    """Counting record and version count per (cell, cycle), updated as updates arrive.

    Repeated deliveries are dropped by ``update_id`` first (the state holds
    the ids seen), then the latest-arrival rule is a streaming ``max``.
    """
    return (updates.dropDuplicates(["update_id"])
            .groupBy(*UP.KEY)
            .agg(F.max(F.struct(F.col("arrived_at").alias("_a"), F.col("update_id").alias("_u"),
                                *[F.col(c) for c in UP.RECORD])).alias("_r"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select(*UP.KEY, "_r.update_id", "_r.event_time", "_r.arrived_at", "n_versions",
                    *[F.col(f"_r.{c}").alias(c) for c in CYCLE_FIELDS]))


def run_buffers(updates: DataFrame, out: str, checkpoint: str, size: int = BUFFER):
    merge = merge_buffers(out, size)

    def write(df: DataFrame, batch_id: int) -> None:
        merge(df, batch_id)
    return run_available(updates.writeStream.foreachBatch(write), checkpoint)


def run_merge(updates: DataFrame, out: str, checkpoint: str):
    return run_available(merged_stream(updates).writeStream.outputMode("update")
                         .foreachBatch(write_batch(out)), checkpoint)


def fleet_health_from_merged(merged: DataFrame) -> DataFrame:
    """Per cell from the merged table; ``n_updates`` adds the distinct ids of every key."""
    last = F.max(F.struct("cycle_index", "soh", "event_time"))
    return (merged.groupBy("cell_id")
            .agg(F.count(F.lit(1)).alias("n_cycles"), F.min("cycle_index").alias("first_cycle"),
                 F.max("cycle_index").alias("last_cycle"), last.alias("_l"),
                 F.min("soh").alias("min_soh"), F.max("soh").alias("max_soh"),
                 F.sum("n_versions").alias("n_updates"))
            .select("cell_id", "n_cycles", "first_cycle", "last_cycle", F.col("_l.soh").alias("last_soh"),
                    "min_soh", "max_soh", F.col("_l.event_time").alias("last_event_time"), "n_updates"))


def latest_buffers(updates: DataFrame, size: int = BUFFER) -> DataFrame:
    """The same buffers computed over a whole table at once (the batch form of the rule)."""
    from pyspark.sql import Window
    latest = UP.latest_per_cycle(updates)
    w = Window.partitionBy("cell_id").orderBy(F.col("cycle_index").desc())
    kept = latest.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size)
    return (kept.withColumn("position", (F.count(F.lit(1)).over(Window.partitionBy("cell_id"))
                                         - F.col("_rn") + 1).cast("long"))
            .select("cell_id", "cycle_index", "position", "update_id", "arrived_at", "event_time",
                    *CYCLE_FIELDS))
