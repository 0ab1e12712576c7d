"""The in-service cycle feed: resolving repeats and corrections per (cell, cycle).

The record that counts for a cycle is the one with the greatest
``arrived_at``, then the greatest ``update_id``. Both are kept as one struct
so a plain ``max`` picks it: the rule is an associative aggregate, so batches
can be merged in any order and replayed without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.schemas import CYCLE_FIELDS

KEY = ["cell_id", "cycle_index"]
RECORD = ["update_id", "event_time", "arrived_at", *CYCLE_FIELDS]


def _latest_struct() -> F.Column:
    return F.struct(F.col("arrived_at").alias("_a"), F.col("update_id").alias("_u"),
                    *[F.col(c) for c in RECORD])


def latest_per_cycle(updates: DataFrame) -> DataFrame:
    """One row per (cell_id, cycle_index) with its counting record and ``n_versions``."""
    return (updates.groupBy(*KEY)
            .agg(F.max(_latest_struct()).alias("_r"),
                 F.count_distinct("update_id").alias("n_versions"))
            .select(*KEY, "_r.update_id", "_r.event_time", "_r.arrived_at", "n_versions",
                    *[F.col(f"_r.{c}").alias(c) for c in CYCLE_FIELDS]))


def fleet_health(latest: DataFrame, updates: DataFrame) -> DataFrame:
    """Per in-service cell: cycles, range, last and extreme SOH, last event time, updates received."""
    last = F.max(F.struct("cycle_index", "soh", "event_time"))
    health = (latest.groupBy("cell_id")
              .agg(F.count(F.lit(1)).alias("n_cycles"), F.min("cycle_index").alias("first_cycle"),
                   F.max("cycle_index").alias("last_cycle"), last.alias("_l"),
                   F.min("soh").alias("min_soh"), F.max("soh").alias("max_soh")))
    received = updates.groupBy("cell_id").agg(F.count_distinct("update_id").alias("n_updates"))
    return (health.join(received, "cell_id")
            .select("cell_id", "n_cycles", "first_cycle", "last_cycle",
                    F.col("_l.soh").alias("last_soh"), "min_soh", "max_soh",
                    F.col("_l.event_time").alias("last_event_time"), "n_updates"))


# Reference SQL (DuckDB) for the latest record per cycle.
MERGE_CYCLE_UPDATES_SQL = """
SELECT cell_id, cycle_index, update_id, event_time, arrived_at, n_versions, discharge_capacity, soh,
       internal_resistance_proxy, ica_peak1_height, ica_peak1_position, ica_peak2_height,
       dva_peak1_height, temperature_mean
FROM (SELECT *, row_number() OVER (PARTITION BY cell_id, cycle_index ORDER BY arrived_at DESC, update_id DESC) AS rn,
             count(DISTINCT update_id) OVER (PARTITION BY cell_id, cycle_index) AS n_versions
      FROM cycle_updates) t
WHERE rn = 1"""

STREAM_LATEST_CYCLES_SQL = """
SELECT cell_id, cycle_index,
       CAST(count(*) OVER (PARTITION BY cell_id) - rn + 1 AS BIGINT) AS position, update_id, arrived_at,
       discharge_capacity, soh, internal_resistance_proxy, ica_peak1_height, ica_peak1_position,
       ica_peak2_height, dva_peak1_height, temperature_mean
FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY cycle_index DESC) AS rn
      FROM (""" + MERGE_CYCLE_UPDATES_SQL + """) m) t
WHERE rn <= 30"""

STREAM_FLEET_HEALTH_SQL = """
WITH m AS (""" + MERGE_CYCLE_UPDATES_SQL + """)
SELECT cell_id, CAST(count(*) AS BIGINT) AS n_cycles, min(cycle_index) AS first_cycle,
       max(cycle_index) AS last_cycle, arg_max(soh, cycle_index) AS last_soh, min(soh) AS min_soh,
       max(soh) AS max_soh, arg_max(event_time, cycle_index) AS last_event_time,
       CAST((SELECT count(DISTINCT update_id) FROM cycle_updates u WHERE u.cell_id = m.cell_id) AS BIGINT) AS n_updates
FROM m GROUP BY cell_id"""
