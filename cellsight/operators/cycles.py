"""From samples to labelled cycles: summary, plausibility, SOH, end of life, RUL.

Definitions:

* A discharge sample has ``current_a < 0``. A cycle's discharge capacity is the
  largest discharge counter among its discharge samples (the counter resets
  every cycle); voltage and temperature statistics are plain per-sample
  means, minima and maxima over non-NULL readings.
* A cycle is plausible when ``0.1 < capacity < 1.1 x nominal`` (both strict);
  the rest are quarantined with the bound they break.
* ``soh = capacity / nominal`` limited to [0, 1].
* End of life (EOL) is the lowest plausible cycle with ``soh < threshold``
  (strict). Later cycles are dropped even if capacity recovers;
  ``rul = eol - cycle_index`` counts indices, and is NULL for cells that never
  reach EOL (censored).
* Cells with fewer than ``min_cycles`` rows after truncation are skipped.

Scale: per-cycle and per-cell results are grouped aggregates (partial
aggregation before each shuffle, so a hot cell costs no more than a cold one
on the map side); per-cell results are joined back by key, and adaptive
execution splits a skewed cell or broadcasts the per-cell table when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.columns import CYCLE_KEY, KEY, clip
from cellsight.functions.joins import bounded_broadcast
from cellsight.functions.reuse import reuse
from cellsight.sources.samples import SAMPLES_CTE

EOL_THRESHOLD = 0.80
MIN_CYCLES = 50
MIN_CAPACITY_AH = 0.1
MAX_CAPACITY_FACTOR = 1.1
# The specs table holds one row per cell series; it is broadcast below this bound.
MAX_SERIES = 10_000

SUMMARY_COLUMNS = [*CYCLE_KEY, "discharge_capacity", "voltage_mean", "voltage_min",
                   "voltage_max", "temp_mean", "temp_max"]


def cycle_summary(samples: DataFrame) -> DataFrame:
    """One row per cycle with discharge samples; implausible cycles included."""
    return (samples.where(F.col("current_a") < 0)
            .groupBy(*CYCLE_KEY)
            .agg(F.max("discharge_capacity_ah").alias("discharge_capacity"),
                 F.avg("voltage_v").alias("voltage_mean"),
                 F.min("voltage_v").alias("voltage_min"),
                 F.max("voltage_v").alias("voltage_max"),
                 F.avg("temperature_c").alias("temp_mean"),
                 F.max("temperature_c").alias("temp_max"),
                 F.count(F.lit(1)).alias("n_samples")))


def attach_nominal_capacity(cycles: DataFrame, specs: DataFrame) -> DataFrame:
    """Adds ``nominal_capacity_ah`` by series; a series without specs fails the job."""
    dim = bounded_broadcast(specs.select("series", "nominal_capacity_ah"), MAX_SERIES)
    nominal = F.col("nominal_capacity_ah")
    return (cycles.join(dim, "series", "left")
            .withColumn("nominal_capacity_ah", F.when(
                nominal.isNull(),
                F.raise_error(F.concat(F.lit("no rated capacity for series "), F.col("series"))))
                .otherwise(nominal)))


def _plausible(cap, nominal):
    return (cap > MIN_CAPACITY_AH) & (cap < nominal * MAX_CAPACITY_FACTOR)


def state_of_health(summary: DataFrame, specs: DataFrame) -> DataFrame:
    """Plausible cycles with ``soh_raw`` and ``soh`` (limited to [0, 1]); no truncation."""
    cap, nominal = F.col("discharge_capacity"), F.col("nominal_capacity_ah")
    return (attach_nominal_capacity(summary, specs)
            .where(_plausible(cap, nominal))
            .withColumn("soh_raw", cap / nominal)
            .withColumn("soh", clip(F.col("soh_raw"), 0.0, 1.0)))


def implausible_cycles(summary: DataFrame, specs: DataFrame) -> DataFrame:
    """Quarantined cycles with the bound they break ('too_low' or 'too_high')."""
    cap, nominal = F.col("discharge_capacity"), F.col("nominal_capacity_ah")
    return (attach_nominal_capacity(summary, specs)
            .where(~_plausible(cap, nominal))
            .select(*CYCLE_KEY, "discharge_capacity", "nominal_capacity_ah",
                    F.when(cap <= MIN_CAPACITY_AH, F.lit("too_low"))
                    .otherwise(F.lit("too_high")).alias("reason")))


def detect_eol(soh_rows: DataFrame, threshold: float = EOL_THRESHOLD) -> DataFrame:
    """Per cell: first cycle with ``soh < threshold`` (NULL if none) and plausible-cycle counts."""
    return (soh_rows.groupBy(*KEY)
            .agg(F.min(F.when(F.col("soh") < threshold, F.col("cycle_index"))).alias("eol_cycle"),
                 F.count(F.lit(1)).alias("n_plausible"),
                 F.max("cycle_index").alias("last_cycle_index"))
            .withColumn("reached_eol", F.col("eol_cycle").isNotNull())
            .select(*KEY, "eol_cycle", "reached_eol", "n_plausible", "last_cycle_index"))


def label_cycles(soh_rows: DataFrame, threshold: float = EOL_THRESHOLD) -> DataFrame:
    """Truncates each cell at its EOL cycle and labels ``rul`` (NULL when censored).

    The per-cycle rows are read twice (for the per-cell EOL and for the
    join back), so they are materialised once first.
    """
    soh_rows = reuse(soh_rows)
    eol = detect_eol(soh_rows, threshold).select(*KEY, "eol_cycle")
    ci, eol_c = F.col("cycle_index"), F.col("eol_cycle")
    return (soh_rows.join(eol, KEY)
            .where(eol_c.isNull() | (ci <= eol_c))
            .withColumn("rul", eol_c - ci)
            .select(*SUMMARY_COLUMNS, "soh", "rul"))


def keep_long_cells(cycles: DataFrame, min_cycles: int = MIN_CYCLES) -> DataFrame:
    """Drops cells with fewer than ``min_cycles`` rows (counted after truncation)."""
    long_cells = (cycles.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_cycles).select(*KEY))
    return cycles.join(long_cells, KEY, "left_semi")


def extract_cycles(samples: DataFrame, specs: DataFrame,
                   threshold: float = EOL_THRESHOLD) -> DataFrame:
    """Summary, plausibility, SOH, EOL truncation and RUL; no minimum length."""
    return label_cycles(state_of_health(cycle_summary(samples), specs), threshold)


# Reference SQL (DuckDB) for the cycle chain, built on the sample table's SQL.
CYCLE_SUMMARY_CTE = """
cycle_summary AS (
  SELECT series, cell_id, cycle_index,
         max(discharge_capacity_ah) AS discharge_capacity,
         avg(voltage_v) AS voltage_mean, min(voltage_v) AS voltage_min, max(voltage_v) AS voltage_max,
         avg(temperature_c) AS temp_mean, max(temperature_c) AS temp_max,
         CAST(count(*) AS BIGINT) AS n_samples
  FROM samples WHERE current_a < 0
  GROUP BY series, cell_id, cycle_index
)"""

STATE_OF_HEALTH_CTE = """
state_of_health AS (
  SELECT c.series, c.cell_id, c.cycle_index, c.discharge_capacity, s.nominal_capacity_ah,
         c.discharge_capacity / s.nominal_capacity_ah AS soh_raw,
         least(greatest(c.discharge_capacity / s.nominal_capacity_ah, 0.0), 1.0) AS soh,
         c.voltage_mean, c.voltage_min, c.voltage_max, c.temp_mean, c.temp_max
  FROM cycle_summary c JOIN series_specs s ON s.series = c.series
  WHERE c.discharge_capacity > 0.1 AND c.discharge_capacity < 1.1 * s.nominal_capacity_ah
)"""

DETECT_EOL_CTE = """
detect_eol AS (
  SELECT series, cell_id, min(CASE WHEN soh < 0.8 THEN cycle_index END) AS eol_cycle,
         min(CASE WHEN soh < 0.8 THEN cycle_index END) IS NOT NULL AS reached_eol,
         CAST(count(*) AS BIGINT) AS n_plausible, max(cycle_index) AS last_cycle_index
  FROM state_of_health GROUP BY series, cell_id
)"""

EXTRACT_CYCLES_CTE = """
extract_cycles AS (
  SELECT h.series, h.cell_id, h.cycle_index, h.discharge_capacity, h.voltage_mean, h.voltage_min,
         h.voltage_max, h.temp_mean, h.temp_max, h.soh, e.eol_cycle - h.cycle_index AS rul
  FROM state_of_health h JOIN detect_eol e ON e.series = h.series AND e.cell_id = h.cell_id
  WHERE e.eol_cycle IS NULL OR h.cycle_index <= e.eol_cycle
)"""

INGEST_FLEET_CTE = """
ingest_fleet AS (
  SELECT * FROM extract_cycles
  WHERE (series, cell_id) IN (SELECT series, cell_id FROM extract_cycles
                              GROUP BY series, cell_id HAVING count(*) >= 50)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join((SAMPLES_CTE,) + ctes)


CYCLE_SUMMARY_SQL = _with(CYCLE_SUMMARY_CTE) + "\nSELECT * FROM cycle_summary"
STATE_OF_HEALTH_SQL = _with(CYCLE_SUMMARY_CTE, STATE_OF_HEALTH_CTE) + """
SELECT series, cell_id, cycle_index, discharge_capacity, nominal_capacity_ah, soh_raw, soh
FROM state_of_health"""
IMPLAUSIBLE_CYCLES_SQL = _with(CYCLE_SUMMARY_CTE) + """
SELECT c.series, c.cell_id, c.cycle_index, c.discharge_capacity, s.nominal_capacity_ah,
       CASE WHEN c.discharge_capacity <= 0.1 THEN 'too_low' ELSE 'too_high' END AS reason
FROM cycle_summary c JOIN series_specs s ON s.series = c.series
WHERE c.discharge_capacity <= 0.1 OR c.discharge_capacity >= 1.1 * s.nominal_capacity_ah"""
DETECT_EOL_SQL = _with(CYCLE_SUMMARY_CTE, STATE_OF_HEALTH_CTE, DETECT_EOL_CTE) + \
    "\nSELECT * FROM detect_eol"
EXTRACT_CYCLES_SQL = _with(CYCLE_SUMMARY_CTE, STATE_OF_HEALTH_CTE, DETECT_EOL_CTE,
                           EXTRACT_CYCLES_CTE) + "\nSELECT * FROM extract_cycles"
INGEST_FLEET_SQL = _with(CYCLE_SUMMARY_CTE, STATE_OF_HEALTH_CTE, DETECT_EOL_CTE,
                         EXTRACT_CYCLES_CTE, INGEST_FLEET_CTE) + "\nSELECT * FROM ingest_fleet"
CYCLE_CHAIN_CTES = (CYCLE_SUMMARY_CTE, STATE_OF_HEALTH_CTE, DETECT_EOL_CTE, EXTRACT_CYCLES_CTE,
                    INGEST_FLEET_CTE)

# Reference SQL (DuckDB): cycle-table rows of cells with a workbook modified after 2026-01-01 UTC.
REINGEST_CHANGED_CELLS_SQL = _with(*CYCLE_CHAIN_CTES) + """
SELECT * FROM ingest_fleet
WHERE (series, cell_id) IN (
  SELECT DISTINCT split_part(path, '/', 2), split_part(path, '/', 3) FROM workbook_files
  WHERE modified_at > TIMESTAMPTZ '2026-01-01 00:00:00+00')"""
