"""The fleet's sample table, built from decoded workbook sheet rows.

Each cycler export is a workbook; its data sheet was decoded into one row per
logged sample (``cell_telemetry``). The folder layout ``raw/<series>/<cell>/``
names the series and the cell. Exports repeat rows, leave cycle counters
empty and write NaN for missing readings; this module removes the repeats,
drops rows without a cycle and turns NaN into NULL.

Scale: the repeats of a row can sit in any input split, so removing them takes
one shuffle. It is keyed on the cycle (series, cell, cycle index), which all
copies of a row share: a cycle holds a few hundred samples at most, so even
the hottest cell spreads over all reducers, and the per-cycle aggregates,
windows and curve grouping that follow reuse this partitioning without a
second exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.columns import CYCLE_KEY, nan_to_null, path_part

ROW_ID = ["path", "sheet_name", "row_number"]
MEASURES = ["step_time_s", "current_a", "voltage_v", "charge_capacity_ah",
            "discharge_capacity_ah", "temperature_c"]
SAMPLE_COLUMNS = ["series", "cell_id", "cycle_index", "sample_index", "path", "sheet_name",
                  "row_number", "recorded_at", "step_index", "step_time_s", "current_a",
                  "voltage_v", "charge_capacity_ah", "discharge_capacity_ah", "temperature_c"]

# Sheets whose name contains this word hold test metadata, never samples.
INFO_SHEET_WORD = "Info"


def with_folder_keys(df: DataFrame) -> DataFrame:
    """Adds ``series`` and ``cell_id`` from the second and third path parts."""
    return df.withColumns({"series": path_part(F.col("path"), 2),
                           "cell_id": path_part(F.col("path"), 3)})


def clean_samples(telemetry: DataFrame, columns: list[str] | None = None,
                  keep: Column | None = None) -> DataFrame:
    """Distinct sheet rows with a cycle index, NaN readings as NULL, tagged by folder.

    ``columns`` limits the measures carried along, so the dedup shuffle moves
    only what the caller needs (column pruning does not pass the dedup).
    ``keep`` is a row predicate applied before the dedup: repeats are exact
    copies, so any row filter commutes with their removal, and applied first
    it reaches the Parquet scan and shrinks the shuffle (the optimizer cannot
    move a filter on a non-key column across the dedup by itself).
    """
    carried = ["recorded_at", "step_index", *MEASURES]
    if columns is not None:
        carried = [c for c in carried if c in columns]
    doubles = [c for c in carried if c in MEASURES]
    cond = F.col("cycle_index").isNotNull() & ~F.col("sheet_name").contains(INFO_SHEET_WORD)
    if keep is not None:
        cond = cond & keep
    # Copies of a row share path and cycle, hence the cycle key: hash-partitioning by the cycle
    # key puts them together, so one shuffle serves the dedup (on cycle key + row identity) and
    # every later per-cycle grouping or window, which then needs no exchange of its own. The
    # partition count is the session's, fixed, so adaptive coalescing cannot fold CPU-heavy
    # per-cycle work (curve kernels) into a few tasks.
    parts = int(telemetry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (with_folder_keys(telemetry.where(cond).select(*ROW_ID, "cycle_index", *carried))
            .repartition(parts, *CYCLE_KEY)
            .dropDuplicates([*CYCLE_KEY, *ROW_ID]))
    return rows.withColumns({m: nan_to_null(m) for m in doubles})


def number_samples(samples: DataFrame, file_order: list | None = None) -> DataFrame:
    """``sample_index`` from 1 within each cycle, files merged without any cycle offset.

    The window is per (series, cell, cycle): a cycle holds a few hundred
    samples at most, so no window partition grows with the fleet.
    """
    order = (file_order or []) + [F.col(c) for c in ROW_ID]
    w = Window.partitionBy(*CYCLE_KEY).orderBy(*order)
    return samples.withColumn("sample_index", F.row_number().over(w).cast("long"))


def sample_table(telemetry: DataFrame) -> DataFrame:
    """All sample columns, numbered in file-name (byte) order within each cycle."""
    return number_samples(clean_samples(telemetry)).select(*SAMPLE_COLUMNS)


def sample_table_by_file_time(telemetry: DataFrame, files: DataFrame) -> DataFrame:
    """As :func:`sample_table`, but each cell's files ordered by modification time.

    The file listing holds one row per workbook, so it is joined on ``path``
    as a dimension; adaptive execution broadcasts it when it is small and
    keeps a shuffle join when it is not.
    """
    samples = clean_samples(telemetry).join(files.select("path", "modified_at"), "path", "left")
    return number_samples(samples, [F.col("modified_at")]).select(*SAMPLE_COLUMNS)


# Reference SQL (DuckDB) for the sample table: distinct rows, NaN as NULL, folder keys.
SAMPLES_CTE = """
samples AS (
  SELECT split_part(path, '/', 2) AS series, split_part(path, '/', 3) AS cell_id,
         cycle_index, path, sheet_name, row_number, recorded_at, step_index,
         CASE WHEN isnan(step_time_s) THEN NULL ELSE step_time_s END AS step_time_s,
         CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS current_a,
         CASE WHEN isnan(voltage_v) THEN NULL ELSE voltage_v END AS voltage_v,
         CASE WHEN isnan(charge_capacity_ah) THEN NULL ELSE charge_capacity_ah END AS charge_capacity_ah,
         CASE WHEN isnan(discharge_capacity_ah) THEN NULL ELSE discharge_capacity_ah END AS discharge_capacity_ah,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c
  FROM (SELECT DISTINCT ON (path, sheet_name, row_number) * FROM cell_telemetry
        WHERE cycle_index IS NOT NULL) t
)"""

SCAN_WORKBOOKS_SQL = "WITH " + SAMPLES_CTE + """
SELECT series, cell_id, cycle_index,
       CAST(row_number() OVER (PARTITION BY series, cell_id, cycle_index
                               ORDER BY path, sheet_name, row_number) AS BIGINT) AS sample_index,
       path, sheet_name, row_number, recorded_at, step_index, step_time_s, current_a, voltage_v,
       charge_capacity_ah, discharge_capacity_ah, temperature_c
FROM samples"""

SCAN_DATA_SHEETS_SQL = "WITH " + SAMPLES_CTE + """
SELECT s.series, s.cell_id, s.cycle_index,
       CAST(row_number() OVER (PARTITION BY s.series, s.cell_id, s.cycle_index
                               ORDER BY f.modified_at, s.path, s.sheet_name, s.row_number) AS BIGINT) AS sample_index,
       s.path, s.sheet_name, s.row_number, s.recorded_at, s.step_index, s.step_time_s, s.current_a,
       s.voltage_v, s.charge_capacity_ah, s.discharge_capacity_ah, s.temperature_c
FROM samples s LEFT JOIN workbook_files f ON f.path = s.path"""


def land_samples(telemetry: DataFrame, out: str) -> None:
    """Writes the distinct sample table once, partitioned by series, so every later
    per-cycle job reads clean columnar rows instead of repeating the dedup shuffle."""
    (sample_table(telemetry)
     .hint("rebalance", "series", "cell_id")  # a cell with most of the samples is split
     .sortWithinPartitions("cell_id", "cycle_index", "sample_index")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series").parquet(out))
