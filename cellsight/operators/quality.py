"""Data-quality views over the decoded sheet rows: repeats, merged cycles, per-file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.columns import CYCLE_KEY, nan_to_null
from cellsight.sources.samples import ROW_ID, SAMPLES_CTE


def duplicate_samples(telemetry: DataFrame) -> DataFrame:
    """Sheet rows delivered more than once, with the number of copies."""
    return (telemetry.groupBy(*ROW_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def merged_cycles(samples: DataFrame) -> DataFrame:
    """Cycles whose discharge samples come from two or more workbooks of a cell."""
    return (samples.where(F.col("current_a") < 0)
            .groupBy(*CYCLE_KEY)
            .agg(F.count_distinct("path").alias("n_files"),
                 F.array_sort(F.collect_set("path")).alias("paths"),
                 F.count(F.lit(1)).alias("n_samples"))
            .where(F.col("n_files") >= 2))


def telemetry_quality_report(telemetry: DataFrame) -> DataFrame:
    """Per workbook: rows with repeats, distinct rows and their missing-value and step counts.

    Repeats are folded in the same aggregation that counts them, so the raw
    rows are shuffled once, keyed by row identity, and the per-file step works
    on one row per distinct sheet row.
    """
    per_row = (telemetry
               .withColumns({"current_a": nan_to_null("current_a"),
                             "voltage_v": nan_to_null("voltage_v")})
               .groupBy(*ROW_ID)
               .agg(F.count(F.lit(1)).alias("_copies"),
                    F.first("cycle_index", ignorenulls=False).alias("cycle_index"),
                    F.first("voltage_v").alias("voltage_v"),
                    F.first("temperature_c").alias("temperature_c"),
                    F.first("current_a").alias("current_a"),
                    F.first("recorded_at").alias("recorded_at")))
    temp, cur = F.col("temperature_c"), F.col("current_a")
    return (per_row.groupBy("path")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("cycle_index").isNull()).alias("null_cycle_index"),
                 F.count_if(F.col("voltage_v").isNull()).alias("null_voltage"),
                 F.count_if(temp.isNull() | F.isnan(temp)).alias("missing_temperature"),
                 F.count_if(cur > 0).alias("charge_rows"),
                 F.count_if(cur < 0).alias("discharge_rows"),
                 F.count_if(cur == 0).alias("rest_rows"),
                 F.min("cycle_index").alias("min_cycle_index"),
                 F.max("cycle_index").alias("max_cycle_index"),
                 F.min("recorded_at").alias("first_recorded_at"),
                 F.max("recorded_at").alias("last_recorded_at")))


# Reference SQL (DuckDB) for the quality views.
DUPLICATE_SAMPLES_SQL = """
SELECT path, sheet_name, row_number, CAST(count(*) AS BIGINT) AS copies
FROM cell_telemetry GROUP BY path, sheet_name, row_number HAVING count(*) > 1"""

MERGED_CYCLES_SQL = "WITH " + SAMPLES_CTE + """
SELECT series, cell_id, cycle_index, CAST(count(DISTINCT path) AS BIGINT) AS n_files,
       list_sort(list(DISTINCT path)) AS paths, CAST(count(*) AS BIGINT) AS n_samples
FROM samples WHERE current_a < 0
GROUP BY series, cell_id, cycle_index HAVING count(DISTINCT path) >= 2"""

TELEMETRY_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT path, sheet_name, row_number, count(*) AS copies, any_value(cycle_index) AS cycle_index,
         any_value(voltage_v) AS voltage_v, any_value(temperature_c) AS temperature_c,
         any_value(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) AS current_a,
         any_value(recorded_at) AS recorded_at
  FROM cell_telemetry GROUP BY path, sheet_name, row_number
)
SELECT path, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE cycle_index IS NULL) AS BIGINT) AS null_cycle_index,
       CAST(count(*) FILTER (WHERE voltage_v IS NULL OR isnan(voltage_v)) AS BIGINT) AS null_voltage,
       CAST(count(*) FILTER (WHERE temperature_c IS NULL OR isnan(temperature_c)) AS BIGINT) AS missing_temperature,
       CAST(count(*) FILTER (WHERE current_a > 0) AS BIGINT) AS charge_rows,
       CAST(count(*) FILTER (WHERE current_a < 0) AS BIGINT) AS discharge_rows,
       CAST(count(*) FILTER (WHERE current_a = 0) AS BIGINT) AS rest_rows,
       min(cycle_index) AS min_cycle_index, max(cycle_index) AS max_cycle_index,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM d GROUP BY path"""
