"""Per-cell and per-series summaries of the cycle table and feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.columns import KEY
from cellsight.operators.cycles import MIN_CYCLES


def cell_report(cycles: DataFrame, min_cycles: int = MIN_CYCLES) -> DataFrame:
    """Per cell of the unfiltered cycle table: rows kept, EOL reached, skipped as too short."""
    return (cycles.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_cycles"),
                 F.coalesce(F.bool_or(F.col("rul") == 0), F.lit(False)).alias("eol_reached"))
            .withColumn("skipped_short", F.col("n_cycles") < min_cycles))


def series_report(fleet: DataFrame, features: DataFrame) -> DataFrame:
    """Per series: cycle rows, cells, censored rows, cells reaching EOL, feature rows."""
    cycles = (fleet.groupBy("series")
              .agg(F.count(F.lit(1)).alias("cycle_rows"),
                   F.count_distinct("cell_id").alias("cells"),
                   F.count_if(F.col("rul").isNull()).alias("censored_rows"),
                   F.count_distinct(F.when(F.col("rul") == 0, F.col("cell_id"))).alias("cells_reaching_eol")))
    feats = features.groupBy("series").agg(F.count(F.lit(1)).alias("feature_rows"))
    return (cycles.join(feats, "series", "left")
            .withColumn("feature_rows", F.coalesce(F.col("feature_rows"), F.lit(0).cast("long"))))


def _report_sql():
    from cellsight.operators.cycles import CYCLE_CHAIN_CTES, SAMPLES_CTE
    from cellsight.operators.features import FEATURE_MATRIX_CTE_SQL
    cell = ("WITH " + ",".join((SAMPLES_CTE,) + CYCLE_CHAIN_CTES) + """
SELECT series, cell_id, CAST(count(*) AS BIGINT) AS n_cycles, coalesce(bool_or(rul = 0), false) AS eol_reached,
       count(*) < 50 AS skipped_short
FROM extract_cycles GROUP BY series, cell_id""")
    series = FEATURE_MATRIX_CTE_SQL + """
SELECT f.series, CAST(count(*) AS BIGINT) AS cycle_rows, CAST(count(DISTINCT f.cell_id) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE f.rul IS NULL) AS BIGINT) AS censored_rows,
       CAST(count(DISTINCT CASE WHEN f.rul = 0 THEN f.cell_id END) AS BIGINT) AS cells_reaching_eol,
       CAST(coalesce(max(m.n), 0) AS BIGINT) AS feature_rows
FROM ingest_fleet f
LEFT JOIN (SELECT series, count(*) AS n FROM feature_matrix GROUP BY series) m ON m.series = f.series
GROUP BY f.series"""
    return cell, series


# Reference SQL (DuckDB) for the two reports.
CELL_REPORT_SQL, SERIES_REPORT_SQL = _report_sql()
