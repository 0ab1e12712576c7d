"""The cycler export listing: series and cell folders, readable and rejected files.

Folders follow ``raw/<series>/<cell_id>/<file>``. A workbook that decodes to
no rows is a reject: legacy ``.xls`` exports cannot be read by the decoder,
and truncated ``.xlsx`` files hold no data sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.sources.samples import with_folder_keys

DEFAULT_SERIES = ("CS2", "CX2")


def paths_with_rows(telemetry: DataFrame) -> DataFrame:
    """Distinct paths of decoded rows (deduplicated map-side before the shuffle)."""
    return telemetry.select("path").distinct()


def unreadable_files(files: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Listed files that yielded no sample row, with the reason."""
    legacy = F.lower(F.col("path")).endswith(".xls")
    return (with_folder_keys(files.join(paths_with_rows(telemetry), "path", "left_anti"))
            .select("path", "series", "cell_id", "size_bytes", "modified_at",
                    F.when(legacy, F.lit("legacy_format")).otherwise(F.lit("unreadable"))
                    .alias("reason")))


def cell_layout(files: DataFrame, telemetry: DataFrame,
                series: tuple[str, ...] | list[str] = DEFAULT_SERIES) -> DataFrame:
    """One row per configured (series, cell) folder with file counts and dates."""
    data = paths_with_rows(telemetry).withColumn("_has_rows", F.lit(True))
    listed = with_folder_keys(files).where(F.col("series").isin(list(series)))
    return (listed.join(data, "path", "left")
            .groupBy("series", "cell_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.col("_has_rows").isNotNull()).alias("n_data_files"),
                 F.min("modified_at").alias("first_modified_at"),
                 F.max("modified_at").alias("last_modified_at")))


# Reference SQL (DuckDB) for the listing jobs.
UNREADABLE_FILES_SQL = """
SELECT path, split_part(path, '/', 2) AS series, split_part(path, '/', 3) AS cell_id,
       size_bytes, modified_at,
       CASE WHEN lower(path) LIKE '%.xls' THEN 'legacy_format' ELSE 'unreadable' END AS reason
FROM workbook_files
WHERE path NOT IN (SELECT DISTINCT path FROM cell_telemetry)"""

CELL_LAYOUT_SQL = """
SELECT split_part(f.path, '/', 2) AS series, split_part(f.path, '/', 3) AS cell_id,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(d.path) AS BIGINT) AS n_data_files,
       min(f.modified_at) AS first_modified_at, max(f.modified_at) AS last_modified_at
FROM workbook_files f LEFT JOIN (SELECT DISTINCT path FROM cell_telemetry) d ON d.path = f.path
WHERE split_part(f.path, '/', 2) IN ('CS2', 'CX2')
GROUP BY 1, 2"""
