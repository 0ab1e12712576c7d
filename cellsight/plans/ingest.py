"""Fleet ingestion: decoded sheet rows to the per-cycle table, written by series."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsight.operators import cycles as C
from cellsight.operators.reports import cell_report
from cellsight.schemas import CYCLE_COLUMNS, CYCLES
from cellsight.sources.layout import unreadable_files
from cellsight.sources.samples import clean_samples, with_folder_keys
from cellsight.sources.tables import is_missing

log = logging.getLogger(__name__)

# Sample columns the cycle table needs; the dedup shuffle carries only these.
CYCLE_INPUTS = ["current_a", "voltage_v", "discharge_capacity_ah", "temperature_c"]


def extracted_cycles(telemetry: DataFrame, specs: DataFrame,
                     threshold: float = C.EOL_THRESHOLD) -> DataFrame:
    """Every cell's labelled cycles, no minimum length (only discharge rows are read and deduplicated)."""
    discharge = clean_samples(telemetry, CYCLE_INPUTS, F.col("current_a") < 0)
    return C.extract_cycles(discharge, specs, threshold)


def fleet_cycles(telemetry: DataFrame, specs: DataFrame, threshold: float = C.EOL_THRESHOLD,
                 min_cycles: int = C.MIN_CYCLES) -> DataFrame:
    """The cycle table: labelled cycles of cells with at least ``min_cycles`` rows."""
    return C.keep_long_cells(extracted_cycles(telemetry, specs, threshold), min_cycles) \
        .select(*CYCLE_COLUMNS)


CELL_BUCKETS = 64


def cell_bucket(cell: F.Column) -> F.Column:
    """Stable bucket of a cell id; the cycle table is laid out as series/cell_bucket."""
    return F.pmod(F.xxhash64(cell), F.lit(CELL_BUCKETS)).cast("int")


def write_by_series(df: DataFrame, path: str) -> None:
    """Overwrites only the (series, cell bucket) partitions present in ``df``; others stay."""
    if "cell_bucket" not in df.columns:
        df = df.withColumn("cell_bucket", cell_bucket(F.col("cell_id")))
    (df.hint("rebalance", "series", "cell_bucket")  # a bucket with most of the cycles is split
     .sortWithinPartitions("series", "cell_bucket", "cell_id", "cycle_index")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series", "cell_bucket").parquet(path))


def partition_markers(partitions: DataFrame) -> DataFrame:
    """One row without a cell for each (series, cell bucket), so that writing replaces it even if no cell remains."""
    empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in CYCLES.fields if field.name != "series"]
    return partitions.select("series", *empty, "cell_bucket").select(*CYCLE_COLUMNS, "cell_bucket")


def replace_series(cycles: DataFrame, series: DataFrame, path: str) -> None:
    """Writes the cycle table of the listed ``series`` whole; other series stay as they were.

    A cell that an earlier run kept and this one doesn't is gone afterwards.
    """
    buckets = F.explode(F.sequence(F.lit(0), F.lit(CELL_BUCKETS - 1))).alias("cell_bucket")
    rows = cycles.select(*CYCLE_COLUMNS).withColumn("cell_bucket", cell_bucket(F.col("cell_id")))
    write_by_series(rows.unionByName(partition_markers(series.select("series").distinct().select("series", buckets))), path)


def read_cycle_table(spark, path: str, series: list[str] | None = None) -> DataFrame:
    """The written cycle table with its explicit schema; ``series`` limits the read to those
    series' partitions (a series that was never written simply contributes no rows)."""
    schema = T.StructType([*CYCLES.fields, T.StructField("cell_bucket", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(path)
    if series is not None:
        rows = rows.where(F.col("series").isin(list(series)))
    return rows.where(F.col("cell_id").isNotNull()).select(*CYCLE_COLUMNS)


def utc_instant(text: str) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session time zone."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000))


def changed_cells(files: DataFrame, cutoff: str) -> DataFrame:
    """(series, cell_id) of cells with any workbook modified after ``cutoff`` (UTC)."""
    return (with_folder_keys(files.where(F.col("modified_at") > utc_instant(cutoff)))
            .select("series", "cell_id").distinct())


def reingest_cells(telemetry: DataFrame, specs: DataFrame, cells: DataFrame,
                   threshold: float = C.EOL_THRESHOLD, min_cycles: int = C.MIN_CYCLES) -> DataFrame:
    """Cycle-table rows of the given cells only; every ingest rule is per cell, so this is exact."""
    rows = with_folder_keys(telemetry).join(cells, ["series", "cell_id"], "left_semi") \
        .drop("series", "cell_id")
    return fleet_cycles(rows, specs, threshold, min_cycles)


def merge_cells(spark, target: str, recomputed: DataFrame, cells: DataFrame, staging: str) -> None:
    """Replaces the given cells whole in the cycle table at ``target``.

    Only (series, cell bucket) partitions holding a changed cell are
    rewritten: their new content (unchanged cells' stored rows plus the
    recomputed rows) is staged first, then swapped in with a dynamic
    partition overwrite, so no job overwrites files it is reading. A changed
    cell that no longer qualifies simply has no recomputed rows and
    disappears: each touched partition also receives one marker row (NULL
    ``cell_id``, dropped by :func:`read_cycle_table`) so that it is always
    overwritten, even when no cell remains in it. Re-running with the same
    inputs writes the same content.
    """
    touched = cells.withColumn("cell_bucket", cell_bucket(F.col("cell_id"))) \
        .select("series", "cell_bucket").distinct()
    try:
        stored = read_cycle_table(spark, target)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        stored = spark.createDataFrame([], recomputed.schema)
    kept = (stored.withColumn("cell_bucket", cell_bucket(F.col("cell_id")))
            .join(touched, ["series", "cell_bucket"], "left_semi")
            .join(cells, ["series", "cell_id"], "left_anti")
            .drop("cell_bucket"))
    fresh = (kept.unionByName(recomputed.select(*CYCLE_COLUMNS))
             .withColumn("cell_bucket", cell_bucket(F.col("cell_id"))).unionByName(partition_markers(touched)))
    write_by_series(fresh, staging)
    schema = T.StructType([*CYCLES.fields, T.StructField("cell_bucket", T.IntegerType())])
    write_by_series(spark.read.schema(schema).parquet(staging), target)


def log_cell_outcomes(report: DataFrame) -> None:
    """Logs one line per cell. The report holds one small row per cell and is
    streamed to the driver partition by partition, never collected whole."""
    for row in report.toLocalIterator():
        if row.skipped_short:
            log.info("%s/%s skipped: %d cycles", row.series, row.cell_id, row.n_cycles)
        else:
            log.info("%s/%s kept %d cycles, EOL %s", row.series, row.cell_id, row.n_cycles,
                     "reached" if row.eol_reached else "not reached")


def run_ingest(telemetry: DataFrame, files: DataFrame, specs: DataFrame, out_root: str,
               threshold: float = C.EOL_THRESHOLD, min_cycles: int = C.MIN_CYCLES,
               log_cells: bool = False) -> dict[str, str]:
    """Writes the cycle table, the quarantine and reject side tables, and a cell report."""
    out = {name: f"{out_root.rstrip('/')}/{name}" for name in
           ("cycles", "implausible_cycles", "rejected_files", "cell_report")}
    labelled = extracted_cycles(telemetry, specs, threshold)
    report = cell_report(labelled, min_cycles)
    report.write.mode("overwrite").parquet(out["cell_report"])
    replace_series(C.keep_long_cells(labelled, min_cycles), labelled, out["cycles"])
    summary = C.cycle_summary(clean_samples(telemetry, CYCLE_INPUTS, F.col("current_a") < 0))
    C.implausible_cycles(summary, specs).write.mode("overwrite").parquet(out["implausible_cycles"])
    unreadable_files(files, telemetry).write.mode("overwrite").parquet(out["rejected_files"])
    if log_cells:
        log_cell_outcomes(report.sparkSession.read.parquet(out["cell_report"]))
    return out
