"""Per-cycle discharge summaries maintained while sheet rows arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.operators.cycles import cycle_summary
from cellsight.sources.samples import clean_samples
from cellsight.streaming.sinks import run_available, write_batch

SUMMARY_INPUTS = ["current_a", "voltage_v", "discharge_capacity_ah", "temperature_c"]


def summary_stream(telemetry: DataFrame) -> DataFrame:
    """Streaming cycle summary: repeats dropped by row identity across batches (the
    state remembers row ids seen), then per-cycle aggregates updated in place."""
    return cycle_summary(clean_samples(telemetry, SUMMARY_INPUTS, F.col("current_a") < 0))


def run_summary(telemetry: DataFrame, out: str, checkpoint: str):
    return run_available(summary_stream(telemetry).writeStream.outputMode("update")
                         .foreachBatch(write_batch(out)), checkpoint)
