"""The model-input table: trailing features joined with curve and leg features per cycle.

Every branch starts from the same distinct-sample table, materialised once
(the dedup runs once, not once per branch), and feeds the cycle chain, both
curves and the leg features. All branches are keyed by (series, cell,
cycle); the joins are equi-joins on that key and add or lose no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellsight.functions.columns import CYCLE_KEY
from cellsight.functions.reuse import landed, reuse
from cellsight.operators import curves as CV
from cellsight.operators import cycles as C
from cellsight.operators import features as FT
from cellsight.operators import legs as LG
from cellsight.schemas import CYCLE_COLUMNS, CYCLE_FIELDS
from cellsight.sources.samples import clean_samples

SAMPLE_INPUTS = ["step_index", "step_time_s", "current_a", "voltage_v", "charge_capacity_ah",
                 "discharge_capacity_ah", "temperature_c"]
CURVE_COLUMNS = ["ica_peak_height", "ica_peak_voltage", "ica_peak_width", "ica_area",
                 "dva_valley_depth", "dva_valley_capacity", "dva_area", "charge_time_s",
                 "resistance_ohm", "ica_peak1_height", "ica_peak1_position", "ica_peak2_height",
                 "dva_peak1_height"]


def fleet_from_samples(samples: DataFrame, specs: DataFrame) -> DataFrame:
    return C.keep_long_cells(C.extract_cycles(samples, specs)).select(*CYCLE_COLUMNS)


def cycle_extras(samples: DataFrame) -> DataFrame:
    """Curve, charge-time, resistance and ranked-peak features per cycle (outer-joined).

    Each curve's analysis feeds two branches; it is materialised once so the
    Python kernel runs once per curve.
    """
    ica = reuse(CV.analyzed(samples, "ica", clustered=False))
    dva = reuse(CV.analyzed(samples, "dva", clustered=False))
    parts = [CV.ica_features(ica), CV.dva_features(dva), LG.charge_time(samples),
             LG.resistance_proxy(samples), CV.ranked_peaks(ica, dva)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, CYCLE_KEY, "full_outer")
    return out


def curve_feature_matrix(telemetry: DataFrame, specs: DataFrame) -> DataFrame:
    samples = landed(clean_samples(telemetry, SAMPLE_INPUTS), "samples")
    features = FT.feature_matrix(fleet_from_samples(samples, specs))
    return (features.join(cycle_extras(samples), CYCLE_KEY, "left")
            .select(*features.columns, *CURVE_COLUMNS))


def request_records(samples: DataFrame, cycles: DataFrame) -> DataFrame:
    """Rows of a cycle table with the fields that a request record carries for a cycle.

    ``samples`` are those that the cycles were made of, written once.
    """
    peaks = CV.ranked_peaks(CV.analyzed(samples, "ica", clustered=False), CV.analyzed(samples, "dva", clustered=False))
    return (cycles.withColumnsRenamed({"temp_mean": "temperature_mean"})
            .join(LG.resistance_proxy(samples).withColumnsRenamed({"resistance_ohm": "internal_resistance_proxy"}), CYCLE_KEY, "left")
            .join(peaks, CYCLE_KEY, "left").select(*CYCLE_KEY, "rul", *CYCLE_FIELDS))


def fleet_records(telemetry: DataFrame, specs: DataFrame) -> DataFrame:
    """Request records of every cycle that ingestion keeps."""
    samples = landed(clean_samples(telemetry, SAMPLE_INPUTS), "samples")
    return request_records(samples, fleet_from_samples(samples, specs))


def run_features(spark, cycles_path: str, out: str) -> DataFrame:
    """Reads the written cycle table (explicit schema), writes the feature matrix partitioned
    by series (overwriting the series it writes) and returns the per-series report:
    cycle rows, cells, censored rows dropped and final rows."""
    from cellsight.operators.reports import series_report
    from cellsight.plans.ingest import read_cycle_table
    cycles = reuse(read_cycle_table(spark, cycles_path))
    features = FT.feature_matrix(cycles)
    (features.hint("rebalance", "series", "cell_id")  # a cell with most of the cycles is split
     .sortWithinPartitions("series", "cell_id", "cycle_index")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series").parquet(out))
    written = spark.read.parquet(out)
    return series_report(cycles, written)
