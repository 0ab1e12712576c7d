"""Explicit schemas of every input table and of the tables the jobs write.

Sources are always read with these schemas, never inferred, so a drifting
file fails loudly at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERIES_SPECS = struct(("series", S), ("nominal_capacity_ah", D), ("chemistry", S),
                      ("form_factor", S), ("charge_cutoff_v", D), ("discharge_cutoff_v", D))

WORKBOOK_FILES = struct(("path", S), ("size_bytes", L), ("modified_at", TS))

CELL_TELEMETRY = struct(
    ("path", S), ("sheet_name", S), ("row_number", L), ("recorded_at", TS),
    ("cycle_index", L), ("step_index", L), ("step_time_s", D), ("current_a", D),
    ("voltage_v", D), ("charge_capacity_ah", D), ("discharge_capacity_ah", D),
    ("temperature_c", D))

# The eight per-cycle fields an in-service cell reports and a scoring request carries.
CYCLE_FIELDS = ["discharge_capacity", "soh", "internal_resistance_proxy", "ica_peak1_height",
                "ica_peak1_position", "ica_peak2_height", "dva_peak1_height", "temperature_mean"]

CYCLE_UPDATES = struct(("update_id", L), ("cell_id", S), ("cycle_index", L),
                       ("event_time", TS), ("arrived_at", TS), *[(f, D) for f in CYCLE_FIELDS])

SCORE_REQUESTS = struct(("request_id", L), ("received_at", TS), ("body", S))

MODEL_PREDICTIONS = struct(
    ("prediction_id", L), ("model_name", S), ("model_version", S), ("dataset", S),
    ("series", S), ("cell_id", S), ("cycle_index", L), ("rul_true", L), ("rul_pred", D),
    ("lower_bound", D), ("upper_bound", D), ("confidence_level", D), ("predicted_at", TS))

DROPOUT_DRAWS = struct(("window_id", L), ("model_version", S), ("series", S), ("cell_id", S),
                       ("cycle_index", L), ("rul_true", L), ("draws", T.ArrayType(D)))

RAW_WORKBOOKS = struct(("path", S), ("content", T.BinaryType()))

TABLES = {
    "series_specs": SERIES_SPECS,
    "workbook_files": WORKBOOK_FILES,
    "cell_telemetry": CELL_TELEMETRY,
    "cycle_updates": CYCLE_UPDATES,
    "score_requests": SCORE_REQUESTS,
    "model_predictions": MODEL_PREDICTIONS,
    "dropout_draws": DROPOUT_DRAWS,
    "raw_workbooks": RAW_WORKBOOKS,
}

# Per-cycle table written by ingestion (the partition column ``series`` comes first).
CYCLES = struct(("series", S), ("cell_id", S), ("cycle_index", L), ("discharge_capacity", D),
                ("voltage_mean", D), ("voltage_min", D), ("voltage_max", D), ("temp_mean", D),
                ("temp_max", D), ("soh", D), ("rul", L))
CYCLE_COLUMNS = CYCLES.fieldNames()
