"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables (``cell_telemetry``, ``workbook_files``, ``series_specs``,
``cycle_updates``, ``score_requests``, ``model_predictions``,
``dropout_draws``) and returns the job's result as a DataFrame. Nothing is
collected; callers write or display the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.functions.reuse import landed, reuse
from cellsight.operators import boosting as BT
from cellsight.operators import curves as CV
from cellsight.operators import cycles as C
from cellsight.operators import drift as DR
from cellsight.operators import features as FT
from cellsight.operators import fleet as FL
from cellsight.operators import intervals as IV
from cellsight.operators import legs as LG
from cellsight.operators import metrics as M
from cellsight.operators import models as MDL
from cellsight.operators import quality as Q
from cellsight.operators import reports as R
from cellsight.operators import requests as RQ
from cellsight.operators import sequence_models as SM2
from cellsight.operators import sequences as SQ
from cellsight.operators import splits as SP
from cellsight.operators import updates as UP
from cellsight.plans import features as PF
from cellsight.plans import ingest as I
from cellsight.plans import new_cells as NC
from cellsight.plans import scoring as SC
from cellsight.plans import training as TR
from cellsight.schemas import CYCLE_FIELDS
from cellsight.session import run_folder
from cellsight.sources.tables import read_stream, read_table, table_path
from cellsight.streaming import scoring as SS
from cellsight.streaming import telemetry as ST
from cellsight.streaming import updates as SU
from cellsight.streaming.sinks import newest_per_key
from cellsight.sources import layout as LY
from cellsight.sources import samples as SM
from cellsight.sources import workbooks as WB


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- samples and file listing ---------------------------------------------

def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples tagged with series and cell, numbered per cycle in file-name order."""
    return SM.sample_table(_t(spark, root, "cell_telemetry"))


def land_samples(spark: SparkSession, root: str) -> DataFrame:
    """The distinct samples, written once by series and read back, for every job per cycle to share."""
    samples = scan_workbooks(spark, root)
    out = run_folder(spark, "samples")
    SM.land_samples(_t(spark, root, "cell_telemetry"), out)
    return spark.read.schema(samples.schema).parquet(out).select(*samples.columns)


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Sample rows of the delivered workbooks; files without rows are written beside them, with reasons."""
    out = run_folder(spark, "decoded_workbooks")
    WB.decode_files(_t(spark, root, "raw_workbooks")).write.parquet(f"{out}/rows")
    decoded = spark.read.parquet(f"{out}/rows")
    WB.rejected_files(decoded).write.parquet(f"{out}/rejected_files")
    return WB.sample_rows(decoded)


def scan_data_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples numbered per cycle with each cell's files in modification-time order."""
    return SM.sample_table_by_file_time(_t(spark, root, "cell_telemetry"),
                                        _t(spark, root, "workbook_files"))


def scan_skip_unreadable(spark: SparkSession, root: str) -> DataFrame:
    """Listed workbooks that decode to no rows, with the reason."""
    return LY.unreadable_files(_t(spark, root, "workbook_files"), _t(spark, root, "cell_telemetry"))


def scan_cell_layout(spark: SparkSession, root: str) -> DataFrame:
    """Configured series and their cell folders with file counts and dates."""
    return LY.cell_layout(_t(spark, root, "workbook_files"), _t(spark, root, "cell_telemetry"))


# ---- cycles ----------------------------------------------------------------

def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-cycle discharge statistics before any plausibility or life rule."""
    return C.cycle_summary(SM.clean_samples(_t(spark, root, "cell_telemetry"), I.CYCLE_INPUTS,
                                            F.col("current_a") < 0))


def state_of_health(spark: SparkSession, root: str) -> DataFrame:
    """SOH of every plausible cycle, clipped and unclipped."""
    summary = cycle_summary(spark, root)
    return C.state_of_health(summary, _t(spark, root, "series_specs")).select(
        "series", "cell_id", "cycle_index", "discharge_capacity", "nominal_capacity_ah",
        "soh_raw", "soh")


def implausible_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined cycles with the capacity bound they break."""
    return C.implausible_cycles(cycle_summary(spark, root), _t(spark, root, "series_specs"))


def detect_eol(spark: SparkSession, root: str) -> DataFrame:
    """End-of-life cycle of each cell with at least one plausible cycle."""
    return C.detect_eol(state_of_health(spark, root))


def warranty_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each series' cells still above end of life, by cycle count."""
    return FL.warranty_survival(detect_eol(spark, root))


def extract_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cycles of every cell, without the minimum-length rule."""
    return I.extracted_cycles(_t(spark, root, "cell_telemetry"), _t(spark, root, "series_specs")) \
        .select(*I.CYCLE_COLUMNS)


def ingest_fleet(spark: SparkSession, root: str) -> DataFrame:
    """The cycle table: labelled cycles of cells with at least 50 rows."""
    return I.fleet_cycles(_t(spark, root, "cell_telemetry"), _t(spark, root, "series_specs"))


def cell_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell ingestion outcome."""
    return R.cell_report(extract_cycles(spark, root))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cycle rows with trailing rolling, lag and cumulative features."""
    return FT.feature_matrix(ingest_fleet(spark, root))


def series_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-series counts of the cycle table and the feature matrix."""
    fleet = ingest_fleet(spark, root)
    return R.series_report(fleet, FT.feature_matrix(fleet))


# ---- data quality and leg features ---------------------------------------


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows delivered more than once."""
    return Q.duplicate_samples(_t(spark, root, "cell_telemetry"))


def merged_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles whose index appears in more than one workbook of a cell."""
    return Q.merged_cycles(SM.clean_samples(_t(spark, root, "cell_telemetry"), ["current_a"],
                                            F.col("current_a") < 0))


def telemetry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-file data-quality counts."""
    return Q.telemetry_quality_report(_t(spark, root, "cell_telemetry"))


def charge_time(spark: SparkSession, root: str) -> DataFrame:
    """Time spent charging in each cycle."""
    return LG.charge_time(SM.clean_samples(_t(spark, root, "cell_telemetry"),
                                           ["step_index", "step_time_s", "current_a"],
                                           F.col("current_a") > 0))


def resistance_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Internal-resistance proxy at the start of each cycle's discharge."""
    return LG.resistance_proxy(SM.clean_samples(_t(spark, root, "cell_telemetry"),
                                                ["current_a", "voltage_v"]))


# ---- fleet views -----------------------------------------------------------

def latest_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The last 30 cycles of each kept cell, most recent last."""
    return FL.latest_cycles(ingest_fleet(spark, root))


def capacity_fade_curve(spark: SparkSession, root: str) -> DataFrame:
    """Health statistics of all kept cells at each cycle index, per series."""
    return FL.capacity_fade_curve(ingest_fleet(spark, root))


def eol_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per series: cells reaching EOL and the distribution of their EOL cycle."""
    return FL.eol_statistics(ingest_fleet(spark, root))


def approx_soh_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate SOH percentiles of kept cycles per series."""
    return FL.approx_soh_quantiles(ingest_fleet(spark, root))


def approx_telemetry_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate voltage and temperature percentiles per series and step type."""
    return FL.approx_telemetry_percentiles(SM.clean_samples(
        _t(spark, root, "cell_telemetry"), ["step_index", "voltage_v", "temperature_c"]))


def projected_end_of_life(spark: SparkSession, root: str) -> DataFrame:
    """Per kept cell: fade rate, and EOL cycle reached or projected from the fade."""
    return FL.projected_end_of_life(ingest_fleet(spark, root))


def cycle_index_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each cell's kept cycle indices."""
    return FL.cycle_index_gaps(extract_cycles(spark, root))


# ---- evaluation of logged predictions --------------------------------------

def _preds(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "model_predictions")


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE per model version and dataset."""
    return M.rmse(_preds(spark, root))


def mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE per model version and dataset."""
    return M.mae(_preds(spark, root))


def mape(spark: SparkSession, root: str) -> DataFrame:
    """MAPE over non-zero truths per model version and dataset."""
    return M.mape(_preds(spark, root))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of truths inside their intervals, per version, dataset and level."""
    return M.interval_coverage(_preds(spark, root))


def early_warning_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of cells flagged more than 20 cycles before EOL."""
    return M.early_warning_rate(_preds(spark, root))


def generalization_gap(spark: SparkSession, root: str) -> DataFrame:
    """Relative RMSE increase on the external dataset, against the tolerance."""
    return M.generalization_gap(_preds(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """The model version to serve."""
    return M.compare_models(_preds(spark, root))


def model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All accuracy and interval figures per version, dataset and series."""
    return M.model_scorecard(_preds(spark, root))


def error_by_rul_band(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error by distance to end of life."""
    return M.error_by_rul_band(_preds(spark, root))


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation and 90% interval of each window's stochastic passes."""
    return IV.prediction_intervals(_t(spark, root, "dropout_draws"))


def calibration_score(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the stochastic intervals at several nominal levels."""
    return IV.calibration_score(_t(spark, root, "dropout_draws"))


# ---- scoring requests ------------------------------------------------------

def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scoring request with a validity flag and its error codes."""
    return RQ.validate_requests(_t(spark, root, "score_requests"))


def request_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of rejected requests by reason."""
    return RQ.request_rejection_summary(RQ.validate_requests(_t(spark, root, "score_requests")))


# ---- splits and sequences ----------------------------------------------------

def split_named_cells(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows assigned to train, validation or test by listed cell names."""
    return SP.split_named_cells(feature_matrix(spark, root)).select(
        "series", "cell_id", "cycle_index", "split")


def split_cell_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Kept cells with a stable hash bucket and their split."""
    cells = ingest_fleet(spark, root).select("series", "cell_id").distinct()
    return SP.split_cell_fraction(cells)


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds per cell over the feature rows."""
    return SP.time_series_folds(feature_matrix(spark, root).select("series", "cell_id", "cycle_index")) \
        .select("series", "cell_id", "cycle_index", "fold", "role")


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """30-row feature windows per cell with the RUL at the window's last cycle."""
    return SQ.sequence_windows(feature_matrix(spark, root))


def causal_convolution(spark: SparkSession, root: str) -> DataFrame:
    """Dilated causal filter of each kept cell's SOH series."""
    return SQ.causal_convolution(ingest_fleet(spark, root))


# ---- in-service cycle feed ---------------------------------------------------

def merge_cycle_updates(spark: SparkSession, root: str) -> DataFrame:
    """Latest-arriving record per (cell, cycle) of the in-service feed."""
    return UP.latest_per_cycle(_t(spark, root, "cycle_updates"))


# ---- curves -----------------------------------------------------------------

def _curve_samples(spark: SparkSession, root: str, keep=None) -> DataFrame:
    return SM.clean_samples(_t(spark, root, "cell_telemetry"), CV.CURVE_INPUTS, keep)


def ica_features(spark: SparkSession, root: str) -> DataFrame:
    """ICA peak height, voltage, width and area per charge leg."""
    return CV.ica_features(CV.analyzed(_curve_samples(spark, root, F.col("current_a") > 0), "ica"))


def dva_features(spark: SparkSession, root: str) -> DataFrame:
    """DVA valley depth, capacity and absolute area per discharge leg."""
    return CV.dva_features(CV.analyzed(_curve_samples(spark, root, F.col("current_a") < 0), "dva"))


def curve_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Every qualifying ICA peak and DVA valley per cycle."""
    return CV.curve_peaks(_curve_samples(spark, root))


def ranked_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The peak fields scoring requests carry, per cycle."""
    s = reuse(_curve_samples(spark, root))
    return CV.ranked_peaks(CV.analyzed(s, "ica", clustered=False), CV.analyzed(s, "dva", clustered=False))


def ica_curve(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed dQ/dV on the 1000-point voltage grid of every charge leg."""
    return CV.curve_grid(_curve_samples(spark, root, F.col("current_a") > 0), "ica")


def dva_curve(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed dV/dQ on the 1000-point capacity grid of every discharge leg."""
    return CV.curve_grid(_curve_samples(spark, root, F.col("current_a") < 0), "dva")


def track_ica_aging(spark: SparkSession, root: str) -> DataFrame:
    """Each cycle's incremental-capacity curve on one voltage grid, and how far it is from the cell's first."""
    return CV.ica_aging(_curve_samples(spark, root, F.col("current_a") > 0), state_of_health(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Features that in-service cells report against those the lifetime models were trained on."""
    train = curve_feature_matrix(spark, root).withColumnsRenamed({"resistance_ohm": "internal_resistance_proxy", "temp_mean": "temperature_mean"})
    live = merge_cycle_updates(spark, root).withColumn("series", F.split_part("cell_id", F.lit("_"), F.lit(1)))
    return DR.feature_drift(train, live, CYCLE_FIELDS)


def curve_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature matrix joined with curve, charge-time, resistance and ranked-peak features."""
    return PF.curve_feature_matrix(_t(spark, root, "cell_telemetry"), _t(spark, root, "series_specs"))


# ---- models ----------------------------------------------------------------

_FITTED: dict = {}


def _fitted(spark: SparkSession, root: str, kind: str, build):
    """A model fitted once per application and state of the telemetry files, shared by the jobs that use it."""
    files = spark.read.parquet(table_path(root, "cell_telemetry")).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    key = (spark.sparkContext.applicationId, root, kind, state)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def _tree_run(spark: SparkSession, root: str) -> TR.TreeRun:
    def build():
        run = TR.train_boosted_trees(reuse(feature_matrix(spark, root)))
        MDL.save_model(spark, run.fit.trees, run_folder(spark, "boosted_trees"), {"version": run.version})
        return run
    return _fitted(spark, root, "boosted_trees", build)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Baseline boosted trees fitted on training cells; predictions for the test cells."""
    return TR.test_predictions(_tree_run(spark, root))


def cross_validate_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Temporal cross-validation of the baseline: one RMSE per fold."""
    return TR.cross_validate(_tree_run(spark, root))


def score_rul(spark: SparkSession, root: str) -> DataFrame:
    """The fitted baseline applied to every feature row."""
    run = _tree_run(spark, root)
    rows = feature_matrix(spark, root)
    return BT.predict(run.fit.trees, rows).select(
        "series", "cell_id", "cycle_index", "rul_pred", F.lit(run.version).alias("model_version"))


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Per-row, per-input attributions of the fitted baseline over every feature row."""
    run = _tree_run(spark, root)
    return TR.attributions(run, run.train.unionByName(run.test))


def training_run(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end run on the curve feature matrix; writes model, metrics and attributions."""
    def build():
        run = TR.train_boosted_trees(reuse(curve_feature_matrix(spark, root)))
        out = run_folder(spark, "training_run")
        return TR.write_training_run(spark, run, out)
    paths = _fitted(spark, root, "training_run", build)
    return spark.read.parquet(paths["metrics"])


def fit_served_model(spark: SparkSession, root: str) -> str:
    """Fits the model that scoring jobs load, and returns the folder it is saved in."""
    def build():
        out = run_folder(spark, "served_model")
        examples = landed(SC.history_examples(PF.fleet_records(_t(spark, root, "cell_telemetry"), _t(spark, root, "series_specs"))), "examples")
        SC.save_served_model(spark, SC.fit_served_model(examples), f"{out}/model")
        SC.check_examples(SC.load_served_model(spark, f"{out}/model"), examples).write.parquet(f"{out}/checked")
        return out
    return _fitted(spark, root, "served", build)


def _served(spark: SparkSession, root: str) -> SC.ServedModel:
    return SC.load_served_model(spark, f"{fit_served_model(spark, root)}/model")


def predict_batch_model(spark: SparkSession, root: str) -> DataFrame:
    """The served model's answer for every history that a lab cell had, beside the life it had left."""
    return spark.read.parquet(f"{fit_served_model(spark, root)}/checked")


def served_prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Answers to scoring requests against what the asking cells later did."""
    return SC.backtest(predict_batch(spark, root), RQ.parse_requests(_t(spark, root, "score_requests")), merge_cycle_updates(spark, root), C.EOL_THRESHOLD)


def predict_new_cells(spark: SparkSession, root: str) -> DataFrame:
    """Remaining life of newly tested cells from their delivered workbooks, with every delivered cell accounted for."""
    files = _t(spark, root, "raw_workbooks")
    return NC.predict_new_cells(_served(spark, root), files, decode_workbooks(spark, root), _t(spark, root, "series_specs"))


def predict_batch(spark: SparkSession, root: str) -> DataFrame:
    """Remaining cycles and a central interval for every valid scoring request; rejects are written beside them."""
    out = run_folder(spark, "predict_batch")
    SC.run_batch_scoring(_served(spark, root), _t(spark, root, "score_requests"), f"{out}/responses", f"{out}/rejects")
    return spark.read.parquet(f"{out}/responses")


# ---- streams -----------------------------------------------------------------

def _stream_run(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def stream_latest_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell buffer of the 30 most recent cycles kept from the update stream."""
    out = _stream_run(spark, "stream_latest_cycles")
    SU.run_buffers(read_stream(spark, root, "cycle_updates"), f"{out}/buffers", f"{out}/checkpoint")
    buffers = newest_per_key(spark, f"{out}/buffers", ["cell_id"], SU.BUFFER_SCHEMA)
    return buffers.drop("event_time")


def stream_fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Running health summary of every in-service cell from the update stream."""
    out = _stream_run(spark, "stream_fleet_health")
    SU.run_merge(read_stream(spark, root, "cycle_updates"), f"{out}/merged", f"{out}/checkpoint")
    return SU.fleet_health_from_merged(newest_per_key(spark, f"{out}/merged", ["cell_id", "cycle_index"]))


def stream_cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-cycle discharge summaries maintained while sheet rows arrive as files."""
    out = _stream_run(spark, "stream_cycle_summary")
    ST.run_summary(read_stream(spark, root, "cell_telemetry"), f"{out}/summary", f"{out}/checkpoint")
    return newest_per_key(spark, f"{out}/summary", ["series", "cell_id", "cycle_index"])


def predict_stream(spark: SparkSession, root: str) -> DataFrame:
    """Remaining-life prediction per in-service cell once its stream buffer holds ten cycles."""
    served = _served(spark, root)
    out = _stream_run(spark, "predict_stream")
    SS.run_buffer_predictions(served, read_stream(spark, root, "cycle_updates"), f"{out}/buffers", f"{out}/predictions",
                              f"{out}/checkpoint")
    return newest_per_key(spark, f"{out}/predictions", ["cell_id"],
                          "cell_id string, last_cycle_index bigint, n_cycles bigint, rul_cycles double, "
                          "lower_bound double, upper_bound double, confidence_level double, "
                          "model_version string")


def predict_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests validated and scored as they arrive; rejects kept in a side sink."""
    served = _served(spark, root)
    out = _stream_run(spark, "predict_request_stream")
    SS.run_request_scoring(served, read_stream(spark, root, "score_requests"), f"{out}/responses",
                           f"{out}/rejects", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/responses").drop("batch_id")


# ---- sequence models -----------------------------------------------------------

def _window_splits(spark: SparkSession, root: str):
    windows = reuse(SP.split_cell_fraction(sequence_windows(spark, root)))
    train_cells = windows.where(F.col("split") == "train")
    fit, valid = SP.hold_out_cells(train_cells)
    return windows, fit, valid


def train_sequence_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Window regressor fitted on training cells, the best version kept; test-cell predictions."""
    def build():
        windows, fit, valid = _window_splits(spark, root)
        model, rmse, rnd = SM2.train_window_regressor(fit, valid)
        out = run_folder(spark, "train_sequence_regressor")
        model.write().overwrite().save(f"{out}/model")
        spark.createDataFrame([(SQ.SEQUENCE_LENGTH, ",".join(SQ.window_inputs()), rnd, rmse)],
                              "window_length int, inputs string, round int, valid_rmse double") \
            .coalesce(1).write.mode("overwrite").json(f"{out}/meta")
        return windows, model
    windows, model = _fitted(spark, root, "sequence_regressor", build)
    return SM2.predict_windows(model, windows.where(F.col("split") == "test"))


# ---- incremental ingestion -------------------------------------------------------

REINGEST_CUTOFF = "2026-01-01 00:00:00"


def reingest_changed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-table rows recomputed for cells with a workbook modified after the cut-off."""
    cells = I.changed_cells(_t(spark, root, "workbook_files"), REINGEST_CUTOFF)
    return I.reingest_cells(_t(spark, root, "cell_telemetry"), _t(spark, root, "series_specs"), cells)
