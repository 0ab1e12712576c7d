"""Baseline lifetime model: split whole cells, early-stop on temporal folds, fit, evaluate, explain."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.functions.columns import CYCLE_KEY
from cellsight.functions.reuse import reuse
from cellsight.operators import boosting as B
from cellsight.operators import metrics as M
from cellsight.operators import models as MD
from cellsight.operators import splits as SP

NOT_INPUTS = {"series", "cell_id", "cycle_index", "rul", "cycle_norm"}
CONFIDENCE = 0.90
FOLD_SCHEMA = "fold bigint, n_train bigint, n_test bigint, rmse double"


def tree_inputs(features: DataFrame) -> list[str]:
    """Model inputs: every feature column except keys, the target and ``cycle_norm``
    (which is scaled by the cell's own future length and would leak the target)."""
    return [c for c in features.columns if c not in NOT_INPUTS]


@dataclass
class TreeRun:
    fit: B.Fit
    version: str
    train: DataFrame
    test: DataFrame


def split_rows(features: DataFrame, test_cells=None, fraction: float = SP.TEST_FRACTION,
               seed: int = SP.SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test'): named test cells when given, else the seeded cell fraction."""
    if test_cells:
        return SP.split_named_cells(features, test_cells)
    return SP.split_cell_fraction(features, fraction, seed).drop("bucket")


def data_version(rows: DataFrame, columns: list[str]) -> str:
    """A name for the values of ``rows``, whatever their order."""
    data = rows.agg(F.bit_xor(F.xxhash64(*columns)).alias("data")).first()["data"] or 0
    return f"{data & 0xFFFFFFFFFFFFFFFF:016x}"


def train_boosted_trees(features: DataFrame, test_cells=None, inputs: list[str] | None = None) -> TreeRun:
    """Fits the baseline on training cells; all temporal folds together tell when to stop.

    Raises an error if no cell is long enough for a fold.
    """
    rows = reuse(SP.with_fold_bits(split_rows(features, test_cells)))
    inputs = inputs or tree_inputs(features)
    train = rows.where(F.col("split") == "train")
    fit = B.fit_boosted_trees(train, inputs, CYCLE_KEY, trains=F.col("trains"), tests=F.col("tests"), folds=SP.N_FOLDS)
    version = f"boosted_trees-r{fit.rounds}-d{B.DEPTH}-lr{B.RATE}-s{B.SEED}-{data_version(train, [*CYCLE_KEY, 'rul', *inputs])}"
    return TreeRun(fit, version, train, rows.where(F.col("split") == "test"))


def test_predictions(run: TreeRun) -> DataFrame:
    return B.predict(run.fit.trees, run.test).select(*CYCLE_KEY, "rul", "rul_pred")


def cross_validate(run: TreeRun) -> DataFrame:
    """Per temporal fold of the training cells: rows fitted on, rows held out, and their rmse at the run's round count."""
    rows = [(i, n_train, n_test, math.sqrt(error / n_test) if n_test else None)
            for i, ((n_train, n_test), error) in enumerate(zip(run.fit.fold_rows, run.fit.fold_errors))]
    return run.train.sparkSession.createDataFrame(rows, FOLD_SCHEMA)


def residual_bounds(residuals: DataFrame, confidence: float = CONFIDENCE) -> tuple[float, float]:
    """Central quantiles of held-out residuals, used as interval offsets around a tree prediction."""
    tails = [(1 - confidence) / 2, (1 + confidence) / 2]
    lo, hi = residuals.select(F.percentile_approx("residual", tails, 10_000)).first()[0] or (0.0, 0.0)
    return float(lo), float(hi)


def evaluation_rows(run: TreeRun, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per (split, metric) for train and test: rmse, mae, mape, interval coverage, early warning."""
    lo, hi = residual_bounds(B.held_out_residuals(run.fit, run.train, F.col("tests")), confidence)
    scored = []
    for name, rows in (("train", run.train), ("test", run.test)):
        p = B.predict(run.fit.trees, rows)
        scored.append(p.select(F.lit(name).alias("split"), "cell_id", "cycle_index",
                               F.col("rul").alias("rul_true"), "rul_pred",
                               F.least(F.col("rul_pred") + lo, F.col("rul_pred")).alias("lower_bound"),
                               F.greatest(F.col("rul_pred") + hi, F.col("rul_pred")).alias("upper_bound")))
    preds = scored[0].unionByName(scored[1])
    acc = preds.groupBy("split").agg(M.rmse_expr().alias("rmse"), M.mae_expr().alias("mae"),
                                     M.mape_expr().alias("mape"),
                                     M.coverage_expr().alias("interval_coverage"))
    warn = M.early_warning_rate(preds.withColumn("model_version", F.lit(run.version))
                                .withColumn("dataset", F.col("split")))
    warn = warn.select(F.col("dataset").alias("split"), "early_warning_rate")
    splits = run.train.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    wide = splits.join(acc, "split", "left").join(warn, "split", "left")
    metrics = ["rmse", "mae", "mape", "interval_coverage", "early_warning_rate"]
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                  for m in metrics]))
    return wide.select(F.lit(run.version).alias("model_version"), "split", stacked.alias("_m")) \
        .select("model_version", "split", "_m.metric", "_m.value")


def attributions(run: TreeRun, rows: DataFrame) -> DataFrame:
    return MD.shapley_values(run.fit.trees, rows, run.train, CYCLE_KEY)


def write_training_run(spark: SparkSession, run: TreeRun, out: str) -> dict[str, str]:
    """Writes the fitted model with its inputs, the metrics table and per-row attributions."""
    paths = {"model": f"{out}/model", "metrics": f"{out}/metrics", "attributions": f"{out}/attributions"}
    MD.save_model(spark, run.fit.trees, paths["model"], {"version": run.version, "rounds": run.fit.rounds})
    evaluation_rows(run).write.mode("overwrite").parquet(paths["metrics"])
    attributions(run, run.train.unionByName(run.test)) \
        .write.mode("overwrite").parquet(paths["attributions"])
    return paths

