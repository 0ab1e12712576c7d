"""Metric definitions on small made-up prediction tables."""

import math

import pytest

from cellsight.operators import intervals as IV


def preds(spark, rows):
    return spark.createDataFrame(
        [("v1", "test", "c1", i, float(y), float(p), lo, hi) for i, (y, p, lo, hi) in enumerate(rows)],
        "model_version string, dataset string, cell_id string, cycle_index long, rul_true double, "
        "rul_pred double, lower_bound double, upper_bound double")


def one(df, col):
    return df.collect()[0][col]


def test_draw_intervals_match_numpy(spark):
    import numpy as np
    draws = [[3.0, 1.0, 2.0, 10.0, 4.0], [7.0]]
    df = spark.createDataFrame([(i, "m", "S", "c", 1, 3, d) for i, d in enumerate(draws)],
                               "window_id long, model_version string, series string, cell_id string, "
                               "cycle_index long, rul_true long, draws array<double>")
    got = {r.window_id: r for r in IV.prediction_intervals(df).collect()}
    for i, d in enumerate(draws):
        assert got[i].lower_bound == pytest.approx(np.quantile(d, 0.05))
        assert got[i].upper_bound == pytest.approx(np.quantile(d, 0.95))
        assert got[i].rul_mean == pytest.approx(np.mean(d))
    assert got[0].rul_std == pytest.approx(np.std(draws[0], ddof=1)) and got[1].rul_std is None
