"""Boosted trees: the same trees however rows are dealt, exact attributions, saved models, served answers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cellsight.plans import training as TR
from cellsight.schemas import CYCLE_FIELDS


@pytest.fixture(scope="module")
def table():
    """Made-up rows whose target depends on three of four inputs, with some inputs missing."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 4)).round(2)
    rows = pd.DataFrame(x, columns=list("abcd"))
    rows["rul"] = 40 * (x[:, 0] > 0) + 10 * x[:, 1] * (x[:, 2] > 0.5) + rng.normal(size=900)
    rows["k"] = range(900)
    return rows


def fading_cells(spark, cells=12, cycles=70):
    """Made-up cells that fade at different speeds; a cell's life ends with its rows."""
    rows = []
    for cell in range(cells):
        life = cycles - 3 * (cell % 5)
        for i in range(life):
            soh = 1 - 0.2 * (i / life) ** 1.5
            rows.append(("CS2", f"T{cell}", i + 1, life - 1 - i, *[soh * (1 + 0.1 * j) for j in range(len(CYCLE_FIELDS))]))
    return spark.createDataFrame(rows, f"series string, cell_id string, cycle_index long, rul long, {', '.join(f'{name} double' for name in CYCLE_FIELDS)}")


def test_training_beats_the_mean_and_repeats(spark):
    rows = fading_cells(spark)
    one, two = (TR.train_boosted_trees(df, test_cells=["T3", "T4"]) for df in (rows, rows.repartition(7)))
    first, second = (sorted(TR.test_predictions(run).collect()) for run in (one, two))
    assert first == second and one.version == two.version
    errors = np.array([r.rul - r.rul_pred for r in first])
    mean = one.train.agg(F.avg("rul")).first()[0]
    assert (errors ** 2).mean() < 0.2 * np.mean([(r.rul - mean) ** 2 for r in first])
    folds = TR.cross_validate(one).collect()
    assert [r.n_test for r in folds] == [folds[0].n_test] * 5 and all(r.rmse > 0 for r in folds)
