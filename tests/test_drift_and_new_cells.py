"""Feature drift against brute force, and newly tested cells from workbook rows to their status."""

import numpy as np
import pytest
from cellsight.operators.drift import feature_drift


def test_drift_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    odd = [None, float("nan"), 0.0, -0.0, 1e300]
    sides = {}
    for side, shift in (("train", 0), ("live", 1)):
        values = [*rng.normal(shift, 2, 700).round(1).tolist(), *[3.5] * 500, *odd]
        sides[side] = [("A", v, v if side == "train" else None) for v in values] + ([("B", 1.0, None)] if side == "live" else [])
    frames = [spark.createDataFrame(rows, "series string, x double, y double") for rows in sides.values()]
    for ranges in (4, 512):
        got = {(r.series, r.feature): r for r in feature_drift(*frames, ["x", "y"], ranges).collect()}
        assert set(got) == {(s, f) for s in "AB" for f in "xy"}
        a, b = (np.array([v for s, v, _ in rows if s == "A" and v is not None and v == v]) for rows in sides.values())
        want = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.r_[a, b])
        row = got["A", "x"]
        assert (row.n_train, row.n_live) == (len(a), len(b)) and row.ks == pytest.approx(want, abs=1e-12)
        assert row.mean_train == pytest.approx(a.mean())
        assert got["A", "y"].n_live == 0 and got["A", "y"].ks is None and got["A", "y"].mean_live is None
        assert (got["B", "x"].n_train, got["B", "x"].n_live, got["B", "x"].ks) == (0, 1, None)
