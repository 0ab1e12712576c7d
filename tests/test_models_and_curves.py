"""Curve jobs against a direct per-cycle NumPy run; model properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellsight import jobs
from cellsight.functions import curve_kernels as K
from cellsight.operators import curves as CV
from cellsight.operators import splits as SP
from tests.oracle import duck


def test_ica_features_equal_direct_numpy(spark, sf001):
    pts = duck(sf001, """
        SELECT DISTINCT ON (path, sheet_name, row_number) split_part(path, '/', 3) AS cell_id, cycle_index,
               path, sheet_name, row_number, voltage_v AS x, charge_capacity_ah AS y
        FROM cell_telemetry
        WHERE cycle_index IS NOT NULL AND current_a > 0 AND voltage_v IS NOT NULL
          AND NOT isnan(voltage_v) AND charge_capacity_ah IS NOT NULL""")
    want = {}
    for (cell, ci), g in pts.sort_values(["path", "sheet_name", "row_number"]).groupby(["cell_id", "cycle_index"]):
        r = K.smoothed_derivative(g["x"].to_numpy(), g["y"].to_numpy())
        if r is None:
            want[(cell, ci)] = None
            continue
        grid, d = r
        top = K.dominant(K.find_peaks(d))
        want[(cell, ci)] = (top[1] if top else 0.0, float(np.trapezoid(np.clip(d, 0, None), grid)))
    got = {(r.cell_id, r.cycle_index): r for r in jobs.ica_features(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        if w is None:
            assert got[k].ica_area is None
        else:
            assert got[k].ica_peak_height == pytest.approx(w[0], rel=1e-9, abs=1e-12)
            assert got[k].ica_area == pytest.approx(w[1], rel=1e-9)


def test_curve_grid_integrates_to_area(spark, sf001):
    grid = jobs.ica_curve(spark, sf001).toPandas()
    feats = {(r.cell_id, r.cycle_index): r.ica_area for r in jobs.ica_features(spark, sf001).collect()}
    for (cell, ci), g in list(grid.groupby(["cell_id", "cycle_index"]))[:50]:
        g = g.sort_values("grid_index")
        assert len(g) == 1000
        area = np.trapezoid(np.clip(g["dqdv"].to_numpy(), 0, None), g["voltage"].to_numpy())
        assert area == pytest.approx(feats[(cell, ci)], rel=1e-9)


def test_hold_out_cells_needs_two(spark):
    rows = spark.createDataFrame([("A", c, i) for c in ("x", "y") for i in range(3)], "series string, cell_id string, cycle_index int")
    fit, held = SP.hold_out_cells(rows)
    assert fit.count() == held.count() == 3 and not fit.join(held, ["series", "cell_id"], "left_semi").count()
    with pytest.raises(ValueError, match="two or more"):
        SP.hold_out_cells(rows.where("cell_id = 'x'"))


def test_aging_curves_equal_direct_numpy(spark, sf001):
    """Every cycle's curve on the shared grid, against the cell's first, worked out again from the files."""
    pts = duck(sf001, """
        SELECT DISTINCT ON (path, sheet_name, row_number) split_part(path, '/', 3) AS cell_id, cycle_index,
               path, sheet_name, row_number, voltage_v AS x, charge_capacity_ah AS y
        FROM cell_telemetry
        WHERE cycle_index IS NOT NULL AND current_a > 0 AND voltage_v IS NOT NULL
          AND NOT isnan(voltage_v) AND charge_capacity_ah IS NOT NULL""")
    legs = {key: g.sort_values("x", kind="stable") for key, g in
            pts.sort_values(["path", "sheet_name", "row_number"]).groupby(["cell_id", "cycle_index"]) if g["x"].nunique() > 1}
    grid = np.linspace(3.0, 4.2, 1000)
    health = {(r.cell_id, r.cycle_index): r.soh for r in jobs.state_of_health(spark, sf001).collect()}
    curves = {key: K.smooth(np.gradient(np.interp(grid, g["x"], g["y"]), grid)) for key, g in legs.items() if key in health}
    first = {}
    for cell, cycle in sorted(curves):
        first.setdefault(cell, (cell, cycle))
    got = jobs.track_ica_aging(spark, sf001).collect()
    assert {(r.cell_id, r.cycle_index) for r in got} == set(curves)
    for r in got:
        own, base = (curves[key] for key in ((r.cell_id, r.cycle_index), first[r.cell_id]))
        top, top0 = K.dominant(K.find_peaks(own)), K.dominant(K.find_peaks(base))
        assert r.soh == health[r.cell_id, r.cycle_index]
        assert r.peak_height == pytest.approx(top[1] if top else 0.0)
        assert r.curve_distance == pytest.approx(np.trapezoid(np.abs(own - base), grid), abs=1e-12)
        if top and top0:
            assert (r.height_change, r.voltage_shift) == pytest.approx((top[1] - top0[1], grid[top[0]] - grid[top0[0]]), abs=1e-12)
        else:
            assert r.height_change is None and r.voltage_shift is None


def test_aging_keeps_points_of_legs_not_whole_curves(spark, monkeypatch):
    """A curve takes 1,000 values where its leg has five."""
    samples = spark.createDataFrame([("CS2", "CS2_1", c, 1.0, 3.2 + 0.2 * i, 0.1 * c * i * i, "p", "s", i) for c in (1, 2, 3) for i in range(5)],
                                    "series string, cell_id string, cycle_index long, current_a double, voltage_v double, charge_capacity_ah double, "
                                    "path string, sheet_name string, row_number long")
    health = samples.select("series", "cell_id", "cycle_index").distinct().withColumn("soh", F.lit(0.9))
    written = []
    monkeypatch.setattr(CV, "landed", lambda df, purpose: written.append(df) or df)
    got = {r.cycle_index: r.curve_distance for r in CV.ica_aging(samples, health).collect()}
    assert got[1] == 0 and got[3] == pytest.approx(2 * got[2]) and got[2] > 0
    lists = [name for name, kind in written[0].dtypes if kind == "array<double>"]
    assert {len(row[name]) for row in written[0].collect() for name in lists} == {5}
