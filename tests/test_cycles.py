"""Cycle labelling on made-up fade curves with known answers."""

import pytest

from cellsight.operators import cycles as C
from cellsight.operators import features as FT
from cellsight.plans import ingest as I
from cellsight.sources.samples import clean_samples
from tests.fleet_builders import linear_fade, specs, telemetry


def labelled(spark, cycles, **kw):
    t = telemetry(spark, cycles, **kw)
    return I.extracted_cycles(t, specs(spark)).orderBy("cycle_index").collect()


def test_linear_fade_reaches_eol(spark):
    rows = labelled(spark, linear_fade(100, 0.003))
    assert len(rows) == 74
    assert rows[-1].cycle_index == 74 and rows[-1].rul == 0
    assert [r.rul for r in rows] == list(range(73, -1, -1))
    assert rows[-1].soh == pytest.approx(0.798182, abs=1e-6)
    assert all(0 <= r.soh <= 1 for r in rows)
    assert rows[0].voltage_mean == pytest.approx(3.71) and rows[0].voltage_min == pytest.approx(3.62)


def test_longer_test_same_rows(spark):
    assert len(labelled(spark, linear_fade(200, 0.003))) == 74


def test_censored_cell(spark):
    rows = labelled(spark, linear_fade(50, 0.003))
    assert len(rows) == 50 and all(r.rul is None for r in rows)
    assert rows[-1].soh == pytest.approx(0.863636, abs=1e-6)
    flat = labelled(spark, linear_fade(50, 0.0))
    assert all(r.soh == pytest.approx(1.0) for r in flat)


def test_exact_threshold_is_not_eol(spark):
    rows = labelled(spark, linear_fade(100, 0.005))
    assert len(rows) == 45 and rows[-1].cycle_index == 45


def test_capacity_bounds_and_clipping(spark):
    rows = labelled(spark, {1: 0.1, 2: 1.1 * 1.1, 3: 1.15, 4: 1.0})
    assert [r.cycle_index for r in rows] == [3, 4]
    assert rows[0].soh == 1.0


def test_recovery_does_not_move_eol(spark):
    rows = labelled(spark, {1: 0.99, 2: 0.869, 3: 0.935})
    assert [(r.cycle_index, r.rul) for r in rows] == [(1, 1), (2, 0)]


def test_index_gap_features(spark):
    t = telemetry(spark, {1: 1.1, 2: 0.99, 9: 0.77})
    cyc = I.extracted_cycles(t, specs(spark))
    rows = FT.add_trailing_features(cyc).orderBy("cycle_index").collect()
    assert [r.rul for r in rows] == [8, 7, 0]
    assert [r.soh_fade_rate_5 for r in rows] == pytest.approx([0.0, -0.1, -0.15])
    assert [r.soh_roll_std_5 for r in rows] == pytest.approx([0.0, 0.070711, 0.152753], abs=1e-6)


def test_minimum_length(spark):
    a = telemetry(spark, linear_fade(49, 0.0), cell="CS2_A")
    b = telemetry(spark, linear_fade(50, 0.0), cell="CS2_B")
    out = I.fleet_cycles(a.unionByName(b), specs(spark))
    assert [r.cell_id for r in out.select("cell_id").distinct().collect()] == ["CS2_B"]


def test_one_row_cell_features(spark):
    cyc = I.extracted_cycles(telemetry(spark, {3: 0.7}), specs(spark))
    r = FT.add_trailing_features(cyc).collect()[0]
    assert r.cycle_norm == 0.0 and r.soh_roll_std_5 == 0.0 and r.soh_fade_rate_5 == 0.0
    assert r.soh_lag_1 is None


def test_missing_values_and_merged_files(spark):
    t = telemetry(spark, {1: 1.0, 2: 0.9})
    extra = telemetry(spark, {1: 1.05}, file="f2.xlsx", start_row=1)
    nan_row = spark.createDataFrame(
        [("raw/CS2/CS2_T/f1.xlsx", "Channel_1-001", 999, None, 2, 7, 1.0, -1.0, 3.5, 0.0, 0.5,
          float("nan")),
         ("raw/CS2/CS2_T/f1.xlsx", "Channel_1-001", 1000, None, None, 7, 1.0, -1.0, 3.5, 0.0, 5.0, 25.0),
         ("raw/CS2/CS2_T/f1.xlsx", "Channel_1-001", 1001, None, 2, 9, 1.0, 0.0, 3.5, 0.0, 5.0, 25.0)],
        t.schema)
    summary = C.cycle_summary(clean_samples(t.unionByName(extra).unionByName(nan_row)))
    rows = {r.cycle_index: r for r in summary.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].n_samples == 20 and rows[1].discharge_capacity == pytest.approx(1.05)
    assert rows[2].temp_mean == pytest.approx(25.0) and rows[2].n_samples == 11


def test_unknown_series_fails(spark):
    t = telemetry(spark, {1: 1.0}, series="ZZ9", cell="ZZ9_1")
    with pytest.raises(Exception):
        I.extracted_cycles(t, specs(spark)).collect()


def test_exact_repeats_count_once(spark):
    t = telemetry(spark, {1: 1.0, 2: 0.95})
    once = C.cycle_summary(clean_samples(t)).orderBy("cycle_index").collect()
    twice = C.cycle_summary(clean_samples(t.unionByName(t))).orderBy("cycle_index").collect()
    assert once == twice


def test_plans_keep_python_out_of_cycle_chain(spark):
    t = telemetry(spark, linear_fade(60, 0.003))
    plan = FT.feature_matrix(I.fleet_cycles(t, specs(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projected_end_of_life(spark):
    from cellsight.operators.fleet import projected_end_of_life
    # Made-up cells: one fading linearly and censored, one that reached end of life, one flat.
    fading = telemetry(spark, {c: 1.1 * (1.0 - 0.002 * c) for c in range(1, 61)}, cell="CS2_F")
    dead = telemetry(spark, linear_fade(100, 0.003), cell="CS2_D")
    flat = telemetry(spark, linear_fade(60, 0.0), cell="CS2_S")
    cycles = I.fleet_cycles(fading.unionByName(dead).unionByName(flat), specs(spark))
    rows = {r.cell_id: r for r in projected_end_of_life(cycles).collect()}
    f = rows["CS2_F"]
    assert f.fade_per_100_cycles == pytest.approx(-0.2)
    # soh = 1 - 0.002 c is exactly 0.8 at c = 100, which is not below; the first cycle below is 101.
    assert f.last_cycle == 60 and f.projected_eol_cycle == 101 and f.projected_rul == 41
    assert rows["CS2_D"].reached_eol and rows["CS2_D"].projected_eol_cycle == 74
    assert rows["CS2_S"].projected_eol_cycle is None
