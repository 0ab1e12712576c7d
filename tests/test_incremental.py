"""Replacing changed cells in a written cycle table."""

import tempfile

from pyspark.sql import functions as F

from cellsight.plans import ingest as I
from tests.fleet_builders import linear_fade, specs, telemetry


def test_merge_replaces_only_changed_cells(spark):
    work = tempfile.mkdtemp()
    a = telemetry(spark, linear_fade(60, 0.003), cell="CS2_A")
    b = telemetry(spark, linear_fade(70, 0.002), cell="CS2_B")
    target = f"{work}/cycles"
    I.write_by_series(I.fleet_cycles(a.unionByName(b), specs(spark)), target)
    stored_b = sorted(I.read_cycle_table(spark, target).where(F.col("cell_id") == "CS2_B").collect())
    # Cell A is re-exported shorter: it no longer qualifies and must disappear.
    a2 = telemetry(spark, linear_fade(40, 0.003), cell="CS2_A")
    changed = spark.createDataFrame([("CS2", "CS2_A")], "series string, cell_id string")
    recomputed = I.reingest_cells(a2, specs(spark), changed)
    I.merge_cells(spark, target, recomputed, changed, f"{work}/stage1")
    after = I.read_cycle_table(spark, target)
    assert after.where(F.col("cell_id") == "CS2_A").count() == 0
    assert sorted(after.where(F.col("cell_id") == "CS2_B").collect()) == stored_b
    first = sorted(I.read_cycle_table(spark, target).collect())
    I.merge_cells(spark, target, recomputed, changed, f"{work}/stage2")
    assert sorted(I.read_cycle_table(spark, target).collect()) == first


def test_feature_writer_reports_series(spark):
    from cellsight.plans.features import run_features
    work = tempfile.mkdtemp()
    a = telemetry(spark, linear_fade(100, 0.003), cell="CS2_A")
    I.write_by_series(I.fleet_cycles(a, specs(spark)), f"{work}/cycles")
    report = run_features(spark, f"{work}/cycles", f"{work}/features").collect()
    assert [(r.series, r.cycle_rows, r.cells, r.feature_rows) for r in report] == [("CS2", 74, 1, 69)]
    assert spark.read.parquet(f"{work}/features").count() == 69


def test_landed_samples_round_trip(spark):
    from cellsight.sources.samples import land_samples, sample_table
    work = tempfile.mkdtemp()
    t = telemetry(spark, {1: 1.0, 2: 0.9})
    land_samples(t.unionByName(t), f"{work}/samples")
    back = spark.read.parquet(f"{work}/samples").select(*sample_table(t).columns)
    assert sorted(back.collect()) == sorted(sample_table(t).collect())


def test_run_ingest_writes_side_tables(spark):
    from cellsight.plans.ingest import run_ingest
    from cellsight.schemas import WORKBOOK_FILES
    work = tempfile.mkdtemp()
    t = telemetry(spark, {**linear_fade(60, 0.003), 61: 0.05}, cell="CS2_A")
    # Made-up listing: the data file plus a legacy export and a truncated one that decode to nothing.
    files = spark.createDataFrame([("raw/CS2/CS2_A/f1.xlsx", 100, None), ("raw/CS2/CS2_A/old.XLS", 10, None),
                                   ("raw/CS2/CS2_B/cut.xlsx", 1, None)], WORKBOOK_FILES)
    out = run_ingest(t, files, specs(spark), work, log_cells=True)
    rejects = {r.path: r.reason for r in spark.read.parquet(out["rejected_files"]).collect()}
    assert rejects == {"raw/CS2/CS2_A/old.XLS": "legacy_format", "raw/CS2/CS2_B/cut.xlsx": "unreadable"}
    quarantined = spark.read.parquet(out["implausible_cycles"]).collect()
    assert [(r.cycle_index, r.reason) for r in quarantined] == [(61, "too_low")]
    assert I.read_cycle_table(spark, out["cycles"]).count() == 60
    report = spark.read.parquet(out["cell_report"]).collect()
    assert [(r.cell_id, r.n_cycles, r.skipped_short) for r in report] == [("CS2_A", 60, False)]


def test_cycle_table_read_prunes_series(spark):
    work = tempfile.mkdtemp()
    a = telemetry(spark, linear_fade(60, 0.003), cell="CS2_A")
    I.write_by_series(I.fleet_cycles(a, specs(spark)), f"{work}/cycles")
    df = I.read_cycle_table(spark, f"{work}/cycles", ["CX2"])
    assert df.count() == 0
    assert "PartitionFilters: [isnotnull(series" in df._jdf.queryExecution().executedPlan().toString()
    assert I.read_cycle_table(spark, f"{work}/cycles", ["CS2", "CX2"]).count() == 60


def test_rerun_leaves_no_cell_that_became_too_short(spark):
    from cellsight.schemas import WORKBOOK_FILES
    work = tempfile.mkdtemp()
    files = spark.createDataFrame([], WORKBOOK_FILES)
    a, b = (telemetry(spark, linear_fade(60, 0.003), cell=cell) for cell in ("CS2_A", "CS2_B"))
    I.run_ingest(a.unionByName(b), files, specs(spark), work)
    out = I.run_ingest(telemetry(spark, linear_fade(40, 0.003), cell="CS2_A").unionByName(b), files, specs(spark), work)
    assert {r.cell_id for r in I.read_cycle_table(spark, out["cycles"]).select("cell_id").distinct().collect()} == {"CS2_B"}
