"""Plan shapes that matter at scale."""

import re

import pytest

from cellsight import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ingest_fleet", "feature_matrix", "latest_cycles", "cycle_index_gaps",
                                  "causal_convolution", "sequence_windows", "time_series_folds",
                                  "resistance_proxy", "scan_workbooks"])
def test_every_window_has_a_partition_key(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), f"window without partition key in {name}"


def test_scan_is_pruned_and_filtered(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(jobs.cycle_summary(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "temperature_c" in schema and "recorded_at" not in schema
    assert not re.search(r"(?<!dis)charge_capacity_ah", schema)
    assert "IsNotNull(cycle_index)" in scan and "LessThan(current_a,0.0)" in scan


def test_one_shuffle_serves_dedup_and_cycle_grouping(spark, sf001):
    for job in (jobs.cycle_summary, jobs.ica_features, jobs.scan_workbooks):
        text = plan(job(spark, sf001))
        assert text.count("Exchange hashpartitioning") == 1, job.__name__
