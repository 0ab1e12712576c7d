"""Streams give the batch answer whatever the arrival order, batch boundaries or restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cellsight.operators import updates as UP
from cellsight.schemas import CYCLE_UPDATES
from cellsight.streaming import updates as SU
from cellsight.streaming.sinks import newest_per_key


def write_parts(df, folder, n):
    parts = df.withColumn("_p", F.pmod(F.xxhash64("update_id", F.lit(3)), F.lit(n)))
    for i in range(n):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part{i}")


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return spark.read.schema(CYCLE_UPDATES).parquet(f"{sf001}/cycle_updates.parquet")


def test_buffers_equal_batch_rule_across_restart(spark, feed):
    work = tempfile.mkdtemp()
    src = f"{work}/src"
    write_parts(feed, src, 4)
    # First run sees two files, the restart sees all four; output must equal the batch rule.
    stream = spark.readStream.schema(CYCLE_UPDATES).option("maxFilesPerTrigger", 1) \
        .parquet(f"{src}/part[01]")
    SU.run_buffers(stream, f"{work}/out", f"{work}/ck")
    stream = spark.readStream.schema(CYCLE_UPDATES).option("maxFilesPerTrigger", 1) \
        .parquet(f"{src}/part*")
    SU.run_buffers(stream, f"{work}/out", f"{work}/ck")
    got = newest_per_key(spark, f"{work}/out", ["cell_id"])
    want = SU.latest_buffers(feed)
    assert sorted(got.collect()) == sorted(want.collect())


def test_merged_stream_equals_batch(spark, feed):
    work = tempfile.mkdtemp()
    write_parts(feed.unionByName(feed.limit(50)), f"{work}/src", 3)
    stream = spark.readStream.schema(CYCLE_UPDATES).option("maxFilesPerTrigger", 1).parquet(f"{work}/src/part*")
    SU.run_merge(stream, f"{work}/out", f"{work}/ck")
    got = newest_per_key(spark, f"{work}/out", ["cell_id", "cycle_index"])
    assert sorted(got.collect()) == sorted(UP.latest_per_cycle(feed).select(*got.columns).collect())


def test_buffer_rule_ignores_order_and_steps(spark):
    """A full buffer merged with what comes later, for a cell long idle too, equals the rule over all updates."""
    from cellsight.schemas import CYCLE_FIELDS
    fields = [f"CAST(update_id AS double) AS {name}" for name in CYCLE_FIELDS]
    recs = [("a", 1, 1, 5), ("b", 1, 6, 5), ("a", 2, 2, 6), ("a", 1, 3, 9), ("a", 3, 4, 7), ("a", 1, 5, 8), ("a", 2, 7, 6), ("a", 2, 7, 6)]
    df = (spark.createDataFrame(recs, "cell_id string, cycle_index long, update_id long, at long")
          .selectExpr("*", "timestamp_seconds(at) AS arrived_at", "timestamp_seconds(at) AS event_time", *fields).drop("at"))
    want = [("a", 2, 1, 7), ("a", 3, 2, 4), ("b", 1, 1, 6)]
    for order in ("update_id", "-update_id"):
        out = tempfile.mkdtemp()
        merge = SU.merge_buffers(out, 2)
        for batch, row in enumerate(sorted({r[2] for r in recs}, reverse=order[0] == "-")):
            touched = merge(df.where(F.col("update_id") == row), batch)
            assert {r.cell_id for r in touched.collect()} == {"b" if row == 6 else "a"}
        merge(df.where("update_id = 4"), batch)  # the last batch again, with other rows: it is replaced
        merge(df.where(F.col("update_id") == row), batch)
        assert merge(df.where("false"), batch + 1) is None
        got = newest_per_key(spark, out, ["cell_id"]).select("cell_id", "cycle_index", "position", "update_id")
        assert sorted(map(tuple, got.collect())) == want


def test_telemetry_repeats_across_batches_count_once(spark, sf001):
    from cellsight.operators.cycles import cycle_summary
    from cellsight.schemas import CELL_TELEMETRY
    from cellsight.sources.samples import clean_samples
    from cellsight.streaming.telemetry import run_summary
    work = tempfile.mkdtemp()
    rows = spark.read.schema(CELL_TELEMETRY).parquet(f"{sf001}/cell_telemetry.parquet")
    part = rows.withColumn("_p", F.pmod(F.xxhash64("path", "row_number"), F.lit(3)))
    for i in range(3):
        part.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{work}/src/part{i}")
    # The same rows again in a later file: repeats spread over batches.
    rows.limit(500).coalesce(1).write.parquet(f"{work}/src/part3")
    stream = spark.readStream.schema(CELL_TELEMETRY).option("maxFilesPerTrigger", 1).parquet(f"{work}/src/part*")
    run_summary(stream, f"{work}/out", f"{work}/ck")
    got = newest_per_key(spark, f"{work}/out", ["series", "cell_id", "cycle_index"])
    want = cycle_summary(clean_samples(rows, ["current_a", "voltage_v", "discharge_capacity_ah", "temperature_c"]))
    g = {(r.cell_id, r.cycle_index): r for r in got.collect()}
    w = {(r.cell_id, r.cycle_index): r for r in want.collect()}
    assert set(g) == set(w)
    for k, r in w.items():
        assert g[k].n_samples == r.n_samples
        assert g[k].voltage_mean == pytest.approx(r.voltage_mean)


def test_newest_files_first_give_the_batch_answer(spark, feed):
    """Updates months older than what a cell has seen are merged, not dropped."""
    work = tempfile.mkdtemp()
    days = feed.select(F.expr("percentile(unix_timestamp(event_time), array(0.33, 0.66))")).first()[0]
    when = F.unix_timestamp("event_time")
    for at, rows in enumerate([feed.where(when >= days[1]), feed.where((when >= days[0]) & (when < days[1])), feed.where(when < days[0])]):
        rows.coalesce(1).write.parquet(f"{work}/src/part{at}")
        stream = spark.readStream.schema(CYCLE_UPDATES).parquet(f"{work}/src/part*")
        SU.run_buffers(stream, f"{work}/out", f"{work}/ck")
    got = newest_per_key(spark, f"{work}/out", ["cell_id"])
    assert sorted(got.collect()) == sorted(SU.latest_buffers(feed).collect())
