"""Blocked windows give exactly the whole-cell result, however small the blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellsight.operators import features as FT
from cellsight.operators import positional as P
from cellsight.plans import ingest as I
from tests.fleet_builders import specs, telemetry


@pytest.fixture(scope="module")
def cycles(spark):
    import random
    rnd = random.Random(7)
    parts = []
    for cell, n in (("CS2_A", 97), ("CS2_B", 33), ("CS2_C", 1)):
        idx = sorted(rnd.sample(range(1, 400), n))
        parts.append(telemetry(spark, {i: 1.08 - 0.4 * k / 97 + rnd.uniform(-0.01, 0.01)
                                       for k, i in enumerate(idx)}, cell=cell, samples=3))
    t = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return I.extracted_cycles(t, specs(spark)).cache()


def test_positions_match_row_number(spark, cycles):
    got = P.with_positions(cycles, ["series", "cell_id"], "cycle_index", order_span=8)
    want = cycles.withColumn("pos", F.row_number().over(
        Window.partitionBy("series", "cell_id").orderBy("cycle_index")).cast("long"))
    assert sorted(got.select("cell_id", "cycle_index", "pos").collect()) == \
        sorted(want.select("cell_id", "cycle_index", "pos").collect())


@pytest.mark.parametrize("block_rows", [19, 23, 64])
def test_features_independent_of_block_size(spark, cycles, block_rows):
    a = FT.add_trailing_features(cycles, block_rows=block_rows).drop("pos")
    b = FT.add_trailing_features(cycles).drop("pos")
    ra = sorted(a.collect(), key=lambda r: (r.cell_id, r.cycle_index))
    rb = sorted(b.collect(), key=lambda r: (r.cell_id, r.cycle_index))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for k, v in x.asDict().items():
            if isinstance(v, float):
                assert v == pytest.approx(y[k], rel=1e-9, abs=1e-12), k
            else:
                assert v == y[k], k
