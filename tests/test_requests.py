"""Request validation against a plain-Python reading of the same rules."""

import json
import math

import pytest

from cellsight import jobs
from cellsight.schemas import CYCLE_FIELDS

FIELDS = ["cycle_index", *CYCLE_FIELDS]


def number(v, whole=False):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v)
        except ValueError:
            return None
        if math.isnan(x) or math.isinf(x):
            return None
    else:
        return None
    if whole and x != math.floor(x):
        return None
    return x


def check(body):
    try:
        o = json.loads(body)
    except ValueError:
        return ["invalid_json"], None, None, None
    errs = set()
    o = o if isinstance(o, dict) else {}
    cid = o.get("cell_id")
    if cid is None:
        errs.add("missing_cell_id")
    elif not isinstance(cid, str):
        errs.add("bad_type")
    conf = 0.9
    if "confidence_level" in o:
        conf = number(o["confidence_level"])
        if conf is None:
            errs.add("bad_type")
    seq = o.get("sequence")
    n = None
    if seq is None:
        errs.add("missing_sequence")
    elif not isinstance(seq, list):
        errs.add("bad_type")
    else:
        n = len(seq)
        if n < 10:
            errs.add("too_few_cycles")
        for r in seq:
            if not isinstance(r, dict):
                errs.add("bad_type")
                continue
            for f in FIELDS:
                if r.get(f) is None:
                    errs.add("missing_field")
                elif number(r[f], whole=(f == "cycle_index")) is None:
                    errs.add("bad_type")
            soh = number(r.get("soh")) if r.get("soh") is not None else None
            if soh is not None and not (0 <= soh <= 1):
                errs.add("soh_out_of_range")
    if conf is not None and not (0.5 <= conf <= 0.99):
        errs.add("confidence_out_of_range")
    return sorted(errs), (cid if isinstance(cid, str) else None), conf, n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_validation_matches_python_reading(spark, folder):
    from tests.conftest import DATA_DIR
    root = f"{DATA_DIR}/{folder}"
    got = {r.request_id: r for r in jobs.validate_requests(spark, root).collect()}
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{root}/score_requests.parquet").collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        errs, cid, conf, n = check(body)
        g = got[rid]
        assert list(g.errors) == errs, (rid, body[:200])
        assert g.valid == (not errs)
        if errs != ["invalid_json"]:
            assert g.cell_id == cid and g.n_cycles == n
            assert (g.confidence_level is None and conf is None) or g.confidence_level == pytest.approx(conf)


def record(i, soh=0.9):
    return {"cycle_index": i, "discharge_capacity": 1.0, "soh": soh, "internal_resistance_proxy": 0.07,
            "ica_peak1_height": 3.0, "ica_peak1_position": 3.66, "ica_peak2_height": 1.3,
            "dva_peak1_height": 0.36, "temperature_mean": 28.0}
