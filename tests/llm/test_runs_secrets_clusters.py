"""Periodic runs, secrets and clusters against brute force on small rows.

Texts, keys and passwords here are made up for the tests.
"""

import base64
import hashlib
import random
import re

import numpy as np
import pytest

from cellsight.llm.clustering import Block, approaches, cluster_vectors, loosening
from cellsight.llm.periodic_runs import SquareCatcher, find_periodic_runs
from cellsight.llm.secrets import find_secrets, labelled_strings, list_strings, train_string_model
from cellsight.llm.shared import mixed


def runs_by_brute_force(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(shortest, 2 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def with_repeats(rng, n, alphabet):
    words = [rng.randrange(alphabet) for _ in range(n)]
    for _ in range(3):
        start, period = rng.randrange(n), rng.randint(1, max(1, n // 3))
        for i in range(start + period, min(n, start + rng.randint(2, 5) * period + 9)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_runs_are_found_while_words_are_appended(step):
    rng = random.Random(step)
    for _ in range(150):
        words = with_repeats(rng, rng.choice([3, 12, 40, 150, 300]), rng.choice([1, 2, 3, 50]))
        codes, catcher = mixed(np.array(words, np.uint64) + np.uint64(7)), SquareCatcher()
        for at in range(0, len(words), step):
            catcher.append(codes[at:at + step])
            if step == 7:
                assert catcher.runs() == runs_by_brute_force(words[:at + step])
        assert catcher.runs() == runs_by_brute_force(words)


def test_runs_of_documents(spark):
    line = "one two three four five six seven "
    texts = [None, "", " \n\t", "word", line * 2 + "end", line * 3 + "eight", "ja " * 300_000, "ä b " * 12, line * 2 + "end"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "id long, text string, runs string, found int")
    got = {r.id: r for r in find_periodic_runs(docs).collect()}
    assert [[tuple(run) for run in got[i].runs] for i in range(9)] == [
        [], [], [], [], [(0, 14, 7)], [(0, 21, 7)], [(0, 300_000, 1)], [(0, 12, 1)], [(0, 14, 7)]]
    assert [got[i].collapsed for i in range(9)] == ["", "", "", "word", line + "end", line + "eight", "ja", "ä b", line + "end"]
    assert got[6].n_words == 300_000 and got[4].found == 1
    assert find_periodic_runs(docs.limit(0)).count() == 0


def patterns_by_brute_force(text):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    return sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


WORDS = "Get set user name config value data Load file path list item count index table query node tree manager default".split()


def made_up_key(rng, n=32):
    return base64.b64encode(rng.randbytes(n)).decode()[:n]


def test_secrets_by_pattern_and_by_model(spark):
    rng = random.Random(4)
    names = [rng.choice("_./-").join(rng.choices(WORDS, k=4)) for _ in range(400)]
    parts = ["password: ", "TOKEN=", 'api_key = "', "secret'  :'", "abc", "hunter22", "token=token : abcdefg", "AKIA", "ABCDEFGH12345678", "ü€𝄞 ",
             "deadbeef0123" * 2, "deadbeef" * 9, "\n", " ", '"', "Passwd=x.y-z/", "no key", "4111111111111111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    keys = [made_up_key(rng) for _ in range(40)]
    texts += [f"see {rng.choice(names)} and {key} ok" for key in keys] + [f"{rng.choice(names)} {i}" for i in range(200)]
    texts += [None, "", "deadbeef" * 4 + " ", ("deadbeef" * 4 + " ") * 3000, texts[0]]
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], "id long, text string, secrets int, span int").repartition(4)
    model = train_string_model(labelled_strings(list_strings(docs)))
    kinds = ["assign", "access", "hex"]
    found = {r.id: r.secrets for r in find_secrets(docs, model).collect()}
    for i, text in enumerate(texts):
        by_pattern = [(s.start, kinds.index(s.kind), s.end) for s in found[i] if s.kind != "random"]
        assert by_pattern == patterns_by_brute_force(text or ""), text
        assert all((text or "")[s.start:s.end].endswith(s.value) for s in found[i])
    assert sum([s.value for s in found[300 + i] if s.kind == "random"] == [key] for i, key in enumerate(keys)) >= 38
    assert not any(found[i] for i in range(340, 540))
    assert find_secrets(docs.limit(0), train_string_model(labelled_strings(list_strings(docs.limit(0))))).count() == 0


def test_string_model_tells_held_out_keys_from_names(spark):
    rng = random.Random(8)
    rows = [("".join(rng.choices(WORDS, k=5)), False) for _ in range(600)] + [(made_up_key(rng, 24), True) for _ in range(600)]
    rng.shuffle(rows)
    model = train_string_model(spark.createDataFrame(rows[:800], "string string, secret boolean"))
    right = [(sum(model.get(a + b, 0) for a, b in zip(s, s[1:])) > 0) == secret for s, secret in rows[800:]]
    assert sum(right) >= 0.99 * len(right)


def clusters_by_brute_force(rows, k, rounds):
    whole = [(i, np.floor(1024 * np.array(v, np.float32).astype(np.float64)).astype(np.int64)) for i, v in rows]
    centroids = np.array([v for _, v in sorted(whole, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:k]])
    vectors = np.array([v for _, v in whole])
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if step < rounds:
            centroids = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(whole, nearest, squares.min(1)))


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 4)) * 3
    good = [(i, (centres[i % 6] + rng.normal(size=4) * 0.3).tolist()) for i in range(700)]
    good += [(1000 + i, good[5][1]) for i in range(300)]  # equal vectors
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0]), (2003, [float("nan")] * 4), (2004, [float("inf")] * 4), (2005, [])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in good + odd], "vec_id long, embedding array<float>, cluster int, ids string").repartition(5)
    got = cluster_vectors(table, dim=4, k=8).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == clusters_by_brute_force(good, 8, 10)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    few = cluster_vectors(table.filter("vec_id < 3"), dim=4).collect()
    assert len(few) == 3 and {r.distance for r in few} == {0}
    assert cluster_vectors(table.limit(0), dim=4).count() == 0


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(5)
    old = rng.integers(-3000, 3000, (12, 5))
    new = old + rng.integers(-400, 400, old.shape)
    radii = rng.uniform(0, 1500, 12)
    most, drift = approaches(old, new, radii), np.sqrt(((new - old) ** 2).sum(1))
    for cluster in range(12):
        way = rng.normal(size=(4000, 5))
        points = old[cluster] + radii[cluster] * way / np.linalg.norm(way, axis=1)[:, None] * rng.random((4000, 1)) ** 0.2
        nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
        assert (nearer.max(0) <= most[cluster] + 1e-6).all()
    assert (most <= drift * (1 + 1e-6)).all() and (most < drift * 0.9).mean() > 0.5
    vectors = (old[rng.integers(0, 12, 5000)] + rng.integers(-200, 200, (5000, 5))).astype(np.int32)
    block = Block(vectors, np.zeros(5000, np.int32), np.zeros(5000), np.zeros(5000))
    block.assign(old)
    moved = old + rng.integers(-60, 60, old.shape)
    compared = block.assign(moved, *loosening(old, moved, block.totals(12)[1]))
    assert compared < 1500
    assert (block.clusters == ((vectors[:, None] - moved) ** 2).sum(2).argmin(1)).all()
