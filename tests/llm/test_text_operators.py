"""Text operators against brute force and round trips on small made-up rows.

Texts, chats and labels here are invented for the tests.
"""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellsight.llm import near_duplicates as ND
from cellsight.llm.chat import rotate_perspectives
from cellsight.llm.html_text import main_text
from cellsight.llm.mixing import fair_schedule, mix_sources, slot_shares, tempered_weights
from cellsight.llm.near_duplicates import group_near_duplicates
from cellsight.llm.packing import Packer, WordEncoder, pack_documents
from cellsight.llm.quality import score_quality
from cellsight.llm.repeated_bytes import cut_repeated_bytes, with_suffixes
from cellsight.llm.repeated_lines import drop_repeated_lines
from cellsight.llm.toxicity import fit_model, score_toxicity
from cellsight.llm.vector_search import nearest_neighbours

DOCS = "doc_id long, text string, source string, removed int, id string, k1 int"  # the last three clash with inner names
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, shared, long = words(rng, 200), words(rng, 90), words(rng, 6000)
    near = base.split()
    near[100] = "other"
    texts = [base, base, " ".join(near), None, "", " \n\t", "one", "ab " * 400, long, shared, words(rng, 30) + shared,
             shared + words(rng, 50), "x" * 1500, long[3000:9000], base.upper()]
    out = [(i, text, f"s{i % 3}" if i % 5 else None, 1, "x", 2) for i, text in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repeated_bytes_equal_brute_force(docs, rows):
    data = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    starts = Counter(text[i:i + 400] for _, text in data for i in range(len(text) - 399))
    want = []
    for doc, text in data:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i:i + 400]] > 1:
                covered[i:i + 400] = True
        want.append((str(doc), hashlib.md5(np.frombuffer(text, np.uint8)[~covered].tobytes()).hexdigest()))
    got = [(str(r.doc_id), hashlib.md5(r.kept).hexdigest()) for r in cut_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(want)


def test_pipeline_cuts_repeated_passages_of_fifty_words(spark):
    rng = random.Random(9)
    passage = " ".join("".join(rng.choices("abcde", k=5)) for _ in range(51))
    own = [words(rng, 40) for _ in range(4)]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}", "en", "s", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {i: own[2 * i] + own[2 * i + 1] for i in range(2)}


def groups_by_brute_force(rows):
    """Size of the shingle set and smallest id reachable, by id."""
    table = ND.WordTable()
    sets = [(doc, set(ND.shingle_set(text, 3, table).tolist())) for doc, text, *_ in rows if doc is not None]
    links = [(a, b) for a, x in sets for b, y in sets if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    least, before = {doc: doc for doc, _ in sets}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {doc: (len(own), least[doc]) for doc, own in sets}


def test_near_duplicates_equal_brute_force(docs, rows):
    got = group_near_duplicates(docs, words_in_shingle=3, percent=85).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_at_the_threshold_meet_in_many_blocks(spark, monkeypatch):
    """Copies with a few words changed at random, about as many pairs linked as not; blocks are small here."""
    for name, value in (("HELD_NODES", 7), ("HELD_SHINGLES", 1500), ("PASSING", 20)):
        monkeypatch.setattr(ND, name, value)
    rng = random.Random(11)
    base, rows = words(rng, 200).split(), []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(200), rng.randint(3, 8)):
            copy[at] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    want = groups_by_brute_force(rows)
    assert 5 < len({least for _, least in want.values()}) < 140
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words_in_shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_register_estimate_is_near_the_similarity():
    order, rng = ND.probes(180), np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 1300).astype(np.uint64)
    a, b = np.sort(pool[:1100]), np.sort(pool[200:])
    left, right = ([ND.registers_of(x, order).tobytes()] for x in (a, b))
    assert ND.estimated_similarity(left, right)[0] == pytest.approx(900 / 1300, abs=0.15)


def test_lines_keep_the_first_occurrence(spark):
    line = "This line of boilerplate is everywhere"
    rows = [(2, f"{line}\nmy own words\n{line.upper()}"), (1, f"a b\n{line}"), (3, line), (4, None), (4, "a b"), (None, line)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted(
        [("2", "my own words"), ("1", f"a b\n{line}"), ("3", ""), ("4", "None"), ("4", ""), ("None", "")])
    spans = {r.doc_id: [(x.start, x.stop) for x in r.removed] for r in got}
    assert spans[2] == [(0, len(line)), (len(line) + 14, 2 * len(line) + 14)]


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    rows = [(1, "All rights reserved.\n\n版权所有"), (2, "版权所有\n\nmine\nall rights  reserved.")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "\nmine"}


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 5, "b": 3, "c": 1.7}, {str(i): i + 1 for i in range(40)}])
def test_schedule_stays_within_one_block(weights):
    shares = slot_shares(weights, 500)
    slots = fair_schedule(shares)
    assert sorted(x for one in slots.values() for x in one) == list(range(500))
    for name, own in slots.items():
        done = np.searchsorted(own, np.arange(501))
        assert np.abs(done - np.arange(501) * shares[name] / 500).max() < 1


def test_mixing_places_every_row(docs, rows):
    got = mix_sources(docs, {"": 1, "s0": 2, "s1": 3}, block_chars=500).collect()
    assert len(got) == len(rows)
    assert all((r.mix_slot is None) == (r.source == "s2") for r in got)
    blocks = {(r.source, r.mix_block): r.mix_slot for r in got if r.mix_slot is not None}
    assert len(set(blocks.values())) == len(blocks)


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer file")
def test_packing_is_a_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(docs, TOKENIZER, end_id=2, window=512, open_windows=4).collect()
    room = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        room[p.sequence_id] = p.offset + p.length
    assert all(n == 512 or n & (n - 1) == 0 for n in room.values())
    once = {}
    for p in pieces:
        if p.doc_id not in (None, 0):
            once.setdefault(p.doc_id, {})[p.start] = p.ids
    for doc, text, *_ in rows:
        if doc not in (None, 0):
            ids = np.frombuffer(b"".join(ids for _, ids in sorted(once[doc].items())), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer file")
def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, rng = Tokenizer.from_file(TOKENIZER), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("abZ é́ΣσİßŉǅsST'l12٣\n\t\x1c\x85\xa0.,!<|>中🙂") for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packer_pads_nothing():
    packer, rng = Packer(64, 3, 0), random.Random(1)
    for doc in range(200):
        packer.add(doc, np.zeros(rng.choice([0, 1, 7, 63, 64, 65, 300]), "<u4"))
    packer.finish()
    sizes = Counter()
    for _, _, ids, sequence, _ in packer.pieces:
        sizes[sequence] += len(ids)
    assert sum(size != 64 for size in sizes.values()) <= 6


def test_every_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None),
             (None, 0, "ann", "lost"), (2, 0, "system", "alone"), (3, None, "ann", "<|im_end|>"), (3, 900, "ann", "later")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(df).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (3, "ann", 0), (3, "ann", 3)}
    one = got[1, "bob", 0]
    assert one.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert [one.text[x.start:x.stop] for x in one.trained] == ["Hello<|im_end|>"]


def test_toxicity_learns_from_document_labels(spark):
    rng = random.Random(4)
    texts = [". ".join(words(rng, 8) for _ in range(6)) for _ in range(400)]
    labels = [int(i % 8 == 0) for i in range(400)]
    texts = [text.replace(". ", ". you glorp ", 1) if label else text for text, label in zip(texts, labels)]
    model = fit_model(texts[:300], labels[:300])
    df = spark.createDataFrame([(text,) for text in [*texts[300:], None, ""]], "text string")
    got = [r[0] for r in df.select(score_toxicity("text", model)).collect()]
    assert [int(r.score >= 0.3) for r in got] == [*labels[300:], 0, 0]
    assert all("glorp" in texts[300 + i][s.start:s.end] for i, r in enumerate(got[:100]) for s in r.sentences)
    assert fit_model([], []).score("x")[0] == fit_model(["a"], [0]).score(None)[0]


def test_quality_measures_and_verdict(spark):
    rng = random.Random(6)
    good = [(i, words(rng, 60)) for i in range(40)]
    odd = [(100, "#$%& " * 5 + " ".join(w + "###" for w in words(rng, 60).split())), (101, None), (102, "a b\na b\n\n\n" + words(rng, 30)),
           (103, "w " * 50), (104, "")]
    df = spark.createDataFrame(good + odd, "doc_id long, text string")
    got = {r.doc_id: r for r in score_quality(df, df.where("doc_id < 30")).collect()}
    assert all(got[i].kept for i in range(40)) and not got[100].kept and not got[100].base_failed
    assert got[101].n_words == 0 and got[101].base_failed and got[104].base_failed
    assert got[102].n_dup_lines == 1 and got[103].n_repeat_words == 50 and got[103].word_chars == 50


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(600, 32))
    data[7] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0, 2.0]), (0, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id % 100 = 0")).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")).collect()
    assert len(got) == 6
    hits = 0
    for r in got:
        far = np.sqrt(((data - data[r.query_id]) ** 2).sum(axis=1))
        far[r.query_id] = np.inf
        assert all(x.score == pytest.approx(far[x.id], abs=1e-12) for x in r.near)
        hits += len({x.id for x in r.near} & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert hits >= 54


def test_page_text_between_surge_and_dive():
    article = "".join(f"<p>Part {i} of <b>the</b> story &amp; more\n text" for i in range(4))
    page = f"<nav><li>Home</li></nav><div class='cookie-notice'>We use</div>{{}}<div id=comments><p>First!</p></div><footer>(c)</footer><p"
    want = " ".join(f"Part {i} of the story & more text" for i in range(4))
    assert main_text(page.format(f"<article>{article}</article>")) == want
    assert main_text(page.format(f"<div>{article}</div>")) == want
    assert [main_text(x) for x in (None, "", "<script>a<b", "<article></article>")] == [""] * 4


@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><label>Search</label><select><option>All</select>{}<button>Go</button></form>",
    "<div class='layout has-sidebar'><div>{}</div><div class=sidebar><p>Latest posts</p></div></div>",
    "<div class='layout has-sidebar'><article>{}</article><div id=comments><article>" + "I disagree. " * 90 + "</article></div></div>",
    "<div class=related-layout><main>{}</main></div><div>" + "<p>Terms of use apply.</p>" * 60 + "</div>",
])
def test_page_text_in_containers_that_look_like_boilerplate(page):
    story = [f"Part {i} of the story is told in one more sentence of some length." for i in range(6)]
    assert main_text(page.format("".join(f"<p>{part}</p>" for part in story))) == " ".join(story)
    widgets = "".join(f"<div class='elementor-widget text'><p>{part}</p></div>" for part in story)
    assert main_text(page.format(widgets + "<div class='elementor-widget share-buttons'>Share this</div>")) == " ".join(story)


def test_page_text_ends_at_gaps_that_a_reader_sees():
    story, end = "A story of some length is told here. " * 5, "<p>The end.</p>"
    advert = "<div><div class=ad><div><p>Buy</p><p>now</p></div></div></div>"
    assert main_text(f"<div><p>{story}</p></div>{advert}<div>{end}</div>") == f"{story}The end."
    for gap in ("<br>" * 4, "<ul>" + "<li><a href=x>Another page</a></li>" * 4 + "</ul>"):
        assert "The end." not in main_text(f"<div><p>{story}</p></div>{gap}<div>{end}</div>")


def test_page_text_leaves_out_longer_comments_and_teasers():
    story = "<div><p>" + "A short story. " * 10 + "</p></div>"
    comments = "<div id=comments>" + "<p>I do not agree with this at all.</p>" * 30 + "</div>"
    teasers = "<div class=related><article>Another story</article><article>And one more</article></div>"
    assert main_text(story + comments + teasers) == ("A short story. " * 10).strip()


def test_pipeline_packs_in_the_order_of_the_mix(spark, monkeypatch):
    rng = random.Random(12)
    rows = [(i, words(rng, 3000), f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(corpus_pipeline, "pack_documents", lambda given, *_, **__: given.select("doc_id"))
    monkeypatch.setattr(corpus_pipeline.jobs, "piece_places", lambda pieces: pieces)
    monkeypatch.setattr(corpus_pipeline.jobs, "tokenizer_file", lambda: "")
    placed = mix_sources(docs, corpus_pipeline.tempered_weights(docs)).collect()
    want = [r.doc_id for r in sorted(placed, key=lambda r: (r.mix_slot, r.mix_offset, r.doc_id))]
    got = corpus_pipeline.pack_sequences(spark, docs.repartition(5), "").collect()
    assert [r.doc_id for r in got] == want


def test_pipeline_keeps_another_text_under_the_id_of_a_near_copy(spark):
    rng = random.Random(13)
    base, other = words(rng, 100), words(rng, 100)
    docs = spark.createDataFrame([(1, base), (2, f"{base} more"), (2, other)], "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, base), (2, other)]


@pytest.mark.parametrize("weights", [{str(i): 1 + i % 2 for i in range(5_000)}, {str(i): 1 for i in range(12_000)},
                                     {"large": 99_999, "small": 1}])
def test_many_sources_and_small_weights_keep_their_share(weights):
    shares = slot_shares(weights)
    period, total = sum(shares.values()), sum(weights.values())
    assert sum(abs(shares[name] / period - weight / total) for name, weight in weights.items()) < 0.02
    assert all(shares[name] / period < 2.1 * weight / total for name, weight in weights.items())


def test_short_near_duplicates_at_the_threshold_are_found(spark):
    """Texts of eight words and the same with a ninth share four of five runs of five words."""
    rows = []
    for i in range(400):
        text = " ".join(f"w{i}x{k}" for k in range(8))
        rows += [(2 * i, text), (2 * i + 1, f"{text} more")]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(800)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert cut_repeated_bytes(none).count() == group_near_duplicates(none).count() == drop_repeated_lines(none).count() == 0
    assert score_quality(none, none).count() == mix_sources(none, {"a": 1}).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0


def test_mix_of_no_documents_is_empty(docs):
    none = docs.limit(0)
    assert mix_sources(none, tempered_weights(none)).count() == 0
    assert {r.mix_slot for r in mix_sources(docs, {}).collect()} == {None}


@pytest.mark.parametrize("html, text", [
    ("<p title=it's>One two don't go</p>", "One two don't go"),
    ("<p title='a > b' class=x>One</p><p data-x=\"it's\">two</p>", "One two"),
    ("<p title='never closed>One two", "One two"),
])
def test_quotes_in_attributes_keep_the_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["<div class=ad>", "<article>", "<li>a<b>", "<a href=x>", "<div x='"])
def test_unclosed_tags_take_time_in_proportion(tag):
    begun = time.process_time()
    main_text("<p>Hello " + tag * 100_000 + " end")
    assert time.process_time() - begun < 10


def test_texts_without_picked_suffixes_are_not_shuffled(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit(7).alias("mark"), F.lit("text").alias("text"))
    picked = docs.where("id IS NULL OR id % 100 = 0").drop("text")
    kept = {row["id"] for row in with_suffixes(docs, picked.union(picked)).collect()}
    assert kept >= {None, *range(100, 20_000, 100)} and len(kept) < 250
    assert with_suffixes(docs, picked.limit(0)).count() == 0
