"""Near-duplicate documents by compressed MinHash registers, confirmed on whole shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsight.llm.components import connected_components
from cellsight.llm.shared import WordTable, mixed, row_key, run_hashes, store, word_hashes

#: Registers in a band, and bits kept of a register's hash below its first one.
BAND_ROWS, MANTISSA_BITS = 6, 10
#: Chance that two registers of unlike minima agree, per value of the kept bits.
COLLISION = 0.17 / 2**MANTISSA_BITS
#: Registers and shingles that a task holds at once to compare others with, and how many others pass by.
HELD_NODES, HELD_SHINGLES, PASSING = 500, 200_000, 5_000

_SALT = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words_in_shingle: int, table: WordTable) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, a text without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    codes = word_hashes(words, table)
    return np.unique(run_hashes(codes, min(words_in_shingle, max(len(words), 1))))


def band_count(similarity: float, missed: float = 1e-6) -> int:
    """Bands so that a pair at ``similarity`` shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**BAND_ROWS))


def probes(registers: int, attempts: int = 64) -> np.ndarray:
    """For each register, the ones it copies from while it is empty, in order."""
    at = np.arange(registers * attempts, dtype=np.uint64) * _SALT + np.uint64(1)
    return (mixed(at) % np.uint64(registers)).astype(np.int64).reshape(attempts, registers)


def registers_of(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compressed registers of a non-empty set: for each bucket's smallest hash, the
    number of leading zeros and the bits after its first one, in 16 bits."""
    n = order.shape[1]
    drawn = mixed(shingles ^ _SALT)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (mixed(shingles + _SALT) % np.uint64(n)).astype(np.int64), drawn)
    filled = least != np.iinfo(np.uint64).max
    out, empty = least.copy(), np.flatnonzero(~filled)
    for row in order:
        if not len(empty):
            break
        hit = filled[row[empty]]
        out[empty[hit]] = least[row[empty[hit]]]
        empty = empty[~hit]
    if len(empty):  # few shingles: the next filled register
        some = np.flatnonzero(filled)
        out[empty] = least[some[np.searchsorted(some, empty) % len(some)]]
    # A double's exponent and first mantissa bits are exactly zeros and bits after the first one.
    bits = np.maximum(out, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    exponent, rest = bits >> np.uint64(MANTISSA_BITS), bits & np.uint64(2**MANTISSA_BITS - 1)
    return (((np.uint64(1087) - exponent) << np.uint64(MANTISSA_BITS)) | rest).astype("<u2")


def estimated_similarity(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Jaccard similarity from registers, corrected for agreements by chance."""
    a, b = (np.frombuffer(b"".join(side), "<u2").reshape(len(side), -1) for side in (left, right))
    return np.maximum(0, ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION))


def least_estimate(similarity: float, registers: int, shingles: np.ndarray) -> np.ndarray:
    """Estimate that pairs at ``similarity`` fall short of by chance once in millions. Registers of a small
    set are partly copies, so they say no more than as many draws as it has shingles."""
    return similarity - 5 * np.sqrt(similarity * (1 - similarity) * (1 / registers + 1 / shingles))


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, words_in_shingle: int, registers: int) -> DataFrame:
    """One row per document: id, key, number of shingles, digest of the set (``node``, null if empty), registers."""
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, order = WordTable(), probes(registers)
        for batch in batches:
            sets = [shingle_set(text, words_in_shingle, table) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "k1": batch["k1"], "k2": batch["k2"], "n_shingles": [len(s) for s in sets],
                "node": pd.array([set_digest(s) if len(s) else None for s in sets], "Int64"),
                "registers": [registers_of(s, order).tobytes() if len(s) else None for s in sets]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
            .mapInPandas(sketched, f"id {id_type}, k1 long, k2 long, n_shingles long, node long, registers binary"))


def set_digest(shingles: np.ndarray) -> int:
    """64 bits that name a set of shingles."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _confirmed(pairs: DataFrame, texts: DataFrame, words_in_shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets reach the similarity."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, last = WordTable(), (None, None)
        for batch in batches:
            linked = []
            for b, left, right in zip(batch["b"], batch["left"], batch["right"], strict=True):
                last = last if last[0] == b else (b, shingle_set(right, words_in_shingle, table))
                one, other = shingle_set(left, words_in_shingle, table), last[1]
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[linked, ["a", "b"]]

    return (pairs.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
            .mapInPandas(compared, "a long, b long"))


def in_blocks(asked: DataFrame, others: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Both sides dealt to blocks of bounded size, in which every asked row meets every other row of its ``key`` once.

    ``blocks`` aggregates the asked rows of a key to the number of blocks they need. In a
    block, the asked rows come first. Rows grow with the blocks of the other side, not with its rows.
    """
    n = (asked.groupBy(key).agg(blocks.alias("asked_blocks"))
         .join(others.groupBy(key).agg(F.ceil(F.count("*") / PASSING).alias("other_blocks")), key))

    def dealt(side: DataFrame, own: str, across: str, first: bool) -> DataFrame:
        at = {own: F.pmod(F.xxhash64("node"), own), across: F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1))}
        return (side.join(n, key).withColumn(own, at[own]).withColumn(across, at[across])
                .withColumn("block", F.xxhash64(key, "asked_blocks", "other_blocks")).withColumn("asked", F.lit(first))
                .drop("asked_blocks", "other_blocks"))

    both = dealt(asked, "asked_blocks", "other_blocks", True).unionByName(dealt(others, "other_blocks", "asked_blocks", False))
    return both.repartition("block").sortWithinPartitions("block", F.desc("asked"))


def met(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, bool]]:
    """The asked rows of each block with the others, as they pass; true where the block is new."""
    at, held, new = None, [], True
    for batch in batches:
        blocks, asked = batch["block"].to_numpy(), batch["asked"].to_numpy()
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asked[1:] != asked[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start == stop:
                continue
            if blocks[start] != at:
                at, held, new = blocks[start], [], True
            rows = batch.iloc[start:stop]
            if asked[start]:
                held.append(rows)
            elif held:
                held = [pd.concat(held)] if len(held) > 1 else held
                yield held[0], rows, new
                new = False


def joined_groups(root: dict[int, int], name: int) -> int:
    """The group that ``name`` belongs to by now; ``root`` maps a group to the one it was joined to."""
    while (above := root.get(name, name)) != name:
        root[name] = root.get(above, above)
        name = above
    return name


def _apart(placed: DataFrame, key: str) -> DataFrame:
    """Rows of the keys that hold several components; ``in_main`` marks those of the key's largest one."""
    main = (placed.groupBy(key, "component").count().groupBy(key)
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
            .filter("components > 1").select(key, "main"))
    return placed.join(main, key).withColumn("in_main", F.expr("component = main")).drop("main")


def _near_components(placed: DataFrame, percent: int, registers: int) -> DataFrame:
    """Pairs of components (``component``, ``near``) that chain together all those of a band in which sets
    of like size have registers that come near the similarity: in a block, one row less than components at most."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root = {}
        for held, rows, new in met(batches):
            root = {} if new else root
            kept = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(len(rows), -1)
            size, component, node, main = (rows[c].to_numpy() for c in ("n_shingles", "component", "node", "in_main"))
            group = np.array([joined_groups(root, c) for c in component.tolist()])
            found = []
            for x in held.itertuples():
                own = joined_groups(root, x.component)
                # Of two nodes that are both outside, the larger one asks.
                fits = np.flatnonzero((group != own) & (main | (node < x.node)) &
                                      (100 * np.minimum(size, x.n_shingles) >= percent * np.maximum(size, x.n_shingles)))
                if len(fits):
                    alike = (kept[fits] == np.frombuffer(x.registers, "<u2")).mean(axis=1)
                    cut = least_estimate(percent / 100, registers, np.minimum(size[fits], x.n_shingles))
                    near = fits[(alike - COLLISION) / (1 - COLLISION) >= cut]
                    for other, at in zip(*np.unique(group[near], return_index=True), strict=True):
                        found.append((x.component, component[near[at]]))
                        root[int(other)] = own
                        group[group == other] = own
            yield pd.DataFrame(found, columns=["component", "near"], dtype="int64")

    split = _apart(placed, "band")
    return (in_blocks(split.filter("NOT in_main"), split, "band", F.ceil(F.count("*") / HELD_NODES))
            .mapInPandas(compared, "component long, near long").distinct())


def _links_within(members: DataFrame, words_in_shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all components of a ``cluster`` between which whole sets reach the
    similarity anywhere: in a block, one row less than components at most."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable()
        for held, rows, new in met(batches):
            if new:
                sets = [shingle_set(text, words_in_shingle, table) for text in held["text"]]
                sizes, names, codes = np.array([len(s) for s in sets]), held["node"].to_numpy(), np.concatenate(sets)
                order = np.argsort(codes, kind="stable")
                codes, owner = codes[order], np.repeat(np.arange(len(sets)), sizes)[order]
                root, group = {}, held["component"].to_numpy().copy()
            links = []
            for x in rows.itertuples():
                own = joined_groups(root, x.component)
                like = 100 * np.minimum(sizes, x.n_shingles) >= percent * np.maximum(sizes, x.n_shingles)
                asks = like & (group != own) & (x.in_main | (names > x.node))
                if not asks.any():
                    continue
                shingles = shingle_set(x.text, words_in_shingle, table)
                low, high = np.searchsorted(codes, shingles), np.searchsorted(codes, shingles, "right")
                hits = high - low
                places = np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)
                both = np.bincount(owner[places], minlength=len(sets))
                linked = np.flatnonzero(asks & (100 * both >= percent * (sizes + len(shingles) - both)))
                for other, at in zip(*np.unique(group[linked], return_index=True), strict=True):
                    links.append((names[linked[at]], x.node))
                    root[int(other)] = own
                    group[group == other] = own
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (in_blocks(members.filter("NOT in_main"), members, "cluster", F.ceil(F.sum("n_shingles") / HELD_SHINGLES))
            .mapInPandas(compared, "a long, b long"))


def group_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_in_shingle: int = 5,
                          percent: int = 80, keyed: bool = False) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more on their word shingles.

    Returns per row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest
    id that links reach) and ``kept`` (it is that id); if ``keyed``, also the
    row's key of id and text (``k1``, ``k2``). Equal sets are one node
    from the start. Nodes that share a band of registers are candidates: first
    each with the smallest node of its bands; then, where a band still holds several
    components, each node outside the largest with all the others, in blocks.
    Components with registers that come near the similarity form a cluster, in
    which whole sets are compared, again in blocks; only links that join two
    components leave a block, so rows don't grow with the pairs of a group.

    Words are split at ASCII white space, A-Z lower-cased; a text of fewer
    words is one shingle. Null texts and texts without words are linked with
    nothing. Repeated rows share their component; null ids never name one
    unless all ids of it are null. An empty table gives no rows.
    """
    bands = band_count(percent / 100)
    sketches = store(sketch_documents(docs, id_col, text_col, words_in_shingle, bands * BAND_ROWS), "sketches")
    nodes = store(sketches.filter("node IS NOT NULL").groupBy("node")
                  .agg(F.min(F.struct("k1", "k2", "n_shingles", "registers")).alias("one")).select("node", "one.*"), "nodes")
    width = 2 * BAND_ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))
    rows = nodes.select("node", F.explode(keys).alias("band")).repartition("band")
    first = rows.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("size")).filter("size > 1").drop("size")
    shared = store(rows.join(first, "band"), "bands")

    @F.pandas_udf("double")
    def cut(shingles: pd.Series) -> pd.Series:
        return least_estimate(percent / 100, bands * BAND_ROWS, shingles)

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(estimated_similarity(left, right))

    def sizes_allow(one: str, other: str) -> Column:
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes allow the similarity and whose registers come near it."""
        side = [F.struct("n_shingles", "registers").alias(name) for name in ("left", "right")]
        return (pairs.join(nodes.select(F.col("node").alias("a"), side[0]), "a")
                .join(nodes.select(F.col("node").alias("b"), side[1]), "b").filter(sizes_allow("left.n_shingles", "right.n_shingles"))
                .withColumn("similarity", similarity("left.registers", "right.registers"))
                .filter(F.col("similarity") >= cut(F.least("left.n_shingles", "right.n_shingles")))
                .select("a", "b", "similarity"))

    stars = store(likely(shared.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()), "stars")
    named = shared.select("node").distinct().join(nodes.select("node", "k1", "k2"), "node")
    texts = store(docs.select(F.col(text_col).alias("text"), *row_key(id_col, text_col)).join(named, ["k1", "k2"])
                  .dropDuplicates(["k1", "k2"]).select("node", "text"), "texts")

    # Each node's likeliest star first: that joins most of a group, and only what it leaves apart is compared further.
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("similarity", "b")).alias("b"))
    links = store(_confirmed(best, texts, words_in_shingle, percent), "links")
    found = connected_components(links, "a", "b")

    def labels(name: str, found: DataFrame) -> DataFrame:
        return found.select(F.col("node").alias(name), F.col("component").alias(f"{name}_in"))

    rest = (stars.join(labels("a", found), "a", "left").join(labels("b", found), "b", "left")
            .filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b"))
    links = store(links.union(_confirmed(rest, texts, words_in_shingle, percent)), "links")
    found = connected_components(links, "a", "b")

    members = store(nodes.join(labels("node", found), "node", "left").withColumn("component", F.coalesce("node_in", "node"))
                    .select("node", "n_shingles", "registers", "component"), "members")
    near = _near_components(shared.select("band", "node").join(members, "node"), percent, bands * BAND_ROWS)
    chained = (connected_components(near, "component", "near")
               .select(F.col("node").alias("component"), F.col("component").alias("chained_to")))
    clusters = (members.drop("registers").join(chained, "component", "left")
                .withColumn("cluster", F.coalesce("chained_to", "component")).drop("chained_to"))
    late = _links_within(_apart(clusters, "cluster").join(texts, "node"), words_in_shingle, percent)
    links = links.union(store(late, "late_links"))
    found = connected_components(links, "a", "b")

    member = sketches.join(labels("node", found), "node", "left").withColumn("component", F.coalesce("node_in", "node"))
    least = member.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return (member.join(least, "component", "left").withColumn("component_id", component)
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"), *(["k1", "k2"] if keyed else [])))
