"""Removing byte strings that a corpus holds more than once, by difference-cover sampling of its suffixes.

A repeat is a string of ``length`` bytes that starts at two places. Sorting
every suffix of a corpus would find all of them, at many times its size. A
difference cover lets a sample of the suffixes stand for the others, since any
two places have a sampled one at the same distance after them. Here the sample
is chosen by content: the rightmost smallest hash in each window of starts.
Equal strings then hold the same sampled places, so suffixes are named by
digests of their first bytes, in two widths, and need no global order:

1. sampled suffixes whose short name is unique take no string with them;
2. a sampled suffix and all the starts it stands for repeat as a whole if its
   long name does, which settles the inside of long repeats;
3. near the ends of repeats, single starts are merged back in and compared by
   their own ``length`` bytes, one of each long name being enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellsight.llm.shared import mixed, store

#: Bytes hashed at each start to choose the sample.
GRAM = 8
#: Bytes of text that are sampled at a time.
CHUNK = 1 << 18
#: Bits that documents are marked in (4 MB), in bitmaps of ``BITMAP`` bits each, as ``bitmap_construct_agg`` makes them.
MARKS, BITMAP = 1 << 25, 1 << 15


def sampled_starts(data: bytes, bounds: np.ndarray, length: int) -> np.ndarray:
    """Rows (place, first, last): the sampled place in ``data`` and the run of starts it stands for.

    ``bounds`` are the offsets of the texts joined in ``data``. Every start
    with ``length`` bytes of its own text after it is in exactly one run.
    """
    window = length // 2
    if len(data) < length:
        return np.empty((0, 3), np.int64)
    grams = np.empty(len(data) - GRAM + 1, np.uint64)
    for at in range(GRAM):
        part = np.frombuffer(data, "<u8", (len(data) - at) // GRAM, at)
        grams[at::GRAM] = part
    least, place, done = mixed(grams), np.arange(len(grams), dtype=np.int32), 1
    while done < window:
        step = min(done, window - done)
        right = least[step:] <= least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        done += step
    valid = np.zeros(len(data) + 1, np.int32)
    fits = np.diff(bounds) >= length
    valid[bounds[:-1][fits]] += 1
    valid[bounds[1:][fits] - length + 1] -= 1
    valid = np.cumsum(valid[:len(place)]) > 0
    place = np.where(valid, place, -1)
    turn = np.append(True, place[1:] != place[:-1])
    turn[bounds[:-1][bounds[:-1] < len(turn)]] = True
    first = np.flatnonzero(turn)
    runs = np.stack([place[first], first, np.append(first[1:], len(place)) - 1], axis=1).astype(np.int64)
    return runs[runs[:, 0] >= 0]


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Texts joined up to about ``CHUNK`` bytes: number of the first, their bytes, their offsets."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= CHUNK):
            size += len(texts[stop])
            stop += 1
        yield start, b"".join(texts[start:stop]), np.cumsum([0, *map(len, texts[start:stop])])
        start = stop


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _suffixes(docs: DataFrame, id_type: str, length: int, named: bool) -> DataFrame:
    """Sampled suffixes with their short name ``core``; if ``named``, also their place and long name."""
    window = length // 2

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        short, long = xxhash.xxh3_64_intdigest, xxhash.xxh3_128_intdigest
        for batch in batches:
            for start, data, bounds in _chunks([_bytes(text) for text in batch["text"]]):
                runs = sampled_starts(data, bounds, length)
                # Every string that a sampled place stands for holds these bytes after it.
                core = [short(data[at:at + length - window + 1]) for at in runs[:, 0].tolist()]
                out = pd.DataFrame({"core": np.array(core, np.uint64).view(np.int64)})
                if named:
                    names = [long(data[first:last + length]) for first, last in runs[:, 1:].tolist()]
                    doc = np.searchsorted(bounds, runs[:, 1], side="right") - 1
                    rows = batch.iloc[start + doc]
                    out = out.assign(
                        id=rows["id"].array, mark=rows["mark"].array, first=runs[:, 1] - bounds[doc],
                        extent=(runs[:, 2] - runs[:, 1]).astype(np.int32), ahead=(runs[:, 0] - runs[:, 1]).astype(np.int32),
                        name1=np.array([name >> 64 for name in names], np.uint64).view(np.int64),
                        name2=np.array([name & 0xFFFFFFFFFFFFFFFF for name in names], np.uint64).view(np.int64))
                yield out

    more = f", id {id_type}, mark int, first long, extent int, ahead int, name1 long, name2 long" if named else ""
    return docs.mapInPandas(found, f"core long{more}")


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["mark"] == right["mark"])


def with_suffixes(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """``docs`` without nearly all that no suffix was picked of, so that their texts need not be shuffled.

    Documents are told apart by a hash of their key; a few others may share it and stay.
    """
    spot = F.pmod(F.xxhash64("id", "mark"), F.lit(MARKS))
    part, bit = F.floor(spot / BITMAP).alias("part"), (spot % BITMAP).alias("bit")
    marked = picked.select(part, bit).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    return (docs.select("*", part, bit).join(F.broadcast(marked), "part")
            .where(byte.bitwiseAND(F.expr("shiftleft(1, CAST(bit % 8 AS INT))")) != 0).select(*docs.columns))


def _starts(docs: DataFrame, picked: DataFrame, id_type: str, length: int) -> DataFrame:
    """Every single start of the picked suffixes, named by its own ``length`` bytes."""
    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        short = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row, (text, suffixes) in enumerate(zip(batch["text"], batch["suffixes"], strict=True)):
                data, fields = _bytes(text), ("core", "first", "extent", "ahead", "single")
                core, first, extent, ahead, single = (np.array([x[name] for x in suffixes]) for name in fields)
                runs = extent + 1
                starts = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                digests = np.array([short(data[at:at + length]) for at in starts.tolist()], np.uint64).view(np.int64)
                out = batch[["id", "mark"]].iloc[np.full(len(starts), row)]
                yield out.assign(core=np.repeat(core, runs), ahead=(np.repeat(ahead + first, runs) - starts) // 8, digest=digests,
                                 start=starts, single=np.repeat(single, runs))

    grouped = picked.groupBy("id", "mark").agg(F.collect_list(F.struct("core", "first", "extent", "ahead", "single")).alias("suffixes"))
    docs = with_suffixes(docs, picked)
    return (docs.join(grouped, _same_document(docs, grouped)).select(docs["id"], docs["mark"], "text", "suffixes")
            .mapInPandas(opened, f"id {id_type}, mark int, core long, ahead int, digest long, start long, single boolean"))


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by ``spans``."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts count as UTF-8 bytes; strings lie within one document, and repeats
    in the same document and overlapping ones count. What repeats is judged on
    the texts as given, so no copy stays. Returns ``id_col``, ``n_bytes``,
    ``removed`` (maximal byte spans ``start``, ``stop``) and ``kept``, the
    remaining bytes; columns named in ``carry`` follow unchanged.

    Null texts are empty. Rows repeated whole are copies of each other like any
    others. Null ids are kept. An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    whole_rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"),
                             F.struct(F.lit(0).alias("_"), *[F.col(f"`{name}`") for name in carry]).alias("carried"))
    docs = whole_rows.drop("carried")
    cores = _suffixes(docs, id_type, length, named=False).groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    suffixes = store(_suffixes(docs, id_type, length, named=True).join(cores, "core"), "suffixes")

    name = ["core", "name1", "name2"]
    place = F.struct("id", "mark", "first", "extent", "ahead")
    classes = store(suffixes.groupBy(*name).agg(F.count("*").alias("n"), F.min(place).alias("one")), "names")
    whole = suffixes.join(classes.filter("n > 1").select(*name), name).select(
        "id", "mark", F.col("first").alias("start"), (F.col("first") + F.col("extent") + length).alias("stop"))

    split = classes.groupBy("core").agg(F.count("*").alias("names"), F.min("n").alias("least")).filter("names > 1 AND least = 1")
    picked = store(classes.join(split, "core").select("one.*", "core", (F.col("n") == 1).alias("single")), "picked")
    # Equal strings lie equally far before their sampled place, so starts meet by that distance, too.
    alike = Window.partitionBy("core", "ahead", "digest")
    edges = (_starts(docs, picked, id_type, length).repartition("core", "ahead").withColumn("n", F.count("*").over(alike))
             .filter("single AND n > 1").select("id", "mark", "start", (F.col("start") + length).alias("stop")))

    spans = store(whole.union(edges).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")

    @F.pandas_udf("n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            data, at, kept = _bytes(text), 0, []
            removed = merged_spans([(x["start"], x["stop"]) for x in found] if found is not None else [])
            for start, stop in removed:
                kept.append(data[at:start])
                at = stop
            rows.append((len(data), [{"start": a, "stop": b} for a, b in removed], b"".join([*kept, data[at:]])))
        return pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    return (whole_rows.join(spans, _same_document(whole_rows, spans), "left").withColumn("cut", cut("text", "spans"))
            .select(whole_rows["id"].alias(id_col), "cut.*", *[F.col(f"carried.`{name}`") for name in carry]))
