"""Removing lines that the corpus holds elsewhere, by their digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.llm.shared import row_key


def line_units(text: str) -> list[tuple[int, int, bytes]]:
    """Start, stop and normalised form of each line that is not blank.

    Lines are alike if their words are, whatever their case and spacing.
    """
    out, start = [], 0
    for line in text.split("\n"):
        words = line.lower().split()
        if words:
            out.append((start, start + len(line), " ".join(words).encode("utf-8", "surrogatepass")))
        start += len(line) + 1
    return out


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the lines at ``spans``, and without the line breaks that ended them."""
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:start])
        at = min(len(text), stop + 1)
    kept.append(text[at:])
    out = "".join(kept)
    return out[:-1] if at == len(text) and spans and spans[-1][1] == len(text) and out.endswith("\n") else out


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the first occurrence of each line in the corpus and cut the others.

    First means smallest id, then earliest in the text; among rows of one id,
    the smaller text hash. Only blank lines always stay. Returns ``id_col``,
    ``text`` as kept, and ``removed``: the original character spans
    (``start``, ``stop``) of the cut lines, in order.

    A null text stays null with no spans; null ids rank last; exact repeats of
    a row are one document and keep the same lines. An empty table gives no rows.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_key(id_col, text_col))

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                for start, stop, line in line_units(text or ""):
                    digest = xxhash.xxh3_128_intdigest(line)
                    rows.append((at, start, stop, digest >> 64, digest & 0xFFFFFFFFFFFFFFFF))
            at, start, stop, high, low = np.array(rows, np.uint64).reshape(-1, 5).T
            out = batch[["id", "k1", "k2"]].take(at.astype(np.int64)).reset_index(drop=True)
            yield out.assign(start=start.astype(np.int64), stop=stop.astype(np.int64), high=high.view(np.int64), low=low.view(np.int64))

    id_type = docs.schema[id_col].dataType.simpleString()
    found = keyed.mapInPandas(units, f"id {id_type}, k1 long, k2 long, start long, stop long, high long, low long")
    found = found.withColumn("place", F.struct(F.col("id").isNull().alias("last"), "id", "k1", "k2", "start"))
    first = found.groupBy("high", "low").agg(F.min("place").alias("first"), F.max("place").alias("other"))
    removed = (found.join(first.filter("first != other"), ["high", "low"]).filter("place != first")
               .groupBy("k1", "k2").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("removed")))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if span is None or text is None else cut_spans(text, [(x["start"], x["stop"]) for x in span])
                          for text, span in zip(texts, spans, strict=True)], dtype=object)

    spans = F.coalesce("removed", F.array().cast("array<struct<start:bigint,stop:bigint>>"))
    return keyed.join(removed, ["k1", "k2"], "left").select(F.col("id").alias(id_col), kept("text", "removed").alias("text"), spans.alias("removed"))
