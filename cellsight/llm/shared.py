"""Helpers the text operators share: written intermediates, document keys, word hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsight.session import run_folder

#: Entries a worker's word table may hold before it starts afresh (about 50 MB).
WORD_TABLE_SIZE = 250_000

_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared checkpoint folder, and read back.

    Later steps read the files, so a lost executor costs a re-read and not
    the work before them.
    """
    path = run_folder(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits (``k1``, ``k2``) naming a document by id and text, never null.

    Repeated rows share a key; rows that share an id, or lack one, but differ
    in text do not.
    """
    return [F.xxhash64(F.lit(1), id_col, text_col).alias("k1"), F.xxhash64(F.lit(2), text_col, id_col).alias("k2")]


class WordTable(dict):
    """64-bit hash of each word, kept from document to document."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_TABLE_SIZE:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def word_hashes(words: list[bytes], table: WordTable) -> np.ndarray:
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every run of ``length`` consecutive words; empty if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return codes[:0]
    out = mixed(codes[:n])
    for k in range(1, length):
        out = mixed(out + codes[k:k + n])
    return out
