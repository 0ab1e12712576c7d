"""Text quality by rules and by n-gram likelihood under trusted text against the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.llm.shared import WordTable, run_hashes, word_hashes

#: Buckets that byte n-grams are hashed to, and their length.
BUCKETS, NGRAM = 65_536, 3
#: Most trusted documents that the target distribution is counted from.
TRUSTED_DOCS = 20_000

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"


def ngram_buckets(data: bytes) -> np.ndarray:
    """Bucket of every run of three bytes; none for shorter texts."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < NGRAM:
        return codes[:0]
    runs = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def repeated_words(codes: np.ndarray, length: int = 8) -> int:
    """Words inside runs of ``length`` words that the text holds twice or more."""
    runs = run_hashes(codes, length)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(codes) + 1, np.int64)
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges[:len(runs)] += again
    edges[length:length + len(runs)] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_measures(text: str, table: WordTable) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # splits bytes at the six ASCII spaces alone
    seen, repeated = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += bool(line.split())
        else:
            seen.add(line)
    return (len(words), len(text) - len(data) + len(data.translate(None, SPACES)), len(data) - len(data.translate(None, SYMBOLS)),
            repeated, repeated_words(word_hashes(words, table)))


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket: trusted documents against all of ``docs``.

    One pass over whole texts; each task sums its counts before they are
    shuffled, so at most a row per bucket and task moves.
    """
    picked = (trusted.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCS)
              .withColumn("trusted", F.lit(True)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id", "left")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, corpus = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["trusted"], strict=True):
                if text:
                    found = np.bincount(ngram_buckets(text.encode("utf-8", "surrogatepass")), minlength=BUCKETS)
                    corpus += found
                    if good is True:
                        target += found
        at = np.flatnonzero(corpus)
        yield pd.DataFrame({"bucket": at, "target": target[at], "corpus": corpus[at]})

    counts = (texts.select("text", "trusted").mapInPandas(counted, "bucket long, target long, corpus long")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")).toPandas())
    both = np.ones((2, BUCKETS))
    both[:, counts["bucket"].to_numpy(np.int64)] += counts[["target", "corpus"]].to_numpy(np.float64).T
    shares = both / both.sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1])


def score_quality(docs: DataFrame, trusted: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = -0.5, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Measure every document and keep those that pass the rules and read like trusted text.

    ``trusted`` lists ids of documents known to be good; up to
    ``TRUSTED_DOCS`` of them, picked by hash, form the target distribution.
    ``score`` is the mean log-likelihood ratio of a text's hashed byte
    n-grams, target against whole corpus; a document is kept if it reaches
    ``threshold``. Clean texts of every language lie near 0, as they make up most
    of either side; below half a nat, a text is made of what trusted documents
    hardly hold. ``base_failed`` marks texts of under ``least_words``
    words, or with over ``most_repeated`` per cent of words in repeated runs.

    Null and empty texts have no words, score 0 and fail; repeated rows get
    equal results; without trusted documents the score only tells how even a
    text's n-grams are, so give some. An empty table gives no rows.
    """
    weights = docs.sparkSession.sparkContext.broadcast(ngram_weights(docs, trusted, id_col, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, ratio = WordTable(), weights.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                found = ngram_buckets(text.encode("utf-8", "surrogatepass"))
                rows.append((*text_measures(text, table), float(ratio[found].mean()) if len(found) else 0.0))
            out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])
            out.insert(0, id_col, batch["id"].to_numpy())
            yield out

    schema = (f"`{id_col}` {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, score double")
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(measured, schema)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
