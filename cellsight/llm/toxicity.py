"""Toxicity from document labels: sentences are the instances, noisy-or combines them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Set
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a model is fitted on, and terms it may weigh.
FIT_DOCS, FIT_TERMS = 12_000, 50_000

#: Letters of a word's stem; longer words also count under it, as ``stem*``.
STEM = 6

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|\Z)")
TERM = re.compile(r"[^\W\d_]+")


def text_terms(text: str) -> set[str]:
    """Distinct lower-case words of a text, and the stems of the longer ones."""
    words = set(TERM.findall(text.lower()))
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


def telling_sentences(text: str, telling: Set[str]) -> list[tuple[int, int, list[str]]]:
    """Start, end and telling terms of each sentence that has some."""
    if telling.isdisjoint(text_terms(text)):
        return []
    found = ((part.start(), part.end(), sorted(text_terms(part[0]) & telling)) for part in SENTENCE.finditer(text))
    return [sentence for sentence in found if sentence[2]]


@dataclass
class ToxicityModel:
    """Weights of the telling terms in a sentence's log-odds. A document is clean if none of its
    sentences is toxic and nothing is that the terms don't show (``leak``)."""

    weights: dict[str, float]
    bias: float
    leak: float

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the document is toxic, and its sentences with theirs where over one half."""
        clean, toxic = 1.0 - self.leak, []
        for start, end, terms in telling_sentences(text or "", self.weights.keys()):
            p = float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, terms)))))
            clean *= 1 - p
            if p > 0.5:
                toxic.append((start, end, p))
        return 1 - clean, toxic


def telling_terms(docs: Iterable[set[str]], labels: np.ndarray, least_docs: int, chance: float) -> list[str]:
    """Terms found in more toxic documents than chance allows.

    With ``W`` terms tested, each has to be ``chance / W`` or less likely, by
    the Chernoff bound, to meet so many toxic documents if it told nothing.
    """
    share = labels.mean()
    seen, toxic = Counter(), Counter()
    for terms, label in zip(docs, labels, strict=True):
        seen.update(terms)
        if label:
            toxic.update(terms)
    tested = [(term, n, toxic[term] / n) for term, n in seen.items() if n >= least_docs and toxic[term] > n * share]
    least = np.log(max(len(tested), 1) / chance)
    strength = {term: n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share) if rate < 1 else 1))
                for term, n, rate in tested}
    return sorted((term for term, x in strength.items() if x >= least), key=lambda term: (-strength[term], term))[:FIT_TERMS]


def fit_model(texts: list[str], labels: list[int], *, least_docs: int = 3, chance: float = 1.0, rounds: int = 300,
              rate: float = 0.05, shrink: float = 0.05) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood.

    Only words that tell toxic documents from others get a weight, so rare
    words and wrong labels leave none. Without such words, or with one label
    only, the score is the share of toxic labels for every text.
    """
    labels = np.asarray(labels, float)
    base = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    words = []
    if len(labels) and labels.min() < labels.max():
        words = telling_terms(map(text_terms, texts), labels, least_docs, chance)
    if not words:
        return ToxicityModel({}, 0.0, base)
    at = {word: i for i, word in enumerate(words)}
    doc_of, word_of, sentence_of = [], [], []
    for d, text in enumerate(texts):
        for *_, terms in telling_sentences(text, at.keys()):
            word_of += [at[term] for term in terms]
            sentence_of += [len(doc_of)] * len(terms)
            doc_of.append(d)
    doc_of, word_of, sentence_of = (np.array(x, np.int64) for x in (doc_of, word_of, sentence_of))
    # Every telling sentence starts as a likely cause; labels without a cause are the leak's.
    bias = -8.0
    values = np.append(np.full(len(words), -bias), np.log(base / 2 / (1 - base / 2)))
    first, second = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, rounds + 1):
        p = np.clip(1 / (1 + np.exp(-bias - np.bincount(sentence_of, values[word_of], len(doc_of)))), 1e-12, 1 - 1e-9)
        rest = 1 / (1 + np.exp(-values[-1]))
        clean = np.exp(np.bincount(doc_of, np.log1p(-p), len(labels))) * (1 - rest)
        # Slope of the log-likelihood by log(clean) of each document; log-odds of a part move that by -p.
        pull = labels * clean / np.maximum(1 - clean, 1e-9) - (1 - labels)
        slope = np.append(np.bincount(word_of, (pull[doc_of] * p)[sentence_of], len(words)), pull.sum() * rest)
        slope[:-1] -= shrink * values[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({word: float(values[i]) for word, i in at.items()}, bias, float(1 / (1 + np.exp(-values[-1]))))


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on at most ``FIT_DOCS`` labelled documents, picked by hash of their id.

    Rows without text or label are left out; a repeated document counts once.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter(F.col("id").isNotNull() & F.col("label").isNotNull()).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(FIT_DOCS))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
            .join(F.broadcast(picked), "id").dropDuplicates(["id"]).orderBy("id").toPandas())
    return fit_model(rows["text"].tolist(), rows["label"].tolist())


def score_toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Struct column: ``score`` of the whole text from 0 to 1, and ``sentences``, the
    character spans of its toxic sentences with their own scores.

    Null and empty texts get the model's score for no sentence, and no spans.
    """
    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [model.score(text) for text in texts]
        return pd.DataFrame({"score": [score for score, _ in found],
                             "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in spans] for _, spans in found]})

    return scored(text)
