"""Score texts for toxicity with a factorization machine over hashed words.

Besides a weight for each word, the model learns a short vector for each, and
the products of these vectors score pairs of words: a mild insult next to the
name of a group can weigh more than both do alone.  A first pass with an L1
penalty picks the words worth keeping, so that long texts do not gather noise
from thousands of neutral words; the vectors are learned for those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import rows_per_label
from .words import by_size, hash_words

FACTORS = 4
FEWEST_TEXTS = 5
STEM = 7


def distinct_words(texts: list[str]) -> Iterator[np.ndarray]:
    """Per text, the hashes of its distinct words and word beginnings; the
    latter stand for all words formed from one stem."""
    for part in by_size(texts):
        hashes, starts = hash_words(texts[part])
        stems, _ = hash_words(texts[part], STEM)
        for a, b in zip(starts, starts[1:]):
            yield np.unique(np.concatenate([hashes[a:b], ~stems[a:b]]))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


@dataclass
class FactorizationMachine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, words), max(len(self.terms) - 1, 0))
        return at[self.terms[at] == words] if len(self.terms) else at[:0]

    def margin(self, at: np.ndarray) -> float:
        v = self.factors[at]
        return self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())

    def score(self, words: np.ndarray) -> float:
        return sigmoid(self.margin(self.known(words)))


def fit(texts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, epochs: int = 9,
        l1: float = 12.0, l2: float = 0.04, rate: float = 0.3) -> FactorizationMachine:
    """Fit on texts given as distinct word hashes.  ``importance`` weighs each
    row, so that a sample with one label in excess still gives true rates."""
    rng = np.random.default_rng(11)
    terms, seen = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_counts=True)
    terms = terms[seen >= FEWEST_TEXTS]
    share = float(np.clip(np.average(labels, weights=importance) if len(labels) else 0.0, 1e-4, 1 - 1e-4))
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), np.zeros((len(terms), FACTORS)))
    rows = [model.known(t) for t in texts]
    z, n = np.zeros(len(terms)), np.zeros(len(terms))
    for _ in range(epochs // 3):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            w = np.where(np.abs(z[at]) > l1, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate), 0.0)
            model.weights[at] = w
            g = (sigmoid(model.bias + w.sum()) - labels[i]) * importance[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    kept = np.flatnonzero(np.abs(z) > l1)
    model = FactorizationMachine(terms[kept], model.bias, model.weights[kept], rng.normal(0, 0.02, (len(kept), FACTORS)))
    rows = [model.known(t) for t in texts]
    squares_w, squares_v, squares_b = np.full(len(kept), 1e-6), np.full((len(kept), FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            g = (sigmoid(model.margin(at)) - labels[i]) * importance[i]
            v = model.factors[at]
            step_w, step_v = g + l2 * model.weights[at], g * (v.sum(0) - v) + l2 * v
            squares_b += g * g
            squares_w[at] += step_w ** 2
            squares_v[at] += step_v ** 2
            model.bias -= rate * g / np.sqrt(squares_b)
            model.weights[at] -= rate * step_w / np.sqrt(squares_w[at])
            model.factors[at] -= rate * step_v / np.sqrt(squares_v[at])
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows_per_class: int = 4000) -> FactorizationMachine:
    """Learn from the documents that ``labels`` marks 0 or 1, at most
    ``rows_per_class`` of each; the share of toxic ones is counted over all of
    them.  Texts are read only for the chosen rows and never shuffled.  Without
    labelled documents every text gets the same low score."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    narrow = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .join(docs.select("key"), "key", "left_semi"))
    totals = {r["label"]: r["count"] for r in narrow.groupBy("label").count().collect()}
    chosen = rows_per_label(narrow, "key", "label", rows_per_class).distinct()

    def to_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"],
                                "words": [w.tobytes() for w in distinct_words([t or "" for t in batch["text"]])]})
    kind = docs.schema["key"].dataType.simpleString()
    sample = (docs.join(F.broadcast(chosen), "key")
              .mapInPandas(to_words, f"key {kind}, label int, words binary").toPandas().sort_values(["key", "label"]))
    labels = sample["label"].to_numpy(float)
    importance = np.ones(len(labels))
    for value in (0, 1):
        if (own := labels == value).any():
            importance[own] = totals[value] / own.sum()
    importance /= importance.mean() if len(importance) else 1
    return fit([np.frombuffer(w, np.uint64) for w in sample["words"]], labels, importance)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic; null and empty texts have no words and
    get the score of a text without any known word."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(words) for words in distinct_words([t or "" for t in texts])], dtype=float)
    return F.pandas_udf(run, "double")(text)
