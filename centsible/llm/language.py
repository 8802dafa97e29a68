"""Identify the language of texts.

A multinomial logistic regression on TF-IDF weights of hashed character
n-grams.  It is trained online with follow-the-regularised-leader steps, whose
L1 part keeps most weights at exactly zero and whose L2 part keeps the others
small; afterwards one temperature is fitted on held-back rows so that scores
can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import rows_per_label
from .words import codes, mix

BUCKETS = 1 << 15
LONGEST_GRAM = 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.frombuffer(b"".join(b"\1" if chr(c).isalpha() else b"\0" for c in range(0x110000)), np.bool_)


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three letters occurs; every run
    of other characters counts as one blank."""
    c = codes(text.lower())
    letter = letters()[c]
    if not letter.any():
        return np.zeros(BUCKETS, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    c = np.where(letter, c, 32)[keep].astype(np.uint64)
    grams, rolled = [], np.zeros(len(c), np.uint64)
    for n in range(min(LONGEST_GRAM, len(c))):
        rolled = rolled[:len(c) - n] * np.uint64(0x110001) + c[n:]
        grams.append(mix(rolled + np.uint64(n)) >> np.uint64(49))
    return np.bincount(np.concatenate(grams).astype(np.int64), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        value = np.log1p(counts[at]) * self.idf[at]
        return at, value / max(float(np.sqrt(value @ value)), 1e-9)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        odds = np.exp((logits - logits.max(-1, keepdims=True)) / self.temperature)
        return odds / odds.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        at, value = self.features(text or "")
        if not len(at) or not self.languages:
            return UNKNOWN, 0.0
        p = self.probabilities(value @ self.weights[at])
        return self.languages[int(p.argmax())], float(p.max())


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4,
                      alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.002) -> np.ndarray:
    """Weights per bucket and class after online steps over the rows."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    for _ in range(epochs):
        for at, value, label in rows:
            own_n = n[at]
            w = weights(z[at], own_n)
            logits = value @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            gradient = value[:, None] * p
            squared = gradient ** 2
            z[at] += gradient - (np.sqrt(own_n + squared) - np.sqrt(own_n)) / alpha * w
            n[at] = own_n + squared
    return weights(z, n)


def document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and how many texts there are; only
    these fixed-size totals reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for value in batch["text"]:
                seen[:BUCKETS] += gram_counts(value) > 0
            rows += len(batch)
        seen[BUCKETS] = rows
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "n": seen[at]})
    totals = (texts.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros(BUCKETS + 1, np.int64)
    seen[totals["bucket"]] = totals["n"]
    return seen[:BUCKETS], int(seen[BUCKETS])


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          rows_per_language: int = 1000) -> LanguageModel:
    """Learn from rows that have a label.

    The IDF weights cover all of them; the classifier sees at most
    ``rows_per_language`` rows of each language.  Without any labelled row the
    model answers ``und`` throughout."""
    labelled = labelled.where(F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    seen, rows = document_frequencies(labelled, "text")
    model = LanguageModel([], np.log((1 + rows) / (1 + seen)) + 0.1, np.zeros((BUCKETS, 0)))
    chosen = rows_per_label(labelled.select("key", "label"), "key", "label", rows_per_language).distinct()

    def to_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.features(t or "") for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"],
                                "at": [a.astype("<u2").tobytes() for a, _ in found],
                                "value": [v.astype("<f4").tobytes() for _, v in found]})
    kind = labelled.schema["key"].dataType.simpleString()
    sample = (labelled.join(F.broadcast(chosen), ["key", "label"], "left_semi")
              .mapInPandas(to_features, f"key {kind}, label string, at binary, value binary").toPandas())
    sample = sample[sample["at"].map(len) > 0]
    model.languages = sorted(sample["label"].unique())
    number = {name: i for i, name in enumerate(model.languages)}
    data = [(np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(v, "<f4").astype(float), number[name])
            for a, v, name in zip(sample["at"], sample["value"], sample["label"])]
    order = np.random.default_rng(7).permutation(len(data))
    data = [data[i] for i in order] if data else []
    held = data[::5] if len(data) >= 50 else []
    fitted = [row for i, row in enumerate(data) if i % 5] if held else data
    model.weights = follow_the_leader(fitted, len(model.languages)).astype(np.float32)
    if held:
        logits = np.array([v @ model.weights[a] for a, v, _ in held])
        truth = np.array([y for *_, y in held])
        model.temperature = best_temperature(model, logits, truth)
    return model


def best_temperature(model: LanguageModel, logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss on held-back rows."""
    def loss(temperature: float) -> float:
        p = LanguageModel(model.languages, model.idf, model.weights, temperature).probabilities(logits)
        return -np.log(np.maximum(p[np.arange(len(truth)), truth], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score``; a text that is null or has no
    letter gets ``und`` and 0."""
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
    return F.pandas_udf(run, "lang_pred string, score double")(text)
