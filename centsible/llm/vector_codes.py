"""Compress vectors to one short code per part, with codebooks learned from all.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its position's codebook.  The distinct parts that a task
holds form a trie: parts that begin with the same components share a path.  A
node carries the distances of its beginning from all entries, so that each
further component adds one term to what its parent worked out.  At the leaves
the smallest distance names the entry, and the part counts as often as it
occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .vectors import matrix

#: Neighbouring leaves of the trie that are worked out together.
RUN_LEAVES = 4_096
#: Labels whose errors are sent to all tasks; more of them are joined by shuffling.
LABELS_EVERYWHERE = 100_000


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part; ``parts`` are distinct
    and sorted by their first component, then the second, and so on."""
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), RUN_LEAVES):
        run = parts[start:start + RUN_LEAVES]
        node, sums = np.zeros(len(run), np.int64), np.zeros((1, len(book)), np.int64)
        begins = np.arange(len(run)) == 0
        for depth in range(run.shape[1]):
            begins[1:] |= run[1:, depth] != run[:-1, depth]
            first = np.flatnonzero(begins)
            sums = sums[node[first]] + (run[first, depth, None] - book[:, depth]) ** 2
            node = np.cumsum(begins) - 1
        best = sums.argmin(axis=1)
        entry[start:start + len(run)], distance[start:start + len(run)] = best, sums[np.arange(len(run)), best]
    return entry, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in order, the number of each row's own, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    begins = np.ones(len(parts), np.bool_)
    begins[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    own = np.empty(len(parts), np.int64)
    own[order] = np.cumsum(begins) - 1
    return ranked[begins], own, np.bincount(own)


def improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest
    to them; an entry without parts stays."""
    positions, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((positions * entries, width + 1), np.int64)
        for batch in batches:
            cut = matrix(batch["vector"]).reshape(len(batch), positions, width)
            for position in range(positions):
                parts, _, counts = distinct_parts(cut[:, position])
                entry, _ = nearest_entries(parts, books[position])
                np.add.at(sums, position * entries + entry, np.column_stack([parts * counts[:, None], counts]))
        used = np.flatnonzero(sums[:, -1])
        yield pd.DataFrame({"entry": used} | {f"sum_{i}": sums[used, i] for i in range(width + 1)})
    columns = [f"sum_{i}" for i in range(width + 1)]
    totals = (rows.select("vector").mapInPandas(add_up, ", ".join(f"{c} long" for c in ["entry", *columns]))
              .groupBy("entry").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    books = books.reshape(-1, width).copy()
    found = totals[columns].to_numpy(np.int64)
    books[totals["entry"]] = found[:, :-1] // found[:, -1:]
    return books.reshape(positions, entries, width)


def learn_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """One codebook per part, from all ``vector`` values of ``rows`` (``id,
    vector``).  It starts as the parts of the vectors with the smallest ids."""
    first = matrix(rows.select("id", "vector").orderBy("id", "vector").limit(entries).toPandas()["vector"])
    if first.shape[1] % parts:
        raise ValueError(f"vectors of length {first.shape[1]} cannot be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, first.shape[1] // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = improved(rows, books)
    return books


def fingerprint(books: np.ndarray) -> str:
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encoded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``id, label, code, error``: the entries' numbers, two hex digits each,
    and the squared distance between a vector and what its code stands for."""
    positions, _, width = books.shape

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = matrix(batch["vector"]).reshape(len(batch), positions, width)
            codes, errors = np.empty((len(batch), positions), np.uint8), np.zeros(len(batch), np.int64)
            for position in range(positions):
                parts, own, _ = distinct_parts(cut[:, position])
                entry, distance = nearest_entries(parts, books[position])
                codes[:, position], errors = entry[own], errors + distance[own]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "code": [code.tobytes().hex() for code in codes], "error": errors})
    kind = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector").mapInPandas(encode, f"id long, label {kind}, code string, error long")


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``id, code, error, label_error, codebooks_sha256`` for ``rows`` with ``id,
    label, vector``: whole-number vectors of one length, none null, with
    components below 2**28 in size.  ``label_error`` adds up the errors of equal
    labels, nulls together.  Repeated rows are encoded one by one.  ``entries``
    is at most 256."""
    scratch_root(rows.sparkSession)
    books = learn_codebooks(rows, parts, entries, rounds)
    if not books.size:
        return rows.selectExpr("id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256").limit(0)
    codes = encoded(rows, books).checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if by_label.count() <= LABELS_EVERYWHERE:
        by_label = F.broadcast(by_label)
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")))
