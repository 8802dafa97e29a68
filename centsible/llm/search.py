"""Exact top-k search by inner product, with blocks skipped by their bounds.

Vectors are sorted so that neighbours point the same way, and packed into
blocks.  Per block and component the largest and smallest values are kept; with
them the best possible score of a query in a block is a short sum.  Each query
visits blocks from the best bound downwards, scores them through their packed
rows, and stops as soon as the next bound lies below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_root

BLOCK_ROWS = 256
#: Vectors that one task scores against at once, and queries it answers at once.
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
PACKED = "dims int, ids binary, vectors binary"


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers; null if the vector or any component is
    null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal length and similar direction packed at most ``rows``
    together."""
    strongest = F.array_position("vector", F.array_max("vector"))
    sizes = vectors.count()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for dims, own in pd.concat(held).groupby("dims", sort=False) if held else ():
                yield pd.DataFrame({"dims": [dims], "ids": [own["id"].to_numpy("<i8").tobytes()],
                                    "vectors": [np.concatenate([*own["vector"]]).astype("<i8").tobytes()]})
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                if size + len(part) > rows:
                    yield from flush(held)
                    held, size = [], 0
                held.append(part)
                size += len(part)
        yield from flush(held)
    return (vectors.select("id", "vector", F.size("vector").alias("dims"), strongest.alias("strongest"))
            .repartitionByRange(max(1, -(-sizes // rows)), "dims", "strongest", "id")
            .sortWithinPartitions("dims", "strongest", "id").select("id", "vector", "dims").mapInPandas(pack, PACKED))


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of a shard for each query: query numbers, ids and scores."""
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1)
    least = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype))
    for place in range(len(starts)):
        blocks = order[:, place]
        active = np.flatnonzero(bounds[np.arange(len(queries)), blocks] >= least)
        if not len(active):
            break
        found = [best]
        for block in np.unique(blocks[active]):
            own = active[blocks[active] == block]
            rows = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = queries[own] @ vectors[rows].T
            q, r = np.nonzero((scores >= least[own, None]) & (ids[rows][None] != query_ids[own, None]))
            found.append((own[q], ids[rows][r], scores[q, r]))
        number, row, score = (np.concatenate(column) for column in zip(*found))
        ranked = np.lexsort((row, -score, number))
        number, row, score = number[ranked], row[ranked], score[ranked]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        best = tuple(column[rank < k] for column in (number, row, score))
        least[number[rank == k - 1]] = score[rank == k - 1]
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows with the
    highest inner product, ties to the smaller id, its own id left out.

    Both inputs have ``id, vector`` with whole-number components.  Null vectors
    take no part, and only vectors of equal length are compared.  Each group of
    queries meets each shard of vectors in a task of bounded size; the k best
    rows of each shard are then ranked per query."""
    scratch_root(vectors.sparkSession)
    shards, groups = (packed(side.where("vector IS NOT NULL"), rows).withColumn("part", F.monotonically_increasing_id()).checkpoint()
                      for side, rows in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    pairs = (shards.select("dims", F.col("part").alias("shard"))
             .join(groups.select("dims", F.col("part").alias("queries")), "dims"))
    left = shards.withColumnRenamed("part", "shard").join(pairs.drop("dims"), "shard")
    right = groups.withColumnRenamed("part", "queries").join(pairs.drop("dims"), "queries")

    def search(shard: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        def unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(row["ids"], "<i8")
            return ids, np.frombuffer(row["vectors"], "<i8").reshape(len(ids), row["dims"])
        (ids, rows), (query_ids, wanted) = unpack(shard.iloc[0]), unpack(group.iloc[0])
        largest = float(np.abs(rows).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * max(1, rows.shape[1])
        if largest < 2 ** 53:
            rows, wanted = rows.astype(float), wanted.astype(float)
        number, vec_id, score = best_of_shard(query_ids, wanted, ids, rows, k)
        return pd.DataFrame({"query_id": query_ids[number], "vec_id": vec_id, "score": score.astype(np.int64)})
    found = (left.groupBy("shard", "queries").cogroup(right.groupBy("shard", "queries"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
