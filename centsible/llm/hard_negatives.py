"""Mine hard negatives: wrong answers that score almost as well as right ones.

An anchor's positives are its best rows of the same label.  Each positive asks
for the best rows of other labels whose score lies between two shares of its
own, so the ranges of an anchor's positives overlap.  Their upper limits cut the
scores into slots that do not overlap.  Tasks keep the best rows of every slot
as they read, and what they keep is merged per slot.  Walking the slots from
the lowest up, the best rows below each upper limit are the slot's own followed
by those of the slots beneath, which answers every positive at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_scratch_folder
from .vectors import matrix

#: Anchors sent to all tasks at once; more of them take further passes.
ANCHORS_AT_ONCE = 16_384
#: Anchors and rows scored in one step.
STEP_ANCHORS, STEP_ROWS = 2_048, 4_096
KEPT = "anchor long, slot int, id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class Anchors:
    """Anchors with their slots: slot ``s`` of an anchor holds the scores up to
    ``upper[s]`` and above ``upper[s + 1]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    upper: np.ndarray

    def part(self, rows: slice) -> Anchors:
        return Anchors(self.ids[rows], self.labels[rows], self.vectors[rows], self.upper[rows])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two whole-number arrays."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2 ** 53 else a @ b.T


class BestOfSlots:
    """The ``k`` best rows seen so far in every slot of some anchors."""

    def __init__(self, anchors: Anchors, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        slots = anchors.upper.shape[1] - 1
        self.place, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full((len(anchors.ids), slots), LOWEST)
        self.last_id = np.full((len(anchors.ids), slots), HIGHEST)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, slots = self.anchors, self.least.shape[1]
        scores = inner_products(anchors.vectors, vectors)
        fits = ((anchors.labels[:, None] == labels) == self.same_label) & (anchors.ids[:, None] != ids)
        found = [(self.place, self.id, self.score)]
        for slot in range(slots):
            least, last_id = self.least[:, slot, None], self.last_id[:, slot, None]
            better = (scores > least) | ((scores == least) & (ids < last_id))
            anchor, row = np.nonzero(fits & better & (scores <= anchors.upper[:, slot, None]) & (scores > anchors.upper[:, slot + 1, None]))
            found.append((anchor * slots + slot, ids[row], scores[anchor, row]))
        place, id_, score = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((id_, -score, place))
        place, id_, score = place[order], id_[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.place, self.id, self.score = (column[rank < self.k] for column in (place, id_, score))
        full = rank == self.k - 1
        self.least.flat[place[full]], self.last_id.flat[place[full]] = score[full], id_[full]

    def kept(self) -> pd.DataFrame:
        anchor, slot = np.divmod(self.place, self.least.shape[1])
        return pd.DataFrame({"anchor": self.anchors.ids[anchor], "slot": slot.astype(np.int32), "id": self.id, "score": self.score})


def best_of_slots(rows: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """``anchor, slot, id, score``: the ``k`` best rows in each slot of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        everyone = shared.value
        best = [BestOfSlots(everyone.part(slice(start, start + STEP_ANCHORS)), k, same_label) for start in range(0, len(everyone.ids), STEP_ANCHORS)]
        for batch in batches:
            ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            start, step = 0, 8 * k  # the first rows set a mark that most later ones miss
            while start < len(ids):
                some = slice(start, start + step)
                for part in best:
                    part.add(ids[some], labels[some], vectors[some])
                start, step = start + step, min(8 * step, STEP_ROWS)
        yield from (part.kept() for part in best)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "vector").mapInPandas(combine, KEPT)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place"))


def upper_limits(positives: pd.DataFrame, anchor_ids: np.ndarray, shares: tuple[int, int]) -> np.ndarray:
    """Per anchor the upper limits of its positives, largest first and each
    once, then the lowest score that any of them accepts less one."""
    low, high = shares
    limits = positives.assign(upper=positives["score"] * high // 100, floor=-(-positives["score"] * low // 100) - 1)
    distinct = limits.drop_duplicates(["anchor", "upper"]).sort_values(["anchor", "upper"], ascending=[True, False])
    slot = distinct.groupby("anchor").cumcount().to_numpy()
    row = pd.Index(anchor_ids).get_indexer(distinct["anchor"])
    floors = limits.groupby("anchor")["floor"].min().reindex(anchor_ids, fill_value=HIGHEST).to_numpy()
    upper = np.repeat(floors[:, None], int(slot.max(initial=-1)) + 2, axis=1)
    upper[row, slot] = distinct["upper"].to_numpy()
    return upper


def mine(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` hold ``id, label, vector`` with whole-number labels and components
    and vectors of one length; rows with a null take no part.  ``is_anchor`` is
    a condition on them.  An anchor's positives are the other rows of its label
    with the greatest inner product.  A positive's negatives are the best rows
    of other labels that score from the first to the second of ``shares``, in
    hundredths of the positive's score.  Ties go to the smaller id.  Repeated
    rows of an id count as one anchor and one positive, but each as a negative.

    Anchors are sent to all tasks in groups of bounded size; every pass reads
    the rows once and shuffles only what the tasks keep."""
    spark = rows.sparkSession
    rows = rows.select("id", F.col("label").cast("long").alias("label"), "vector").dropna()
    target = new_scratch_folder(spark, "hard-negatives")
    anchors = rows.where(is_anchor).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    passes = -(-anchors.count() // ANCHORS_AT_ONCE)
    anchors = anchors.withColumn("pass", F.pmod(F.xxhash64("id"), F.lit(passes or 1)))
    anchors.write.partitionBy("pass").parquet(f"{target}/anchors")
    low, high = shares
    written = []
    for number in range(passes):
        own = spark.read.parquet(f"{target}/anchors").where(F.col("pass") == number).toPandas()
        if own.empty:
            continue
        ids = own["id"].to_numpy()
        everything = np.tile([HIGHEST, LOWEST], (len(ids), 1))
        group = Anchors(ids, own["label"].to_numpy(), matrix(own["vector"]), everything)
        best = best_of_slots(rows, group, positives, same_label=True).toPandas().drop_duplicates(["anchor", "id"])
        best = best[best["score"] >= 0]  # below 0 the lower share exceeds the upper one
        group.upper = upper_limits(best, ids, shares)
        wanted = spark.sparkContext.broadcast(best.sort_values("score"))

        def answer(kept: pd.DataFrame) -> pd.DataFrame:
            asked = {anchor: own for anchor, own in wanted.value[wanted.value["anchor"].isin(kept["anchor"])].groupby("anchor")}
            out = []
            for anchor, found in kept.groupby("anchor"):
                slots = [own[["id", "score"]].to_numpy() for _, own in found.sort_values(["slot", "score", "id"], ascending=[False, False, True]).groupby("slot", sort=False)]
                below = np.zeros((0, 2), np.int64)
                for positive, score in asked[anchor][["id", "score"]].to_numpy():
                    while slots and slots[0][0, 1] * 100 <= high * score:
                        below = np.concatenate([slots.pop(0), below])[:negatives]
                    out += [(anchor, positive, rank, row, score, own) for rank, (row, own) in enumerate(below, 1) if 100 * own >= low * score]
            return pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
        kept = best_of_slots(rows, group, negatives, same_label=False)
        written.append(f"{target}/negatives-{number}")
        (kept.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(STEP_ANCHORS // 8))).applyInPandas(answer, NEGATIVES).write.parquet(written[-1]))
    return spark.read.schema(NEGATIVES).parquet(*written) if written else spark.createDataFrame([], NEGATIVES)
