"""Group documents that are nearly the same.

Documents are sets of five-word shingles weighted by TF-IDF.  Improved
consistent weighted sampling draws samples that two documents share with a
probability equal to their weighted Jaccard similarity.  Documents that agree
on a whole band of samples become candidates, and candidates are verified by
their exact similarity.

No group of copies is ever paired out: equal documents share one
representative, and within a band's bucket every document is first compared
with the bucket's best connected document and with its neighbours in sorted
order.  Links found this way are joined into groups by connected components.
Where that leaves a bucket in several groups, as for texts that share a long
template, an exact search finds every link between these groups: two similar
documents always share one of the shingles that are rarest among them.  Where
very many share one, they are near copies of one text, and two of them can only
be similar if both are similar to that text or differ from it in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, with_links
from ..session import scratch_root
from .words import by_size, hash_words, mix

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 10, 4
#: Buckets of so many documents are compared fully.
SMALL_BUCKET = 3
#: So many documents with one rare shingle are compared with each other.
SHORT_LIST = 16
FREQUENCY_BUCKETS = 1 << 16
#: Shingles in fewer than this share of documents all get the largest weight, so
#: that a group of near copies this large does not lose weight by its own size.
RARE_SHARE = 1 / 3
SIGNATURE = "doc long, content string, bands array<long>"


def shingles(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text and how often they occur.  A text of
    fewer than five words is one shingle; one without words has none."""
    for part in by_size(texts):
        words, starts = hash_words(texts[part])
        rolled = words[:0]
        if len(words) >= SHINGLE_WORDS:
            rolled = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
            for offset in range(SHINGLE_WORDS):
                rolled = mix(rolled + words[offset:offset + len(rolled)])
        for a, b in zip(starts, starts[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a:b - SHINGLE_WORDS + 1], return_counts=True)
            else:
                whole = words[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)
                yield mix(whole.sum(keepdims=True)) if b > a else whole, np.ones(min(b - a, 1), np.int64)


def frequency_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def document_frequencies(rows: DataFrame) -> np.ndarray:
    """Shingles of all documents by frequency bucket, and last the number of documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FREQUENCY_BUCKETS + 1, np.int64)
        for batch in batches:
            for hashes, _ in shingles(batch["text"].tolist()):
                np.add.at(seen, frequency_bucket(hashes), 1)
            seen[-1] += len(batch)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "n": seen[at]})
    totals = rows.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(FREQUENCY_BUCKETS + 1)
    seen[totals["bucket"]] = totals["n"]
    return seen


def inverse_frequencies(rows: DataFrame) -> np.ndarray:
    """Weight of each shingle bucket, from counts over all documents."""
    seen = document_frequencies(rows)
    return np.log(1 / np.clip(seen[:-1] / max(seen[-1], 1), RARE_SHARE, 0.9)).astype(np.float32)


@lru_cache(maxsize=1)
def sampling_tables() -> tuple[np.ndarray, np.ndarray]:
    """Fixed draws from a Gamma(2, 1) distribution, and logarithms of others."""
    draws = np.random.default_rng(5).gamma(2, 1, (2, 1 << 16)).astype(np.float32)
    return draws[0], np.log(draws[1])


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per sample, one column per document: the shingle drawn and its
    weight step, hashed."""
    steps, logs = sampling_tables()
    log_weight, low, shift = np.log(weights), np.uint64(0xFFFF), np.uint64
    out = np.empty((BANDS * BAND_SAMPLES, len(starts)), np.uint64)
    for sample in range(len(out)):
        bits = hashes * shift(0x9E3779B97F4A7C15 * (2 * sample + 1) % 2 ** 64)
        r, offset = steps[bits >> shift(48)], (bits >> shift(16) & low).astype(np.float32) * np.float32(2.0 ** -16)
        t = np.floor(log_weight / r + offset)
        rank = (logs[bits >> shift(32) & low] - r * (t - offset + 1)).view(np.uint32)
        rank = np.where(rank >> np.uint32(31), ~rank, rank | np.uint32(1 << 31)).astype(np.uint64)
        drawn = (hashes + t.astype(np.int64).astype(np.uint64) * shift(0xC2B2AE3D27D4EB4F)) >> shift(32)
        out[sample] = np.minimum.reduceat(rank << shift(32) | drawn, starts) & shift(0xFFFFFFFF)
    return out


def signatures(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc, content, bands`` for each text with words; ``content`` is equal
    exactly when all shingles and their counts are."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in by_size(texts):
                found = list(shingles(texts[part]))
                own = [i for i, (hashes, _) in enumerate(found) if len(hashes)]
                if not own:
                    continue
                hashes, counts = (np.concatenate([found[i][column] for i in own]) for column in (0, 1))
                starts = np.cumsum([0, *(len(found[i][0]) for i in own)])[:-1]
                samples = weighted_samples(hashes, (counts * idf[frequency_bucket(hashes)]).astype(np.float32), starts)
                bands = np.zeros((BANDS, len(own)), np.uint64)
                for row in range(BAND_SAMPLES):
                    bands = mix(bands + samples[row::BAND_SAMPLES] + np.arange(BANDS, dtype=np.uint64)[:, None])
                content = [np.add.reduceat(mix(hashes + counts.astype(np.uint64) * np.uint64(salt)), starts) for salt in (3, 0x51ED27)]
                yield pd.DataFrame({"doc": batch["doc"].iloc[part].iloc[own].array, "content": [f"{a:016x}{b:016x}" for a, b in zip(*content)],
                                    "bands": list(bands.T.astype(np.int64))})
    return rows.mapInPandas(sign, SIGNATURE)


def shared_buckets(distinct: DataFrame) -> DataFrame:
    """``bucket, doc, order, n`` for the buckets that hold several documents."""
    bucket = distinct.select("doc", F.explode("bands").alias("bucket"), F.xxhash64("bands").alias("order"))
    shared = bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return bucket.join(shared, "bucket").checkpoint()


def candidates(held: DataFrame) -> DataFrame:
    """Pairs ``a, b`` to verify first, a few for each document and band."""
    small = held.where(F.col("n") <= SMALL_BUCKET).select("bucket", "doc")
    in_small = small.join(small.withColumnRenamed("doc", "other"), "bucket").select("doc", "other")
    known = held.groupBy("doc").agg(F.sum("n").alias("links"))
    held = held.where(F.col("n") > SMALL_BUCKET)
    ranked = held.join(known, "doc").select("bucket", "doc", "order", F.struct("links", "doc").alias("standing"))
    leaders = ranked.groupBy("bucket").agg(F.max("standing").alias("leader"))
    to_leader = ranked.join(leaders, "bucket").select("doc", F.col("leader.doc").alias("other"))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = pd.DataFrame(columns=["bucket", "doc"], dtype="int64")
        for batch in batches:
            rows = pd.concat([last, batch[["bucket", "doc"]]], ignore_index=True)
            for back in (1, 2):
                same = (rows["bucket"] == rows["bucket"].shift(back)).to_numpy()
                yield pd.DataFrame({"doc": rows["doc"].to_numpy()[same], "other": rows["doc"].to_numpy()[np.flatnonzero(same) - back]})
            last = rows.tail(2)
    partitions = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    beside = (held.select("bucket", "doc", "order").repartitionByRange(partitions, "bucket", "order", "doc")
              .sortWithinPartitions("bucket", "order", "doc").mapInPandas(neighbours, "doc long, other long"))
    return (to_leader.unionByName(beside).unionByName(in_small).where("doc <> other")
            .select(F.greatest("doc", "other").alias("a"), F.least("doc", "other").alias("b")).distinct())


def divided_buckets(held: DataFrame, components: DataFrame) -> DataFrame:
    """``doc, component, apart`` for the documents of buckets that hold several
    groups; ``apart`` are those outside the largest group of such a bucket.  In
    small buckets all pairs have been compared."""
    placed = (held.where(F.col("n") > SMALL_BUCKET).join(components, F.col("doc") == F.col("node"), "left")
              .select("bucket", "doc", F.coalesce("component", "doc").alias("component")))
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("bucket", F.col("largest.component").alias("largest")))
    return placed.join(largest, "bucket").groupBy("doc", "component").agg(F.max(F.col("component") != F.col("largest")).alias("apart"))


def rare_shingles(texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``doc, apart, shingle, rest, total, early``: the shingles by which the
    documents of ``texts`` can be found.

    With shingles in one order, rarest first, the weight that two documents
    share is at most what either has from their first common shingle on
    (``rest``).  That shingle so lies in the first ``1 - t`` of the weight of
    both, and in the first ``(1 - t) / (1 + t)`` of the lighter one (``early``),
    for a threshold ``t``."""
    frequency = document_frequencies(texts)[:-1]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, apart, (hashes, counts) in zip(batch["doc"], batch["apart"], shingles(batch["text"].tolist())):
                bucket = frequency_bucket(hashes)
                order = np.lexsort((hashes, frequency[bucket]))
                weights = (counts * idf[bucket].astype(float))[order]
                total = weights.sum()
                before = np.cumsum(weights) - weights
                first = before <= (1 - threshold + 1e-6) * total
                yield pd.DataFrame({"doc": doc, "apart": apart, "shingle": hashes[order][first].view(np.int64),
                                    "rest": total - before[first], "total": total,
                                    "early": before[first] <= ((1 - threshold) / (1 + threshold) + 1e-6) * total})
    return texts.mapInPandas(rarest, "doc long, apart boolean, shingle long, rest double, total double, early boolean").checkpoint()


def in_groups(found: DataFrame, components: DataFrame) -> DataFrame:
    return found.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def links_by_rare_shingles(found: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of different groups that have a shingle of ``found`` in
    common and may reach the threshold, if one of them is ``apart``."""
    least = threshold / (1 + threshold) - 1e-6

    def meeting(one: DataFrame, other: DataFrame) -> DataFrame:
        reachable = F.expr("one.shingle = other.shingle AND one.component <> other.component "
                           f"AND least(one.rest, other.rest) >= {least} * (one.total + other.total)")
        return (one.alias("one").join(other.alias("other"), reachable)
                .select(F.greatest("one.doc", "other.doc").alias("a"), F.least("one.doc", "other.doc").alias("b")))
    apart = found.where("apart")
    return meeting(apart.where("early"), found).unionByName(meeting(apart.where("NOT early"), found.where("early")))


def differences(members: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """For ``doc, hub, apart, component, home``: how each document differs from its hub.

    A document lacks some weight of the hub and has some of its own.  With
    ``s = t / (1 + t)``, two documents reach the threshold ``t`` exactly if their
    differences have in common at least the sum of both ``distance`` less the
    hub's ``reach``, where ``distance`` is ``1 - s`` of the weight lacked and ``s``
    of the own.  A document is similar to the hub itself if its distance is
    within reach.  So one that is not (``far``) is similar to no other unless
    they differ from the hub in the same way.

    One row per difference (``change``) that can be the first one in common,
    with the weight from it on (``rest``), and one without ``change`` per document."""
    share = threshold / (1 + threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hubs = batch.drop_duplicates("hub")
            known = dict(zip(hubs["hub"], shingles(hubs["hub_text"].tolist())))
            for row, (hashes, counts) in zip(batch.itertuples(), shingles(batch["text"].tolist())):
                hub_hashes, hub_counts = known[row.hub]
                every = np.union1d(hashes, hub_hashes)
                more = np.zeros(len(every), np.int64)
                more[np.searchsorted(every, hashes)] += counts
                more[np.searchsorted(every, hub_hashes)] -= hub_counts
                # Own shingles come first: they are rarer than what a document lacks.
                order = np.argsort(more < 0, kind="stable")
                order = order[more[order] != 0]
                own, weights = more[order] > 0, np.abs(more[order]) * idf[frequency_bucket(every[order])].astype(float)
                reach = (1 - 2 * share) * float(hub_counts @ idf[frequency_bucket(hub_hashes)].astype(float))
                distance = float(weights @ np.where(own, share, 1 - share))
                slack = 1e-6 * (reach + distance)
                far = distance > reach - slack
                rest = np.cumsum(weights[::-1])[::-1]
                first = rest >= distance - (reach if far else 0) - slack
                changes = mix(every[order][first] + own[first]).view(np.int64)
                yield pd.DataFrame({"doc": row.doc, "hub": row.hub, "apart": row.apart, "component": row.component, "home": row.home,
                                    "change": pd.array([None, *changes], "Int64"), "rest": [0.0, *rest[first]],
                                    "distance": distance, "reach": reach, "far": far})
    hubs = (members.select(F.col("hub").alias("doc")).distinct().join(texts, "doc")
            .select(F.col("doc").alias("hub"), F.col("text").alias("hub_text")).checkpoint())
    return members.join(texts.select("doc", "text"), "doc").join(hubs, "hub").mapInPandas(
        compare, "doc long, hub long, apart boolean, component long, home boolean, change long, rest double, distance double, reach double, far boolean").checkpoint()


def links_around_hubs(members: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of different groups that share a hub and may reach the
    threshold, if one of them is ``apart``.  ``home`` are those in the hub's group."""
    changed = differences(members, texts, idf, threshold)
    to_hub = changed.where("change IS NULL AND NOT home AND distance <= reach * (1 + 1e-5)").select("doc", F.col("hub").alias("other"))
    # Documents similar to the hub are in its group, so one of a pair is far from it.
    reachable = F.expr("one.hub = other.hub AND one.change = other.change AND one.component <> other.component AND (one.apart OR other.apart) "
                       "AND (one.doc < other.doc OR NOT other.far) "
                       "AND least(one.rest, other.rest) >= one.distance + other.distance - one.reach - 1e-5 * (one.distance + one.reach)")
    between = changed.where("far").alias("one").join(changed.alias("other"), reachable).select("one.doc", F.col("other.doc").alias("other"))
    return to_hub.unionByName(between).select(F.greatest("doc", "other").alias("a"), F.least("doc", "other").alias("b"))


def links_between_groups(found: DataFrame, links: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Pairs ``a, b`` to verify, among them a way to link any two groups with
    documents that reach the threshold, one of them ``apart``.

    Documents meet by the rare shingles they share.  Where many share one, as
    near copies of one text do, each is compared with the best connected of them,
    the hub, and then only with those that differ from the hub in the same way."""
    known = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count(F.lit(1)).alias("links"))
    standing = F.struct(F.coalesce("links", F.lit(0)).alias("links"), (-F.col("total")).alias("lightness"), "doc", "component")
    lists = (found.join(known, "doc", "left").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.max(standing).alias("hub"))
             .where("n > 1").select("shingle", "n", F.col("hub.doc").alias("hub"), F.col("hub.component").alias("hub_component")))
    met = found.join(lists, "shingle").checkpoint()
    members = met.where(F.col("n") > SHORT_LIST).select("doc", "hub", "apart", "component", F.expr("component = hub_component").alias("home")).distinct()
    return (links_by_rare_shingles(met.where(F.col("n") <= SHORT_LIST), threshold)
            .unionByName(links_around_hubs(members, texts, idf, threshold)).distinct())


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sets."""
    _, own, other = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    total = sum(float(counts @ idf[frequency_bucket(hashes)]) for hashes, counts in (a, b))
    shared = float(np.minimum(a[1][own], b[1][other]) @ idf[frequency_bucket(a[0][own])])
    return shared / (total - shared) if total else 0.0


def verified(pairs: DataFrame, rows: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs that reach the threshold."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[int, tuple] = {}
            for side in ("a", "b"):
                new = batch.drop_duplicates(side)
                new = new[~new[side].isin(known)]
                known.update(zip(new[side], shingles(new[f"text_{side}"].tolist())))
            keep = [similarity(known[a], known[b], idf) >= threshold for a, b in zip(batch["a"], batch["b"])]
            yield batch.loc[keep, ["a", "b"]]
    with_a = pairs.join(rows.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(rows.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.mapInPandas(check, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``key, group_id, links``: every document with the smallest key of its
    group and the number of verified links of its text to different texts.  Only
    as many links are verified as it takes to find the groups.

    Groups are joined by links of at least ``threshold``, and by equal texts.
    Null texts and texts without words belong to no other.  Repeated rows of a
    key give one row.  ``key`` must be a whole number."""
    scratch_root(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    idf = inverse_frequencies(rows)
    signed = signatures(rows, idf).checkpoint()
    first = signed.groupBy("content").agg(F.min_by("bands", "doc").alias("bands"), F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"))
    first = first.checkpoint()
    held = shared_buckets(first.select("doc", "bands"))
    links = verified(candidates(held), rows, idf, threshold).distinct().checkpoint()
    components = connected_components(links)
    divided = divided_buckets(held, components).checkpoint()
    if not divided.isEmpty():
        texts = rows.join(divided, "doc").groupBy("doc", "apart").agg(F.max("text").alias("text")).checkpoint()
        found = in_groups(rare_shingles(texts, idf, threshold), components)
        further = verified(links_between_groups(found, links, texts, idf, threshold), texts, idf, threshold).checkpoint()
        links = links.unionByName(further).distinct().checkpoint()
        components = with_links(components, further)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    texts = (first.join(components.join(degree, "node"), F.col("doc") == F.col("node"), "left")
             .select("content", F.coalesce("component", "doc").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")))
    members = signed.select("doc", "content").join(texts, "content").groupBy("doc").agg(F.min("group_id").alias("group_id"), F.max("links").alias("links"))
    return (rows.select("doc").distinct().join(members, "doc", "left")
            .select(F.col("doc").alias(key), F.coalesce("group_id", "doc").alias("group_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links")))
