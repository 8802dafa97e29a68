import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from centsible.llm import mixing


def limited_shares(sizes, limit):
    """Targets found by sharing out again and again what sources cannot give."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: n % 3 + 1 for n, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        share = rest / (sum(weight[s] for s in names if s not in full) or 1)
        target = {s: limit * sizes[s] if s in full else share * weight[s] for s in names}
        over = {s for s in names if s not in full and target[s] > limit * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture
def texts():
    rng = random.Random(5)
    sizes = {"big": 9000, "b": 900, "ç": 2000, "z": 40, None: 3000, "small": 500}
    rows = [(None, "big"), ("", "b"), (" \t\n", "nothing"), ("a b c", "z")]
    for source, words in sizes.items():
        while words > 0:
            n = min(words, rng.choice([1, 3, 40, 700]))
            rows.append((" \n ".join(f"w{len(rows)}_{i}" for i in range(n)), source))
            words -= n
    return rows


def test_sources_reach_their_targets(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", 20)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 50)
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 3)
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, source string").selectExpr(
        "*", "1 AS size", "2 AS number", "3 AS block", "4 AS key", "5 AS part")
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text, _ in texts]
    sources = Counter()
    for (_, source), n in zip(texts, size):
        sources[source] += n
    target = limited_shares(sources, 3)
    mix, found = mixing.mixture(docs.union(docs.limit(3)), block_words=8)
    own = {r.key: r for r in found.collect()}
    assert len(own) == found.count() == len(texts)
    assert all(own[i]["size"] == n and own[i].source_size == sources[s] and own[i].target == pytest.approx(target[s]) for i, ((_, s), n) in enumerate(zip(texts, size)))

    rows = mix.collect()
    taken, times = Counter(), Counter()
    for r in rows:
        taken[texts[r.key][1]] += r.words
        times.update((r.key, r.start + i) for i in range(r.words))
    assert max(times.values()) <= 3
    assert all(0 <= at < size[key] for key, at in times)
    assert all(abs(taken[s] - target[s]) <= 24 + 0.03 * target[s] for s in target)
    for source in sources:  # no block comes again before all others have
        counts = [times[i, at] for i, (_, s) in enumerate(texts) if s == source for at in range(size[i])]
        assert not counts or max(counts) - min(counts) <= 1

    again, _ = mixing.mixture(docs.repartition(7), block_words=8)
    assert sorted(again.collect()) == sorted(rows)
    slots = mixing.slot_texts(mix, docs)
    assert slots.count() == len({(r.shard, r.slot) for r in rows})
    assert slots.agg(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(taken.values())


def test_block_numbers_are_reordered_once_each(spark):
    for size in (1, 2, 7, 100):
        numbers = spark.range(size).select(mixing.shuffled(F.col("id"), F.lit(size).cast("long"), F.lit("key")).alias("n"))
        found = [r.n for r in numbers.collect()]
        assert sorted(found) == list(range(size)) and (size < 7 or found != sorted(found))


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    for some in (docs, docs.limit(0)):
        mix, found = mixing.mixture(some)
        assert mix.count() == 0
        assert [(r["size"], r.target) for r in found.collect()] == [(0, 0.0)] * some.count()
