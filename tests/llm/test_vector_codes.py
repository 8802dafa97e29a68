import numpy as np
from pyspark.sql import functions as F

from centsible.llm import vector_codes, vectors


def brute(rows, parts, entries, rounds):
    ids = sorted(rows)
    values = np.array([rows[i] for i in ids]).reshape(len(ids), parts, -1)
    books = [values[:entries, p].tolist() for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), n) for n, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for part in values[:, p].tolist():
                own.setdefault(nearest(part, book)[1], []).append(part)
            books[p] = [[sum(x) // len(x) for x in zip(*own[n])] if n in own else entry for n, entry in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(v.tolist(), books)] for i, v in zip(ids, values)}
    return {i: ("".join(f"{n:02x}" for _, n in own), sum(d for d, _ in own)) for i, own in found.items()}, books


def test_codes_equal_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(vector_codes, "RUN_LEAVES", 7)
    rng = np.random.default_rng(6)
    rows = {int(i): rng.integers(-6, 6, 12).tolist() for i in rng.permutation(300)} | {300 + i: [1, 2, 3, 4] * 3 for i in range(60)}
    label = lambda i: None if i % 5 == 0 else i % 5
    table = spark.createDataFrame([(i, label(i), v) for i, v in rows.items()], "id long, label int, vector array<long>").repartition(5)
    expected, books = brute(rows, 4, 9, 2)
    errors = {}
    for i, (_, error) in expected.items():
        errors[label(i)] = errors.get(label(i), 0) + error
    fingerprint = vector_codes.fingerprint(np.array(books))
    for everywhere in (100_000, 0):
        monkeypatch.setattr(vector_codes, "LABELS_EVERYWHERE", everywhere)
        got = vector_codes.compress(table.withColumn("error", F.lit(0)).withColumn("of", F.lit(1)), parts=4, entries=9)
        assert {r.id: tuple(r)[1:] for r in got.collect()} == {i: (*own, errors[label(i)], fingerprint) for i, own in expected.items()}


def test_few_repeated_and_no_vectors(spark, corpus):
    table = spark.createDataFrame([(1, 0, [5, 5]), (1, 0, [5, 5]), (2, 0, [9, 1])], "id long, label int, vector array<long>")
    assert sorted((r.id, r.error) for r in vector_codes.compress(table, parts=2).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert vector_codes.compress(table.limit(0), parts=2).count() == 0


def test_only_vectors_that_can_be_compared_take_part(spark):
    rows = [(3, [0.5, -0.001]), (4, None), (5, [1.0, None]), (6, [float("nan"), 0.0]), (7, [1.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    assert [tuple(r) for r in vectors.whole_vectors(table, "id", "v", label=F.lit(1)).collect()] == [(3, [128, -1], 1)]
    assert vectors.whole_vectors(table.limit(0), "id", "v").count() == 0
