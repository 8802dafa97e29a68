import numpy as np

from centsible.llm import search


def brute(vectors, queries, k):
    out = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_top_k_equals_brute_force(spark, corpus, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(400)} | {400 + i: [3, 0, 0, 1, -2, 5] for i in range(60)} | {900: [1, 2], 901: [2 ** 40, 1], 902: [2 ** 21, 3]}
    monkeypatch.setattr(search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(search, "SHARD_ROWS", 100)
    monkeypatch.setattr(search, "QUERY_ROWS", 20)
    rows = spark.createDataFrame([*vectors.items(), (1000, None)], "id long, vector array<long>")
    queries = [i for i in vectors if i % 10 == 0]
    got = search.top_k(rows, rows.where("id % 10 = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == brute(vectors, queries, 5)
    assert search.top_k(rows.limit(0), rows.limit(0)).count() == 0


def test_unusable_vectors_become_null(spark):
    rows = spark.createDataFrame([(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")])], "id int, v array<float>")
    assert [r.q for r in rows.select("id", search.quantised(rows.v).alias("q")).orderBy("id").collect()] == [[128, -1], None, None, None, None]
