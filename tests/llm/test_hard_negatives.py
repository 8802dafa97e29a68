import numpy as np
import pytest

from centsible.llm import hard_negatives


def brute(rows, anchors, positives, negatives, low, high):
    out = []
    for a in anchors:
        label, vector = rows[a]
        best = sorted((-int(np.dot(vector, v)), i, own) for i, (own, v) in rows.items() if i != a)
        right, wrong = ([(-s, i) for s, i, own in best if (own == label) == same] for same in (True, False))
        for score, positive in right[:positives]:
            fits = [(s, i) for s, i in wrong if low * score <= 100 * s <= high * score][:negatives]
            out += [(a, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [16_384, 15])
def test_negatives_equal_brute_force(spark, corpus, monkeypatch, at_once):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "STEP_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 50)
    rows = {i: (int(rng.integers(3)), rng.integers(-3, 6, 5).tolist()) for i in range(400)}
    rows |= {400 + i: (i % 2, [4, 1, 0, 2, 3]) for i in range(120)}  # many equal vectors of two labels
    rows |= {600: (7, [1, 1, 1, 1, 1]), 610: (8, [-5] * 5), 611: (8, [5] * 5), 620: (9, [2 ** 29] * 5), 621: (9, [2 ** 29, 1, 1, 1, 3])}
    table = spark.createDataFrame([(i, *row) for i, row in rows.items()] + [(1000, None, [1] * 5), (1010, 1, None)], "id long, label int, vector array<long>")
    got = hard_negatives.mine(table.selectExpr("*", "1 AS anchor", "2 AS score", "3 AS slot"), "id % 10 = 0", positives=4, negatives=6)
    assert sorted(map(tuple, got.collect())) == brute(rows, [i for i in rows if i % 10 == 0], 4, 6, 30, 90)


def test_repeated_and_missing_rows(spark, corpus):
    rows = [(0, 1, [2, 2]), (0, 1, [2, 2]), (1, 1, [3, 3]), (1, 1, [3, 3]), (2, 2, [1, 2]), (2, 2, [1, 2]), (3, 2, [0, 0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    got = hard_negatives.mine(table, "id = 0")
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 12, 6), (0, 1, 2, 2, 12, 6)]
    nothing = hard_negatives.mine(table.limit(0), "id = 0")
    assert nothing.columns == got.columns and nothing.count() == 0
