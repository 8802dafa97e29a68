"""Running totals split over partitions equal a per-key cumulative sum."""

import random

import pandas as pd

from centsible.operators.scan import running_totals


def test_running_totals_match_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    for _ in range(3000):
        seq += rng.randint(1, 5)
        # one key holds most rows so it spans several range partitions
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 40)}"
        rows.append((key, rng.randint(1, 3), seq, rng.randint(-5000, 5000)))
    df = spark.createDataFrame(rows, "a string, b int, seq long, cents long")
    got = running_totals(df, ["a", "b"], "seq", "cents", partitions=7).toPandas()

    pdf = pd.DataFrame(rows, columns=["a", "b", "seq", "cents"]).sort_values("seq")
    pdf["running_sum"] = pdf.groupby(["a", "b"])["cents"].cumsum()
    pdf["running_count"] = pdf.groupby(["a", "b"]).cumcount() + 1
    merged = got.merge(pdf, on=["a", "b", "seq"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["running_sum"] == merged["running_sum_want"]).all()
    assert (merged["running_count"] == merged["running_count_want"]).all()


def test_running_totals_on_empty_input(spark):
    df = spark.createDataFrame([], "a string, seq long, cents long")
    assert running_totals(df, ["a"], "seq", "cents", partitions=3).count() == 0


def test_as_of_lookup_matches_brute_force(spark):
    from centsible.operators.scan import as_of_lookup

    rng = random.Random(11)
    versions, facts = [], []
    order = 0
    for _ in range(4000):
        order += rng.randint(1, 3)
        # a hot key with many versions and rows, plus small and version-less keys
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 30)}"
        if rng.random() < 0.15:
            versions.append((key, order, f"v{order}"))
        else:
            facts.append((key, order, order * 10))
    versions += [("k3", None, "base3"), ("hot", None, "base-hot")]
    vdf = spark.createDataFrame(versions, "key string, valid_from long, value string")
    fdf = spark.createDataFrame(facts, "key string, seq long, payload long")
    got = {r.seq: (r.value, r.payload) for r in
           as_of_lookup(fdf, vdf, ["key"], "seq", ["value"], partitions=9).collect()}

    want = {}
    for key, seq, payload in facts:
        live = [(vf if vf is not None else -1, val) for k, vf, val in versions
                if k == key and (vf is None or vf <= seq)]
        if live:
            want[seq] = (max(live)[1], payload)
    assert got == want


def test_scans_keep_all_digits_beside_nulls(spark):
    from centsible.operators.scan import as_of_lookup

    rows = [("a", 1, 2 ** 60 + 1), ("a", 2, None), ("b", 3, 2 ** 60 + 3)]
    df = spark.createDataFrame(rows, "key string, seq long, note long")
    ran = running_totals(df, ["key"], "seq", "seq", partitions=1)
    assert sorted(ran.select("key", "seq", "note").collect()) == rows
    versions = spark.createDataFrame([("a", None, "x"), ("b", 3, None), ("b", 2, "y")], "key string, valid_from long, value string")
    found = as_of_lookup(df, versions, ["key"], "seq", ["value"], partitions=2)
    assert sorted(found.select("seq", "note", "value").collect()) == [(1, 2 ** 60 + 1, "x"), (2, None, "x"), (3, 2 ** 60 + 3, None)]
