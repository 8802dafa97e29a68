"""Merchant clusters equal connected components found by union-find."""

from centsible import jobs, schemas
from centsible.operators import clusters
from centsible.operators.components import connected_components
from centsible.sources.tables import read_spend_tables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for code, name in pairs:
        find(code)
        norm = clusters.normal_name_text(name)
        if norm in by_name:
            a, b = find(code), find(by_name[norm])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[norm] = code
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_clusters_match_union_find(spark, odd):
    t = read_spend_tables(spark, odd)
    pairs = [(r.merchant_code, r.merchant_name) for r in
             t.directory.select("merchant_code", "merchant_name").unionByName(
                 t.directory_updates.select("merchant_code", "merchant_name")).collect()]
    want = _union_find(pairs)
    got = {r.merchant_code: (r.cluster_id, r.cluster_size) for r in jobs.merchant_name_clusters(spark, odd).collect()}
    assert got == want


def test_names_link_through_normal_form_transitively(spark):
    # made-up merchants: "ＡＣＭＥ" (full-width) and "acme  store" variants
    directory = spark.createDataFrame([
        ("food", "ＡＣＭＥ Store", "M3"), ("food", "acme   store ", "M2"),
        ("misc", "Other", "M9"), ("misc", "STRASSE", "M5")], schemas.DIRECTORY)
    updates = spark.createDataFrame([("misc", "Other", "M1", 10), ("misc", "straße", "M6", 11)],
                                    schemas.DIRECTORY_UPDATES)
    got = {r.merchant_code: (r.cluster_id, r.cluster_size)
           for r in clusters.merchant_name_clusters(directory, updates).collect()}
    assert got["M3"] == got["M2"] == ("M2", 2)
    assert got["M9"] == got["M1"] == ("M1", 2)
    assert got["M5"] == got["M6"] == ("M5", 2)


def test_a_long_chain_is_one_cluster(spark):
    links = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(300)] + [("x", "x")], "a string, b string")
    assert {r.component for r in connected_components(links).collect()} == {"0000", "x"}
