"""Approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from centsible import jobs
from centsible.operators import sql

from .frames import duckdb_for


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_customers_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.merchant_code, r.month, r.year): r.approx_customers
           for r in jobs.approx_distinct_customers_per_merchant(spark, folder).collect()}
    exact = dict(((c, m, y), n) for c, m, y, n in duckdb_for(folder).execute(
        sql._views() + "SELECT merchant_code, month(day), year(day), count(DISTINCT customer_id) "
                       "FROM checked WHERE reason IS NULL GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 40:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.15 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_are_row_amounts_near_their_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    amounts = defaultdict(list)
    for c, m, y, a in duckdb_for(folder).execute(
            sql._views() + "SELECT category, month, year, amount::DOUBLE FROM categorised").fetchall():
        amounts[(c, m, y)].append(a)
    for r in jobs.approx_spend_quantiles_by_category(spark, folder).collect():
        xs = sorted(amounts[(r.category, r.month, r.year)])
        n = len(xs)
        assert r.txn_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert lo - 1 - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_never_overcount(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter()
    totals = Counter()
    for m, y, code, n in duckdb_for(folder).execute(
            sql._views() + "SELECT month(day), year(day), merchant_code, count(*) FROM checked "
                           "WHERE merchant_code IS NOT NULL GROUP BY ALL").fetchall():
        counts[(m, y, code)] = n
        totals[(m, y)] += n
    got = {(r.month, r.year, r.merchant_code): r.approx_count
           for r in jobs.approx_top_merchants_by_count(spark, folder).collect()}
    for key, n in counts.items():
        if n >= 0.01 * totals[key[:2]]:
            assert key in got
    per_month = Counter(k[:2] for k in got)
    assert max(per_month.values(), default=0) <= 200
    for key, approx in got.items():
        n, total = counts[key], totals[key[:2]]
        assert n - 0.005 * total <= approx <= n
        assert n >= 0.005 * total
