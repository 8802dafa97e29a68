"""Declared outputs (content, offers, high-value insights) with a fixed
creation time match their plain-SQL statements."""

import pytest

from centsible import jobs
from centsible.operators import sql

from .frames import diff, duckdb_for

CASES = {
    "content_insights": lambda spark, folder: jobs.content_insights(spark, folder, created_at=sql.STAMP),
    "discount_offers": lambda spark, folder: jobs.discount_offers(spark, folder, created_at=sql.STAMP),
    "high_value_transaction_insights": lambda spark, folder: jobs.high_value_transaction_insights(
        spark, folder, run_date=sql.STAMP[:10]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_declared_output_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    ok, message = diff(CASES[name](spark, folder), duckdb_for(folder), sql.declared_queries()[name])
    assert ok, message
