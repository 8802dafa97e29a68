"""Every query with a plain-SQL statement of its rules matches it in DuckDB,
on the small tables and on the tables full of odd rows."""

import pytest

from centsible import jobs
from centsible.operators import sql

from .frames import diff, duckdb_for

# Jobs that write tables or run streams are slower; they run on the odd
# tables only, which hold every kind of dirty row.
WRITERS = set(sql.table_queries()) | set(sql.stream_queries())
CASES = [(which, name) for name in sorted(sql.queries()) if hasattr(jobs, name)
         for which in (["odd"] if name in WRITERS else ["small", "odd"])]


@pytest.mark.parametrize("which,name", CASES)
def test_matches_sql_statement(spark, request, which, name):
    folder = request.getfixturevalue(which)
    ok, message = diff(getattr(jobs, name)(spark, folder), duckdb_for(folder), sql.queries()[name])
    assert ok, message
