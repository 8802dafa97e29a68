"""With dimensions too large to broadcast, the shuffle-join plans (including
the per-merchant pre-aggregation of the flagship) give the same results."""

import pytest

from centsible.model import SpendModel
from centsible.operators import spend
from centsible.schemas import COMPARISON_COLUMNS
from centsible.sources.tables import read_spend_tables


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shuffle_plans_equal_broadcast_plans(spark, request, which):
    folder = request.getfixturevalue(which)
    small = SpendModel(read_spend_tables(spark, folder))
    large = SpendModel(read_spend_tables(spark, folder), max_broadcast_rows=0)
    assert not large.directory_broadcastable and not large.budgets_broadcastable

    def rows(df, cols):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    assert rows(large.comparison, COMPARISON_COLUMNS) == rows(small.comparison, COMPARISON_COLUMNS)
    assert rows(large.comparison_as_of_arrival, COMPARISON_COLUMNS) == \
        rows(small.comparison_as_of_arrival, COMPARISON_COLUMNS)
    assert rows(large.categorised, large.categorised.columns) == rows(small.categorised, small.categorised.columns)
    history = ["merchant_code", "category", "merchant_name", "valid_from", "valid_to"]
    assert rows(large.directory_history, history) == rows(small.directory_history, history)
    running = spend.RUNNING_COLUMNS
    assert rows(large.running, running) == rows(small.running, running)
