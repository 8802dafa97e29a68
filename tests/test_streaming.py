"""The live tracker, batch by batch: boundaries, late data, replay, restart.

Batches are handed straight to the ``foreachBatch`` handler, exactly as the
streaming query does, so each scenario controls its batch boundaries.
"""

import os
import tempfile

from pyspark.sql import functions as F

from centsible import schemas
from centsible.model import SpendModel
from centsible.operators import quality
from centsible.plans.store import TableStore
from centsible.schemas import COMPARISON_COLUMNS
from centsible.streaming import tracker

from . import golden

ROW = {r[0]: r for r in golden.TRANSACTIONS}


def _batch(spark, txns=(), directory_updates=(), budget_updates=()):
    inputs = tracker.TrackerInputs(
        transactions=golden.transactions(spark, [ROW[s] if isinstance(s, int) else s for s in txns]),
        directory_updates=spark.createDataFrame(list(directory_updates), schemas.DIRECTORY_UPDATES),
        budget_updates=spark.createDataFrame(list(budget_updates), schemas.BUDGET_UPDATES),
        directory=None, budgets=None)
    return tracker.tagged(inputs)


def _handler(spark, root, created_at=None):
    t = golden.tables(spark)
    return tracker.SpendTracker(root, t.directory, t.budgets, golden.AS_OF, created_at=created_at)


def _comparison(spark, root, customer, category):
    rows = tracker.comparisons(spark, root).where(
        (F.col("customer_id") == customer) & (F.col("category") == category)).collect()
    return rows[0] if rows else None


def test_category_change_applies_only_to_later_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[(101, "00000001", "M001", 10.0, "DEBIT", "2024-04-01 10:00:00", "before")]), 0)
    run(_batch(spark, directory_updates=[("misc", "Merchant One", "M001", 102)]), 1)
    run(_batch(spark, txns=[(103, "00000001", "M001", 10.0, "DEBIT", "2024-04-02 10:00:00", "after")]), 2)
    cats = {r.seq: r.category for r in tracker.categorised_table(spark, root).collect()}
    assert cats == {101: "food", 103: "misc"}


def test_unknown_merchant_is_not_retried(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[7]), 0)
    run(_batch(spark, directory_updates=[("misc", "Late Merchant", "M999", 50)]), 1)
    assert tracker.categorised_table(spark, root).count() == 0


def test_late_budget_releases_waiting_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[8]), 0)
    assert _comparison(spark, root, "00000099", "food") is None
    run(_batch(spark, budget_updates=[("00000099", "food", 300.0, 20)]), 1)
    row = _comparison(spark, root, "00000099", "food")
    assert (row.spent_amount, row.budget, row.flag) == (30.0, 90.0, "UNDERSPENT")
    processed = {r.seq: r.processed for r in tracker.categorised_table(spark, root).collect()}
    assert processed == {8: True}


def test_budget_change_alone_revises_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[5]), 0)
    assert _comparison(spark, root, "00000002", "food").budget == 120.0
    run(_batch(spark, budget_updates=[("00000002", "food", 900.0, 50)]), 1)
    assert _comparison(spark, root, "00000002", "food").budget == 120.0
    run(_batch(spark, txns=[(60, "00000002", "M001", 100.0, "CREDIT", "2024-04-07 12:00:00", "after change")]), 2)
    row = _comparison(spark, root, "00000002", "food")
    assert (row.spent_amount, row.budget, row.flag) == (200.0, 210.0, "UNDERSPENT")


def test_late_row_flips_flag_and_keeps_created_at(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[3]), 0)
    first = _comparison(spark, root, "00000001", "entertainment")
    assert first.flag == "UNDERSPENT"
    run(_batch(spark, txns=[4]), 1)
    second = _comparison(spark, root, "00000001", "entertainment")
    assert second.flag == "OVERSPENT"
    assert second.created_at == first.created_at
    message = tracker.insight_table(spark, root).where(F.col("category") == "entertainment").first()
    assert message.insight_message == "You have overspent by 40.00 in entertainment for APRIL."


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[1, 2, 3]), 0)
    batch = _batch(spark, txns=[4, 5, 6, 9, 10, 11, 12])
    run(batch, 1)
    before = sorted(tracker.comparisons(spark, root).collect())
    categorised = sorted(tracker.categorised_table(spark, root).collect())
    _handler(spark, root)(batch, 1)
    assert sorted(tracker.comparisons(spark, root).collect()) == before
    assert sorted(tracker.categorised_table(spark, root).collect()) == categorised


def test_totals_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    _handler(spark, root)(_batch(spark, txns=[5]), 0)
    _handler(spark, root)(_batch(spark, txns=[6]), 1)
    assert _comparison(spark, root, "00000002", "food").spent_amount == 200.0


def test_file_stream_in_several_batches_equals_batch_replay(spark):
    folder = tempfile.mkdtemp(prefix="stream-input-")
    t = golden.tables(spark, directory_updates=[("misc", "Merchant One", "M001", 5)],
                      budget_updates=[("00000099", "food", 300.0, 9), ("00000001", "food", 100.0, 3)])
    for lo, hi in ((0, 4), (4, 8), (8, 100)):
        rng = (F.col("seq") >= lo) & (F.col("seq") < hi)
        t.transactions.where(rng).coalesce(1).write.mode("append").parquet(f"{folder}/card_txns.parquet")
        t.directory_updates.where(rng).coalesce(1).write.mode("append").parquet(f"{folder}/merchant_updates.parquet")
        t.budget_updates.where(rng).coalesce(1).write.mode("append").parquet(f"{folder}/budget_updates.parquet")
    t.directory.write.parquet(f"{folder}/merchant_directory.parquet")
    t.budgets.write.parquet(f"{folder}/budget_plans.parquet")
    root = tempfile.mkdtemp(prefix="stream-out-")
    tables = tracker.run_to_end(spark, folder, root, golden.AS_OF, max_files_per_trigger=1)
    assert len([d for d in os.listdir(f"{root}/checkpoint/commits") if not d.startswith(".")]) >= 3
    got = sorted(tracker.comparisons(spark, tables).select(*COMPARISON_COLUMNS).collect())
    want = sorted(SpendModel(t, golden.AS_OF).comparison_as_of_arrival.select(*COMPARISON_COLUMNS).collect())
    assert got == want


def test_copies_in_a_later_batch_count_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[5]), 0)
    before = _comparison(spark, root, "00000002", "food").spent_amount
    run(_batch(spark, txns=[5]), 1)
    assert _comparison(spark, root, "00000002", "food").spent_amount == before
    assert tracker.categorised_table(spark, root).count() == 1


def test_only_copied_rows_are_compared_whole(spark):
    """Invented rows: one landed twice, two different ones under one number."""
    rows = golden.transactions(spark, [ROW[1], ROW[2], ROW[2], ROW[3], (3, *ROW[4][1:])])
    for most_repeated in (10, 0):
        assert sorted(quality.without_copies(rows, most_repeated).collect()) == sorted(rows.distinct().collect())
    once = golden.transactions(spark, [ROW[1], ROW[2], ROW[3]])
    assert "Exchange" not in quality.without_copies(once, 10)._jdf.queryExecution().executedPlan().toString()


def test_batches_in_arrival_order_are_not_joined_with_stored_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    run = _handler(spark, root)
    run(_batch(spark, txns=[1, 2, 3]), 0)
    later = golden.transactions(spark, [ROW[5], ROW[6]])
    plan = run._not_stored(TableStore(spark, root), later, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
