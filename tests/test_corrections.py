"""A later arrival under the same transaction id replaces the earlier one everywhere.

All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from centsible import jobs, schemas
from centsible.model import SpendModel
from centsible.operators import categorise as cat
from centsible.operators import dimensions as dim
from centsible.operators import quality
from centsible.plans import stages
from centsible.plans.store import TableStore
from centsible.schemas import COMPARISON_COLUMNS, MONTH_KEY
from centsible.streaming import corrections, tracker

from . import golden

COLUMNS = schemas.TRANSACTIONS.fieldNames()


def _random_rows(spark, count=160):
    pick = random.Random(5).choice
    rows = [(str(pick(range(60))), pick(["00000001", "00000002", "00000099"]), pick(["M001", "M002", "M005", "M999"]), "made up",
             float(pick(range(1, 400))), pick(["DEBIT", "CREDIT"]), f"2024-0{pick('345')}-{pick(range(10, 30))} 10:00:00", seq)
            for seq in range(1, count + 1)]
    rows += [("7", None, "M001", "rejected, so it replaces nothing", 1.0, "DEBIT", "2024-03-01 10:00:00", count + 1)]
    return spark.createDataFrame(rows, [*COLUMNS]).withColumn("ts", F.to_timestamp("ts")).select(*COLUMNS)


def test_any_batches_equal_a_batch_run_over_the_counting_rows(spark, tmp_path):
    given = golden.tables(spark, budget_updates=[("00000099", "food", 300.0, 90)], directory_updates=[("misc", "Merchant One", "M001", 70)])
    txns = spark.createDataFrame(_random_rows(spark).collect(), schemas.TRANSACTIONS)
    root = str(tmp_path)
    run = corrections.CorrectedSpendTracker(root, given.directory, given.budgets, golden.AS_OF)

    def batch(low, high, updates=False):
        some = lambda df: df if updates else df.limit(0)
        return tracker.tagged(tracker.TrackerInputs(txns.where(F.col("seq").between(low, high)), some(given.directory_updates),
                                                    some(given.budget_updates), None, None))

    run(batch(1, 60, updates=True), 0)
    run(batch(111, 161), 1)
    last = batch(50, 110)  # late, and partly sent before
    run(last, 2)

    given.transactions = quality.latest_per_transaction_id(quality.accepted_transactions(txns))
    want = SpendModel(given, golden.AS_OF)
    state = lambda: (sorted(tracker.comparisons(spark, root).collect()), sorted(tracker.insight_table(spark, root).collect()))
    comparisons = sorted(tracker.comparisons(spark, root).select(*COMPARISON_COLUMNS).collect())
    assert comparisons == sorted(want.comparison_as_of_arrival.select(*COMPARISON_COLUMNS).collect())
    keys = lambda df: sorted(df.select(*MONTH_KEY).collect())
    assert keys(tracker.insight_table(spark, root)) == keys(tracker.comparisons(spark, root))
    rows = lambda df: sorted((r.seq, r.category) for r in df.collect())
    assert rows(tracker.categorised_table(spark, root)) == rows(want.categorised_as_of_arrival)
    assert stages.read(TableStore(spark, root), stages.REJECTS).count() == 1

    before = state()
    run(last, 2)
    assert state() == before


def test_emptied_month_disappears(spark, tmp_path):
    given = golden.tables(spark)
    run = corrections.CorrectedSpendTracker(str(tmp_path), given.directory, given.budgets, golden.AS_OF)
    for number, code in enumerate(["M001", "M999"]):
        row = golden.transactions(spark, [(number + 1, "00000001", code, 10.0, "DEBIT", "2024-04-01 10:00:00", "")]).withColumn("transaction_id", F.lit("same"))
        run(tracker.tagged(tracker.TrackerInputs(row, given.directory_updates, given.budget_updates, None, None)), number)
        assert tracker.comparisons(spark, str(tmp_path)).count() == tracker.insight_table(spark, str(tmp_path)).count() == 1 - number
    assert tracker.categorised_table(spark, str(tmp_path)).count() == 0


def test_odd_tables_equal_the_batch_replay(spark, odd):
    got = jobs.live_transaction_corrections(spark, odd)
    m = jobs._model(spark, odd)
    m.tables.transactions = quality.latest_per_transaction_id(m.accepted)
    want = SpendModel(m.tables, jobs.DEFAULT_AS_OF).comparison_as_of_arrival
    assert sorted(map(str, got.drop("insight_message").collect())) == sorted(map(str, want.select(*COMPARISON_COLUMNS).collect()))


def test_oversized_entries_are_looked_up_before_copies_are_removed(spark):
    given = golden.tables(spark)
    history = dim.directory_history(given.directory, given.directory_updates)
    rejects = cat.oversized_entry_rejects_as_of_arrival(quality.accepted_transactions(given.transactions), history, F.broadcast)
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
