"""Table merges keep creation times, touch only changed partitions and are
idempotent; backfills can be repeated."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from centsible import jobs
from centsible.model import SpendModel
from centsible.plans import stages
from centsible.plans.store import TableStore
from centsible.schemas import MONTH_KEY

from . import golden


def test_merge_keeps_created_at_and_repeats_as_no_op(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    early = SpendModel(golden.tables(spark, [r for r in golden.TRANSACTIONS if r[0] < 4]), golden.AS_OF)
    store.publish(stages.COMPARISONS, early.comparison.withColumn("created_at", F.lit(t1)), 1)
    changed = stages.changed_rows(stages.read(store, stages.COMPARISONS), model.comparison,
                                  MONTH_KEY, stages.COMPARISON_VALUES, new_stamp=F.lit(t2))
    stages.upsert(store, stages.COMPARISONS, changed, 2)
    rows = {(r.customer_id, r.category, r.month, r.year): r for r in stages.read(store, stages.COMPARISONS).collect()}
    assert len(rows) == 8
    assert rows[("00000001", "entertainment", 4, 2024)].created_at == t1
    assert rows[("00000001", "entertainment", 4, 2024)].flag == "OVERSPENT"
    assert rows[("00000002", "food", 4, 2024)].created_at == t2
    stored = store.version(stages.COMPARISONS)
    again = stages.changed_rows(
        stages.read(store, stages.COMPARISONS), model.comparison, MONTH_KEY, stages.COMPARISON_VALUES,
        new_stamp=F.lit(dt.datetime(2030, 1, 1)))
    stages.upsert(store, stages.COMPARISONS, again, 3)
    assert again.count() == 0 and store.version(stages.COMPARISONS) == stored


def test_upserts_write_only_changed_rows_and_outlast_merged_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    row = lambda customer, cents: (customer, "food", cents / 100, 1.0, 1.0, "OVERSPENT", dt.datetime(2025, 1, 1), 2024, 4)
    table = lambda *rows: spark.createDataFrame(list(rows), stages.COMPARISONS_SCHEMA)
    stages.upsert(store, stages.COMPARISONS, table(*[row(str(n), 0) for n in range(50)]), 1)
    want = {str(n): 0.0 for n in range(50)}
    for version in range(2, 21):
        gone = str(version + 20)
        stages.upsert(store, stages.COMPARISONS, table(row(str(version % 5), version * 100)), version, removed=table(row(gone, 0)))
        want[str(version % 5)] = float(version)
        del want[gone]
        if store.in_force(stages.COMPARISONS)[-1]["level"] == 0:  # no older folders merged
            assert spark.read.parquet(f"{tmp_path}/{stages.COMPARISONS}/data/v={version}").count() == 2
    got = {r.customer_id: r.spent_amount for r in stages.read(TableStore(spark, str(tmp_path)), stages.COMPARISONS).collect()}
    assert got == want
    assert stages.read(store, stages.COMPARISONS, before=2).count() == 50


def test_backfill_twice_gives_the_same_tables(spark, small):
    out = tempfile.mkdtemp(prefix="backfill-")
    first = sorted(jobs.backfill_budget_comparisons(spark, small, output=out).collect())
    second = sorted(jobs.backfill_budget_comparisons(spark, small, output=out).collect())
    assert first == second
    store = TableStore(spark, out)
    assert stages.read(store, stages.CATEGORISED).count() == jobs.categorise_transactions(spark, small).count()


def test_compare_run_twice_changes_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="compare-")
    first = sorted(jobs.compare_budgets(spark, small, output=out).collect())
    m = jobs._model(spark, small)
    stages.run_compare(TableStore(spark, out), m.budgets, jobs.DEFAULT_AS_OF, "UTC")
    assert sorted(stages.read(TableStore(spark, out), stages.COMPARISONS)
                  .select(*first[0].__fields__).collect()) == first


def test_tables_without_rows_cost_no_join(spark, tmp_path):
    marks = TableStore(spark, str(tmp_path)).read(stages.PROCESSED, stages.PROCESSED_SCHEMA).select("transaction_id", "up_to_seq")
    joined = spark.range(3).withColumn("transaction_id", F.lit("a")).join(marks, "transaction_id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert [r.up_to_seq for r in joined.collect()] == [None] * 3
