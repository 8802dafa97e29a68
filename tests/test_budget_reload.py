"""The live job takes up edits of the baseline budgets between two batches."""

from pyspark.sql import functions as F

from centsible.streaming import tracker

from . import golden


def test_edited_budgets_hold_from_the_next_batch(spark, tmp_path):
    tables = golden.tables(spark)
    budgets = {("00000001", "food"): 500.0, ("00000002", "food"): 600.0}
    handler = tracker.SpendTracker(
        str(tmp_path), tables.directory, tables.budgets.limit(0), golden.AS_OF, created_at="2025-01-01",
        reread_budgets=lambda: spark.createDataFrame([(*pair, amount) for pair, amount in budgets.items()], "customer_id string, category string, monthly_budget double"))

    def batch(first, last, batch_id):
        rows = tables.transactions.where(F.col("seq").between(first, last)).withColumn("kind", F.lit(tracker.TXN))
        updates = tables.directory_updates.unionByName(tables.budget_updates, allowMissingColumns=True).withColumn("kind", F.lit("none"))
        handler(rows.unionByName(updates, allowMissingColumns=True), batch_id)
        return {(r.customer_id, r.category, r.month): r.actual_monthly_budget for r in tracker.comparisons(spark, str(tmp_path)).collect()}

    assert batch(1, 5, 0) == {("00000001", "food", 2): 500, ("00000002", "food", 4): 600}
    budgets |= {("00000001", "food"): 50.0, ("00000002", "food"): 60.0, ("00000001", "rent"): 70.005}
    after = {("00000001", "food", 2): 500, ("00000002", "food", 4): 60, ("00000001", "rent", 4): 70.005}
    assert batch(6, 8, 1) == after
    assert batch(6, 8, 1) == after
