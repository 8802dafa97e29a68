"""Wrong spend in stored comparisons is found and put right, nothing else."""

from pyspark.sql import functions as F

from centsible.operators import insights
from centsible.plans import repair, stages
from centsible.plans.store import TableStore
from centsible.schemas import MONTH_KEY

# Made up for the test: three months with two transactions each.
ROWS = [(customer, "food", amount, f"2024-0{month}-1{n} 12:00:00", month * 10 + n)
        for customer, month, amounts in (("a", 1, ("60.10", "50.20")), ("a", 2, ("5.00", "-5.00")), ("b", 1, ("1.00", "2.00")))
        for n, amount in enumerate(amounts)]


def test_wrong_totals_are_repaired_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = (spark.createDataFrame(ROWS, "customer_id string, category string, amount string, ts string, seq long")
            .withColumn("amount", F.col("amount").cast("decimal(15,2)")).withColumn("ts", F.col("ts").cast("timestamp")).withColumn("processed", F.lit(True)))
    missing = [F.lit(None).cast("string").alias(name) for name in ("transaction_id", "merchant_code", "merchant_name", "transaction_desc", "amount_type")]
    store.publish(stages.CATEGORISED, stages._utc_partition(rows.select("*", *missing)).select(*stages.CATEGORISED_SCHEMA.fieldNames()), 1)
    # The first month lost its first transaction; the second lost two that add up to nothing.
    stored = [("a", "food", 50.20, 100.0, 200.0, "UNDERSPENT", 2024, 1), ("a", "food", 0.0, 100.0, 200.0, "UNDERSPENT", 2024, 2),
              ("b", "food", 3.0, 2.0, 4.0, "OVERSPENT", 2024, 1)]
    comparisons = spark.createDataFrame(stored, "customer_id string, category string, spent_amount double, budget double, actual_monthly_budget double, flag string, year int, month int")
    store.publish(stages.COMPARISONS, comparisons.withColumn("created_at", F.lit("2024-03-01").cast("timestamp")), 1)
    store.publish(stages.INSIGHTS, insights.customer_insights(comparisons, "2024-03-01"), 1)
    totals = stages.pending_totals(rows, "UTC").withColumn("spent_amount", F.lit(7).cast("decimal(25,2)"))
    store.publish(stages.TOTALS, totals.select(*stages.TOTALS_SCHEMA.fieldNames()), 1)

    report = repair.repair_totals(store).collect()
    assert [tuple(r) for r in report] == [("a", "food", 1, 2024, 50.20, 110.30, "UNDERSPENT", "OVERSPENT")]
    now = {tuple(r[k] for k in MONTH_KEY): r for r in stages.read(store, stages.COMPARISONS).collect()}
    assert len(now) == 3 and {r.created_at.isoformat()[:10] for r in now.values()} == {"2024-03-01"}
    assert (now["a", "food", 1, 2024].spent_amount, now["a", "food", 1, 2024].flag, now["a", "food", 1, 2024].budget) == (110.30, "OVERSPENT", 100.0)
    sentences = {(r.customer_id, r.month): r.insight_message for r in stages.read(store, stages.INSIGHTS).collect()}
    assert sentences["a", 1] == "You have overspent by 10.30 in food for JANUARY." and len(sentences) == 3
    spent = {(r.customer_id, r.month): float(r.spent_amount) for r in stages.read(store, stages.TOTALS).collect()}
    assert spent == {("a", 1): 110.30, ("a", 2): 7, ("b", 1): 7}
    assert repair.repair_totals(store).collect() == []
