"""Category suggestions reach the held-out accuracy and stay well-formed."""

from pyspark.sql import functions as F

from centsible import jobs


def test_held_out_accuracy_and_shape(spark, medium):
    predictions = jobs.predict_unknown_merchant_category(spark, medium)
    labels = jobs.categorise_transactions(spark, medium).select("seq", F.col("category").alias("label"))
    held = predictions.where("held_out").join(labels, "seq")
    total = held.count()
    assert total > 0
    assert held.where(F.col("predicted_category") == F.col("label")).count() >= 0.8 * total
    bad = predictions.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count()
    assert bad == 0
    seen = {r.category for r in labels.select(F.col("label").alias("category")).distinct().collect()}
    assert {r.predicted_category for r in predictions.select("predicted_category").distinct().collect()} <= seen
    unknown = jobs.unknown_merchant_transactions(spark, medium).where(
        F.col("transaction_desc").isNotNull() & (F.col("transaction_desc") != ""))
    assert predictions.where(~F.col("held_out")).count() == unknown.count()


def test_segments_cover_customers(spark, small):
    segments = jobs.customer_spend_segments(spark, small, k=3)
    rows = segments.collect()
    assert {r.segment for r in rows} <= {0, 1, 2}
    assert all(0 <= r.top_share <= 1 for r in rows)
    customers = jobs.categorise_transactions(spark, small).select("customer_id").distinct().count()
    assert len(rows) == customers
