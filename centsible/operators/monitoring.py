"""Feed-quality monitors: rejects, broker lag and the fate of every row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cents, local_date
from ..sources import feed
from .categorise import Lookup, fits
from .quality import reject_reason, rejected_transactions

UNDECODABLE = "undecodable"
REJECTED = "rejected"
SECONDS_PER_HOUR = 3600


def reject_summary(txns: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected landed rows and quarantined transaction messages per UTC day
    and reason."""
    landed = rejected_transactions(txns).select(
        F.lit("card_txns").alias("source"), local_date("ts").alias("day"), "reason")
    quarantined = feed.decode_transactions(messages).quarantine.select(
        F.lit("txn_feed").alias("source"), local_date("timestamp").alias("day"),
        F.lit(UNDECODABLE).alias("reason"))
    return (landed.unionByName(quarantined)
            .groupBy("source", "day", "reason").agg(F.count(F.lit(1)).alias("rejected")))


def feed_lag_by_day(messages: DataFrame) -> DataFrame:
    """How late decoded transaction messages reach the broker, per UTC day."""
    rows = feed.decode_transactions(messages, keep_broker_time=True).rows
    lag = ((F.unix_micros("timestamp") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return (rows.select(local_date("timestamp").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_seconds"),
                 F.sum(F.when(F.col("lag") > SECONDS_PER_HOUR, 1).otherwise(0)).cast("long").alias("over_hour"),
                 F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("future")))


def transaction_outcomes(txns: DataFrame, directory: DataFrame, budgets: DataFrame, directory_lookup: Lookup,
                         budget_lookup: Lookup) -> DataFrame:
    """What became of every landed row, per UTC day: ``copy``, ``rejected``,
    ``unknown_merchant``, ``unbudgeted`` or ``compared``, with exact amounts.

    Rows are summed per customer, category and day before the budget lookup."""
    what = ["seq", "customer_id", "merchant_code", "day", "rejected", "amount"]
    rows = (txns.select("seq", "customer_id", "merchant_code", local_date("ts").alias("day"),
                        reject_reason().isNotNull().alias("rejected"), cents("amount").alias("amount"))
            .groupBy(*what).agg((F.count(F.lit(1)) - 1).alias("copies")))
    entries = directory.select("merchant_code", "category", fits().alias("storable"))
    state = (F.when(F.col("rejected"), REJECTED).when(F.col("storable").isNull(), "unknown_merchant")
             .when(~F.col("storable"), REJECTED))
    pair = ["customer_id", "category"]
    sums = (rows.join(directory_lookup(entries), "merchant_code", "left").withColumn("state", state)
            .groupBy(*pair, "day", "state")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"), F.sum("copies").alias("copies"))
            .join(budget_lookup(budgets.select(*pair, F.lit("compared").alias("budgeted"))), pair, "left"))
    outcome = F.coalesce("state", "budgeted", F.lit("unbudgeted"))
    both = F.array(F.struct(outcome.alias("outcome"), F.col("rows").alias("n"),
                            F.when(outcome != REJECTED, F.col("amount")).alias("amount")),
                   F.struct(F.lit("copy").alias("outcome"), F.col("copies").alias("n"),
                            F.lit(None).cast("decimal(25,2)").alias("amount")))
    return (sums.select("day", F.inline(both)).where(F.col("n") > 0)
            .groupBy("day", "outcome")
            .agg(F.sum("n").alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("amount")))
