"""Charges that a customer pays again and again: rent, insurance, subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, local_date

# Name, usual days between charges, days a charge may be early or late, calendar months (0: counted in days).
RHYTHMS = [("weekly", 7, 1, 0), ("fortnightly", 14, 2, 0), ("monthly", 30, 4, 1), ("quarterly", 91, 7, 3),
           ("yearly", 365, 15, 12)]
FEWEST_CHARGES = 3
# Share of charges that must keep to the rhythm and to the usual amount, and how far an amount may differ from it.
REGULAR_SHARE = 0.75
AMOUNT_TOLERANCE = 0.2


def recurring_payments(categorised: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Recurring charges per customer and merchant: rhythm, median amount, last
    and next expected date, and whether the next one is not overdue at ``as_of``.

    Debits of one day count as one charge, so what is gathered per customer and
    merchant is bounded by the days of the history, however busy the pair."""
    payer = ["customer_id", "merchant_code"]
    days = (categorised.where((F.col("amount_type") == "DEBIT") & (F.col("amount") > 0))
            .groupBy(*payer, local_date("ts", tz).alias("day"))
            .agg(F.sum("amount").cast("double").alias("amount"), F.max("category").alias("category"),
                 F.max("merchant_name").alias("merchant_name")))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(*payer).orderBy("day")))
    pairs = (days.withColumn("gap", gap).groupBy(*payer)
             .agg(F.max("category").alias("category"), F.max("merchant_name").alias("merchant_name"),
                  F.count(F.lit(1)).alias("charges"), F.median("amount").alias("usual_amount"),
                  F.max("day").alias("last_date"), F.collect_list("gap").alias("gaps"),
                  F.collect_list("amount").alias("amounts"))
             .where(F.col("charges") >= FEWEST_CHARGES))

    def share(values: str, usual, tolerance) -> F.Column:
        return F.size(F.filter(values, lambda x: F.abs(x - usual) <= tolerance)) / F.size(values)
    rhythm = F.coalesce(*[
        F.when(share("gaps", F.lit(length), F.lit(slack)) >= REGULAR_SHARE,
               F.struct(F.lit(name).alias("name"), F.lit(slack).alias("slack"),
                        (F.add_months("last_date", months) if months else F.date_add("last_date", length)).alias("next")))
        for name, length, slack, months in RHYTHMS])
    steady = share("amounts", F.col("usual_amount"), F.col("usual_amount") * AMOUNT_TOLERANCE) >= REGULAR_SHARE
    return (pairs.withColumn("rhythm", rhythm).where(F.col("rhythm").isNotNull() & steady)
            .select(*payer, "merchant_name", "category", F.col("rhythm.name").alias("rhythm"), "charges", "usual_amount",
                    "last_date", F.col("rhythm.next").alias("next_expected_date"),
                    (F.date_add("rhythm.next", F.col("rhythm.slack")) >= as_date(as_of)).alias("active")))
