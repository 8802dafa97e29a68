"""Forward-looking and unusual-spend views built on comparisons and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, days_in_month
from ..schemas import MONTH_KEY

PAIR = ["customer_id", "category"]

# A transaction is flagged when its amount lies this many standard deviations
# from the pair's mean, given at least MIN_HISTORY transactions of the pair.
ANOMALY_Z = 3.0
MIN_HISTORY = 5
# Full months with spend that a budget suggestion looks back on, and the share of
# them that must exceed a budget for it to count as persistently missed.
SUGGESTION_MONTHS = 6
MISSED_SHARE = 0.5


def month_end_forecast(totals: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """Project each pair's spend in the month of ``as_of`` to month end at its
    daily rate so far, and compare it with the full monthly budget.

    ``totals`` must hold spend up to ``as_of`` only; every day up to then
    counts as elapsed, whether or not it saw a purchase."""
    today = as_date(as_of)
    current = totals.where((F.col("month") == F.month(today)) & (F.col("year") == F.year(today)))
    elapsed = F.dayofmonth(today)
    length = days_in_month(today)
    spent = F.col("spent_amount").cast("double")
    projected = spent / elapsed.cast("double") * length.cast("double")
    return (current.join(budgets.select(*PAIR, "monthly_budget"), PAIR)
            .select(*PAIR, spent.alias("spent_to_date"), elapsed.alias("days_elapsed"),
                    length.alias("days_in_month"), projected.alias("projected_spend"),
                    F.col("monthly_budget").cast("double").alias("monthly_budget"),
                    (projected - F.col("monthly_budget")).alias("projected_overspend"),
                    (projected > F.col("monthly_budget")).alias("will_overspend")))


def anomaly_scores(categorised: DataFrame, lookup=None) -> DataFrame:
    """z-score of each row's amount within its customer and category."""
    amount = F.col("amount").cast("double")
    stats = (categorised.groupBy(*PAIR)
             .agg(F.count(F.lit(1)).alias("history"), F.avg(amount).alias("mean_amount"),
                  F.stddev_samp(amount).alias("stddev_amount")))
    z = F.when(F.col("stddev_amount") > 0, (amount - F.col("mean_amount")) / F.col("stddev_amount"))
    return (categorised.join(lookup(stats) if lookup else stats, PAIR)
            .select("seq", "transaction_id", *PAIR, amount.alias("amount"), "history", "mean_amount",
                    "stddev_amount", z.alias("z_score"),
                    ((F.col("history") >= MIN_HISTORY) & (F.abs(z) > ANOMALY_Z)).alias("is_anomaly")))


def budget_suggestions(totals: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """A monthly budget per pair, the 75th percentile of its spend in the latest
    full months before that of ``as_of``, rounded up to 10; for pairs with no
    budget or with one that at least half of those months exceeded.  Such a
    pair's suggestion is never below the budget it missed."""
    this_month = F.trunc(as_date(as_of), "month")
    recent = Window.partitionBy(*PAIR).orderBy(F.col("year").desc(), F.col("month").desc())
    current = budgets.select(*PAIR, F.col("monthly_budget").cast("double").alias("current_budget"))
    months = (totals.where(F.make_date("year", "month", F.lit(1)) < this_month)
              .withColumn("n", F.row_number().over(recent)).where(F.col("n") <= SUGGESTION_MONTHS)
              .select(*PAIR, F.col("spent_amount").cast("double").alias("spent")).join(current, PAIR, "left"))
    missed = F.when(F.col("spent") > F.col("current_budget"), 1.0).otherwise(0.0)
    pairs = (months.groupBy(*PAIR, "current_budget")
             .agg(F.count(F.lit(1)).alias("months_observed"), F.percentile_approx("spent", 0.75, 10_000).alias("p75"),
                  F.avg(missed).alias("missed_share")))
    reason = (F.when(F.col("current_budget").isNull(), F.lit("no_budget"))
              .when(F.col("missed_share") >= MISSED_SHARE, F.lit("often_overspent")))
    suggested = (F.ceil(F.greatest(F.col("p75"), F.lit(0.0)) / 10) * 10).cast("double")
    return (pairs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*PAIR, "current_budget", suggested.alias("suggested_budget"), "months_observed",
                    "missed_share", "reason"))
