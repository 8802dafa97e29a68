"""Stage two: month-to-date spend against the budget prorated by day.

Spend is aggregated per month key *before* the budget lookup, so the join
sees one row per (customer, category, month) instead of one per transaction,
and partial aggregation absorbs hot customers before any shuffle.  Amounts
are summed as exact decimals and only then turned into doubles, so the
partitioning can never change a total.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (as_date, budget_flag, cents, decimal_from_cents, local_date,
                                 prorated_budget, proration_day, days_in_month, to_cents, OVERSPENT)
from ..schemas import COMPARISON_COLUMNS, MONTH_KEY
from .dimensions import in_force, storable_entries
from .scan import running_totals

Lookup = Callable[[DataFrame], DataFrame]
PAIR = ["customer_id", "category"]


def _no_hint(df: DataFrame) -> DataFrame:
    return df


def with_month_key(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``day``, ``month`` and ``year`` of ``ts`` in zone ``tz``."""
    return (df.withColumn("day", local_date("ts", tz))
            .withColumn("month", F.month("day")).withColumn("year", F.year("day")))


def monthly_totals(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per month key: exact spend, rows, last seq, the date of the last-seq row
    (the proration date) and the latest date of any row."""
    return (with_month_key(categorised, tz)
            .groupBy(*MONTH_KEY)
            .agg(F.sum("amount").alias("spent_amount"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.max("seq").alias("last_seq"),
                 F.max_by("day", "seq").alias("last_day"),
                 F.max("day").alias("latest_day")))


def monthly_totals_from_transactions(accepted: DataFrame, directory: DataFrame, tz: str = "UTC",
                                     broadcastable: bool = True) -> DataFrame:
    """``monthly_totals`` of the categorised rows, computed straight from the
    accepted transactions.

    With a broadcastable directory each row is looked up map-side.  Otherwise
    rows are first aggregated per (customer, merchant, month), so the shuffle
    join meets a few rows per merchant and month instead of every
    transaction, and no hot merchant can skew it."""
    entries = storable_entries(directory).select("merchant_code", "category")
    rows = accepted.select("customer_id", "merchant_code", "ts", "seq", cents("amount").alias("amount"))
    if broadcastable:
        return monthly_totals(rows.join(F.broadcast(entries), "merchant_code"), tz)
    part = ["customer_id", "merchant_code", "month", "year"]
    pre = (with_month_key(rows, tz).groupBy(*part)
           .agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"), F.max("seq").alias("q"),
                F.max_by("day", "seq").alias("d"), F.max("day").alias("m")))
    return (pre.join(entries, "merchant_code")
            .groupBy(*MONTH_KEY)
            .agg(F.sum("s").cast("decimal(25,2)").alias("spent_amount"), F.sum("n").alias("txn_count"),
                 F.max("q").alias("last_seq"), F.max_by("d", "q").alias("last_day"),
                 F.max("m").alias("latest_day")))


def monthly_spend(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    """Total categorised spend per month key, budgeted or not."""
    return monthly_totals(categorised, tz).select(*MONTH_KEY, "spent_amount", "txn_count", "last_seq")


def compare(totals: DataFrame, budgets: DataFrame, as_of, lookup: Lookup = _no_hint) -> DataFrame:
    """Budget comparison per month key having an effective budget.

    ``totals`` comes from ``monthly_totals``; the proration date is the date
    of the key's last-arrived row."""
    joined = totals.join(lookup(budgets.select(*PAIR, "monthly_budget")), PAIR)
    return _comparison_columns(joined, as_of)


def flagged_totals(totals: DataFrame, budgets: DataFrame, as_of, lookup: Lookup = _no_hint) -> DataFrame:
    """All totals with the ``flag`` of their comparison; without a budget none is OVERSPENT."""
    joined = totals.join(lookup(budgets.select(*PAIR, "monthly_budget")), PAIR, "left")
    return joined.withColumn("flag", budget_flag(F.col("spent_amount").cast("double"), prorated_budget("monthly_budget", "last_day", as_of)))


def _comparison_columns(joined: DataFrame, as_of) -> DataFrame:
    spent = F.col("spent_amount").cast("double")
    budget = prorated_budget("monthly_budget", "last_day", as_of)
    return joined.select(*MONTH_KEY, spent.alias("spent_amount"), budget.alias("budget"),
                         F.col("monthly_budget").cast("double").alias("actual_monthly_budget"),
                         budget_flag(spent, budget).alias("flag"))


def monthly_budget_comparison(categorised: DataFrame, budgets: DataFrame, as_of, tz: str = "UTC",
                              lookup: Lookup = _no_hint) -> DataFrame:
    return compare(monthly_totals(categorised, tz), budgets, as_of, lookup)


def comparisons_as_of_arrival(categorised: DataFrame, budget_versions: DataFrame, as_of,
                              tz: str = "UTC", lookup: Lookup = _no_hint) -> DataFrame:
    """Comparisons with the budget in force at each key's last arrival.

    ``budget_versions`` is ``budget_history(..., with_release=True)``: a pair
    with no baseline is released back to the start by its first update."""
    return compare_as_of(monthly_totals(categorised, tz), budget_versions, as_of, lookup)


def compare_as_of(totals: DataFrame, budget_versions: DataFrame, as_of, lookup: Lookup = _no_hint) -> DataFrame:
    versions = budget_versions.select(*PAIR, "monthly_budget", F.col("starts_at").alias("_from"),
                                      F.col("valid_to").alias("_to"))
    joined = (totals.join(lookup(versions), PAIR)
              .where(in_force(F.col("last_seq"), F.col("_from"), F.col("_to"))))
    return _comparison_columns(joined, as_of)


def running_budget_comparison(categorised: DataFrame, budgets: DataFrame, as_of, tz: str = "UTC",
                              lookup: Lookup = _no_hint) -> DataFrame:
    """The comparison as it stood after each budgeted categorised row.

    Running sums come from ``running_totals``, which splits hot month keys
    over several tasks instead of a per-key window."""
    rows = (with_month_key(categorised.join(lookup(budgets.select(*PAIR, "monthly_budget")), PAIR), tz)
            .select("transaction_id", "seq", *MONTH_KEY, "day", "monthly_budget",
                    to_cents("amount").alias("_cents")))
    ran = running_totals(rows, MONTH_KEY, "seq", "_cents")
    spent = decimal_from_cents("running_sum").cast("double")
    budget = prorated_budget("monthly_budget", "day", as_of)
    return ran.select("transaction_id", "seq", *MONTH_KEY, spent.alias("spent_amount"),
                      budget.alias("budget"),
                      F.col("monthly_budget").cast("double").alias("actual_monthly_budget"),
                      budget_flag(spent, budget).alias("flag"),
                      F.col("running_count").alias("position"),
                      (F.col("_cents") / F.lit(100.0)).alias("own_amount"))


RUNNING_COLUMNS = ["transaction_id", "seq"] + COMPARISON_COLUMNS


def flag_flip_counts(running: DataFrame) -> DataFrame:
    """Rows, flag changes between consecutive rows, first and last flag per key.

    The predecessor of each row is found by an equi-join on
    (key, position - 1), which is unique per row, so no key is gathered into
    one task."""
    cur = running.select(*MONTH_KEY, "position", "flag")
    prev = running.select(*MONTH_KEY, (F.col("position") + 1).alias("position"),
                          F.col("flag").alias("prev_flag"))
    paired = cur.join(prev, MONTH_KEY + ["position"], "left")
    return (paired.groupBy(*MONTH_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("prev_flag").isNotNull() & (F.col("prev_flag") != F.col("flag")), 1)
                       .otherwise(0)).cast("long").alias("flips"),
                 F.min_by("flag", "position").alias("first_flag"),
                 F.max_by("flag", "position").alias("last_flag")))


def overspent_in_month(comparison: DataFrame, as_of) -> DataFrame:
    today = as_date(as_of)
    return (comparison.where((F.col("month") == F.month(today)) & (F.col("year") == F.year(today))
                             & (F.col("flag") == OVERSPENT))
            .select("customer_id", "category", "spent_amount", "budget",
                    (F.col("spent_amount") - F.col("budget")).alias("overspent_by")))


def proration_day_drift(totals: DataFrame, budgets: DataFrame, as_of, lookup: Lookup = _no_hint) -> DataFrame:
    """Comparisons prorated by a late row's date rather than the latest date."""
    joined = (totals.join(lookup(budgets.select(*PAIR, "monthly_budget")), PAIR)
              .where(F.col("last_day") < F.col("latest_day")))
    spent = F.col("spent_amount").cast("double")
    at_latest = prorated_budget("monthly_budget", "latest_day", as_of)
    return joined.select(*MONTH_KEY, F.dayofmonth("last_day").alias("proration_day"),
                         F.dayofmonth("latest_day").alias("latest_day"),
                         budget_flag(spent, prorated_budget("monthly_budget", "last_day", as_of)).alias("flag"),
                         budget_flag(spent, at_latest).alias("flag_if_latest"))


def budget_utilisation(comparison: DataFrame) -> DataFrame:
    def share(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))
    return comparison.select(*MONTH_KEY,
                             share("spent_amount", "actual_monthly_budget").alias("utilisation"),
                             share("spent_amount", "budget").alias("prorated_utilisation"))


def overspend_streaks(comparison: DataFrame) -> DataFrame:
    """Longest and latest run of consecutive OVERSPENT months per pair.

    Windows here are per customer and category over month rows, at most one
    row per calendar month, so their size is bounded by the history length."""
    idx = (F.col("year") * 12 + F.col("month") - 1).alias("m")
    rows = comparison.select(*PAIR, idx, "flag")
    over = rows.where(F.col("flag") == OVERSPENT)
    by_pair = Window.partitionBy(*PAIR).orderBy("m")
    runs = (over.withColumn("grp", F.col("m") - F.row_number().over(by_pair))
            .groupBy(*PAIR, "grp")
            .agg(F.count(F.lit(1)).cast("int").alias("len"), F.min("m").alias("start"),
                 F.max("m").alias("end")))
    longest = (runs.groupBy(*PAIR)
               .agg(F.max(F.struct("len", (-F.col("start")).alias("neg_start"))).alias("best"))
               .select(*PAIR, F.col("best.len").alias("longest_run"),
                       (-F.col("best.neg_start")).alias("start_m")))
    latest = rows.groupBy(*PAIR).agg(F.max("m").alias("last_m"))
    latest_run = (latest.join(runs, PAIR, "left")
                  .where(F.col("end").isNull() | (F.col("end") == F.col("last_m")))
                  .groupBy(*PAIR).agg(F.max(F.coalesce("len", F.lit(0))).cast("int").alias("latest_run")))
    start = F.make_date(F.floor(F.col("start_m") / 12).cast("int"), (F.col("start_m") % 12 + 1).cast("int"),
                        F.lit(1))
    return (longest.join(latest_run, PAIR, "left")
            .select(*PAIR, "longest_run", start.alias("longest_start"),
                    F.coalesce("latest_run", F.lit(0)).alias("latest_run")))


def unused_budgets(budgets: DataFrame, categorised: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    today = as_date(as_of)
    spent = (with_month_key(categorised, tz)
             .where((F.col("month") == F.month(today)) & (F.col("year") == F.year(today)))
             .select(*PAIR))
    return budgets.select(*PAIR, "monthly_budget").join(spent, PAIR, "left_anti")


def month_over_month(spend: DataFrame) -> DataFrame:
    """Each month's spend beside the previous calendar month's.

    The window holds one row per month of a customer and category."""
    month = F.col("year") * 12 + F.col("month")
    last = F.lag(F.struct(month.alias("at"), "spent_amount")).over(Window.partitionBy(*PAIR).orderBy(month))
    previous = F.when(F.col("last.at") == month - 1, F.col("last.spent_amount"))
    return (spend.withColumn("last", last)
            .select(*MONTH_KEY, "spent_amount", previous.alias("previous_spent"), (F.col("spent_amount") - previous).alias("change")))


def late_data_restatement(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    """Months restated by rows that arrived after a later month of the pair.

    Per pair, the smallest seq of any *later* month is a suffix minimum over
    the pair's month rows (bounded by the history length).  A row is late
    when its seq is above that minimum."""
    rows = with_month_key(categorised, tz).withColumn("m", F.col("year") * 12 + F.col("month") - 1)
    per_month = rows.groupBy(*PAIR, "m", "month", "year").agg(F.min("seq").alias("first_seq"))
    later = Window.partitionBy(*PAIR).orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, -1)
    threshold = per_month.select(*MONTH_KEY, F.min("first_seq").over(later).alias("later_first_seq"))
    return (rows.join(threshold, MONTH_KEY)
            .withColumn("late", F.col("later_first_seq").isNotNull() & (F.col("seq") > F.col("later_first_seq")))
            .groupBy(*MONTH_KEY)
            .agg(F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late_rows"),
                 F.sum(F.when(F.col("late"), F.col("amount")).otherwise(F.lit(0).cast("decimal(15,2)")))
                 .alias("late_amount"),
                 F.sum("amount").alias("spent_amount"))
            .where(F.col("late_rows") > 0))
