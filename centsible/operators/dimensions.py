"""Merchant directory and budgets: the version in force, and every version.

Both dimensions arrive as a baseline table plus an append-only changelog
ordered by ``seq``.  The latest changelog row wins; without one, the
baseline row does (ties among baseline rows go to the greatest value, so the
result never depends on file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quality import MAX_NAME_CHARS

# Largest lookup, in rows, that is broadcast to every task.  Beyond it the
# lookup is a shuffle join, and adaptive execution splits hot keys.
MAX_BROADCAST_ROWS = 2_000_000


def lookup_side(dim: DataFrame, row_bound: int | None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when its proven row bound is small enough."""
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(dim)
    return dim


def effective_directory(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """One ``merchant_code, category, merchant_name`` row per code."""
    entry = F.struct("category", "merchant_name")
    latest = updates.groupBy("merchant_code").agg(F.max_by(entry, "seq").alias("u"))
    base = directory.groupBy("merchant_code").agg(F.max(entry).alias("b"))
    chosen = F.coalesce(F.col("u"), F.col("b"))
    return (base.join(latest, "merchant_code", "full")
            .select("merchant_code", chosen["category"].alias("category"),
                    chosen["merchant_name"].alias("merchant_name")))


def storable_entries(directory: DataFrame) -> DataFrame:
    """Directory entries whose category and name fit the categorised table."""
    return directory.where((F.char_length("category") <= MAX_NAME_CHARS)
                           & (F.char_length("merchant_name") <= MAX_NAME_CHARS))


def effective_budgets(budgets: DataFrame, updates: DataFrame) -> DataFrame:
    """One ``customer_id, category, monthly_budget`` (double) row per pair."""
    key = ["customer_id", "category"]
    latest = updates.groupBy(*key).agg(F.max_by("monthly_budget", "seq").alias("u"))
    base = budgets.groupBy(*key).agg(F.max("monthly_budget").cast("double").alias("b"))
    return (base.join(latest, key, "full")
            .select(*key, F.coalesce("u", "b").alias("monthly_budget")))


def _update_ranges(updates: DataFrame, key: list[str], values: list[str], large: bool) -> DataFrame:
    """Each update with the seq of the key's next update (``valid_to``).

    Small changelogs use a window per key.  Large ones (``large``) number
    each key's updates with the range-partitioned running scan and find the
    successor by an equi-join on (key, position + 1), so a key holding a
    large share of all updates is still spread over many tasks."""
    if not large:
        by_key = Window.partitionBy(*key).orderBy("seq")
        return updates.select(*key, *values, F.col("seq").alias("valid_from"),
                              F.lead("seq").over(by_key).alias("valid_to"),
                              (F.row_number().over(by_key) == 1).alias("is_first"))
    from .scan import running_totals

    numbered = running_totals(updates.select(*key, *values, "seq", F.lit(0).cast("long").alias("_zero")),
                              key, "seq", "_zero")
    successor = numbered.select(*key, (F.col("running_count") - 1).alias("running_count"),
                                F.col("seq").alias("valid_to"))
    return (numbered.join(successor, [*key, "running_count"], "left")
            .select(*key, *values, F.col("seq").alias("valid_from"), "valid_to",
                    (F.col("running_count") == 1).alias("is_first")))


def _history(baseline: DataFrame, updates: DataFrame, key: list[str], values: list[str],
             backdate_first_update: bool, large: bool = False) -> DataFrame:
    """Versions with their arrival range [valid_from, valid_to).

    A baseline version has ``valid_from`` null.  With ``backdate_first_update``
    a key that has no baseline gets its first update back-dated to the start
    (a waiting row is released by the first value that ever arrives)."""
    upd = _update_ranges(updates, key, values, large)
    first_update = updates.groupBy(*key).agg(F.min("seq").alias("valid_to"))
    base = (baseline.join(first_update, key, "left")
            .select(*key, *values, F.lit(None).cast("long").alias("valid_from"), "valid_to",
                    F.lit(False).alias("is_first")))
    versions = upd.unionByName(base)
    if backdate_first_update:
        has_base = baseline.select(*key).withColumn("has_base", F.lit(True))
        versions = (versions.join(has_base, key, "left")
                    .withColumn("starts_at", F.when(F.col("is_first") & F.col("has_base").isNull(),
                                                    F.lit(None).cast("long")).otherwise(F.col("valid_from")))
                    .drop("has_base"))
    return versions.drop("is_first")


def chosen_baseline_directory(directory: DataFrame) -> DataFrame:
    entry = F.struct("category", "merchant_name")
    return (directory.groupBy("merchant_code").agg(F.max(entry).alias("b"))
            .select("merchant_code", "b.category", "b.merchant_name"))


def chosen_baseline_budgets(budgets: DataFrame) -> DataFrame:
    return (budgets.groupBy("customer_id", "category")
            .agg(F.max("monthly_budget").cast("double").alias("monthly_budget")))


def directory_history(directory: DataFrame, updates: DataFrame, large: bool = False) -> DataFrame:
    """Every directory version with the arrival range it was in force
    (``large`` selects the plan for changelogs too big for one task per key)."""
    return (_history(chosen_baseline_directory(directory), updates, ["merchant_code"],
                     ["category", "merchant_name"], backdate_first_update=False, large=large)
            .select("merchant_code", "category", "merchant_name", "valid_from", "valid_to"))


def budget_history(budgets: DataFrame, updates: DataFrame, with_release: bool = False,
                   large: bool = False) -> DataFrame:
    """Every budget version with the arrival range it was in force.

    ``with_release`` adds ``starts_at``: the version's start for as-of lookups,
    where a pair without a baseline is released back to the start by its first
    update."""
    hist = _history(chosen_baseline_budgets(budgets),
                    updates.withColumn("monthly_budget", F.col("monthly_budget").cast("double")),
                    ["customer_id", "category"], ["monthly_budget"], backdate_first_update=with_release,
                    large=large)
    cols = ["customer_id", "category", "monthly_budget", "valid_from", "valid_to"]
    return hist.select(*cols, "starts_at") if with_release else hist.select(*cols)


def in_force(seq_col, valid_from, valid_to) -> F.Column:
    """True when a version with range [valid_from, valid_to) applies at ``seq_col``."""
    return ((valid_from.isNull() | (valid_from <= seq_col))
            & (valid_to.isNull() | (seq_col < valid_to)))


def directory_conflicts(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """Codes listed more than once in the baseline with differing rows."""
    entry = F.struct("category", "merchant_name")
    conflicts = (directory.distinct()
                 .groupBy("merchant_code")
                 .agg(F.count(F.lit(1)).alias("versions"),
                      F.count_distinct("category").alias("categories"),
                      F.max(entry).alias("b"))
                 .where(F.col("versions") >= 2))
    updated = updates.select("merchant_code").distinct().withColumn("overridden", F.lit(True))
    return (conflicts.join(updated, "merchant_code", "left")
            .select("merchant_code", "versions", "categories",
                    F.col("b.category").alias("chosen_category"),
                    F.col("b.merchant_name").alias("chosen_name"),
                    F.coalesce("overridden", F.lit(False)).alias("overridden")))
