"""Portfolio and customer reports over categorised rows and comparisons.

All are aggregations with map-side partial aggregation; the top-k reports
use a rank filter, which Spark turns into a per-partition group limit before
the shuffle, so a hot category-month never ships all its merchants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import OVERSPENT, cents, local_date
from ..schemas import MONTH_KEY
from .spend import with_month_key


def _spent() -> F.Column:
    return F.sum("spent_amount").cast("decimal(25,2)")


def customer_month_statement(totals: DataFrame) -> DataFrame:
    """One line per customer and month, from ``spend.flagged_totals``."""
    return (totals.groupBy("customer_id", "month", "year")
            .agg(_spent().alias("total_spent"), F.sum("txn_count").alias("txn_count"), F.count(F.lit(1)).alias("categories"),
                 F.count_if(F.col("flag") == OVERSPENT).alias("overspent_categories")))


def category_month_totals(totals: DataFrame) -> DataFrame:
    """One line per category and month, from ``spend.flagged_totals``."""
    return (totals.groupBy("category", "month", "year")
            .agg(_spent().alias("spent"), F.sum("txn_count").alias("txn_count"), F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("flag") == OVERSPENT).alias("overspent_customers")))


def top_merchants_by_spend(categorised: DataFrame, directory: DataFrame, tz: str = "UTC",
                           k: int = 10) -> DataFrame:
    keys = ["category", "month", "year"]
    spend = (with_month_key(categorised, tz).groupBy(*keys, "merchant_code")
             .agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("txn_count")))
    order = Window.partitionBy(*keys).orderBy(F.col("spent").desc(), F.col("merchant_code").asc())
    top = spend.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = directory.select("merchant_code", "merchant_name")
    return (top.join(names, "merchant_code", "left")
            .select(*keys, F.col("rank").cast("int").alias("rank"), "merchant_code", "merchant_name",
                    "spent", "txn_count"))


def top_overspenders(comparison: DataFrame, k: int = 100) -> DataFrame:
    keys = ["month", "year"]
    over = (comparison.where(F.col("flag") == OVERSPENT)
            .select(*keys, "customer_id", "category",
                    (F.col("spent_amount") - F.col("budget")).alias("overspent_by")))
    order = Window.partitionBy(*keys).orderBy(F.col("overspent_by").desc(), F.col("customer_id").asc(),
                                               F.col("category").asc())
    return (over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "customer_id", "category", "overspent_by"))


def spend_summary(rows: DataFrame, keys: list[str], tz: str = "UTC") -> DataFrame:
    """Exact spend and row count per ``keys`` (which may use month/year/day)."""
    return (with_month_key(rows, tz).groupBy(*keys)
            .agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("txn_count")))


def unbudgeted_spend_summary(backlog: DataFrame, tz: str = "UTC") -> DataFrame:
    return spend_summary(backlog, MONTH_KEY, tz)


def unknown_merchant_summary(unknown: DataFrame) -> DataFrame:
    return (unknown.groupBy("merchant_code")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(cents("amount")).alias("amount"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def daily_category_spend(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    return (categorised.withColumn("day", local_date("ts", tz)).groupBy("category", "day")
            .agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct("customer_id").alias("customers")))


def spend_by_amount_type(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    return (with_month_key(categorised, tz).groupBy("category", "month", "year", "amount_type")
            .agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("txn_count"),
                 F.sum(F.when(F.col("amount") < 0, 1).otherwise(0)).cast("long").alias("negative_count")))


def merchant_directory_coverage(accepted: DataFrame, directory: DataFrame, tz: str = "UTC",
                                lookup=None) -> DataFrame:
    """Per month: accepted rows and spend, and the share whose merchant code
    is in the directory, to track how complete the directory is."""
    codes = directory.select("merchant_code").withColumn("_known", F.lit(True))
    rows = (with_month_key(accepted.select("merchant_code", "ts", "seq", cents("amount").alias("amount")), tz)
            .join(lookup(codes) if lookup else codes, "merchant_code", "left"))
    known = F.col("_known").isNotNull()
    return (rows.groupBy("month", "year")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(F.when(known, 1).otherwise(0)).cast("long").alias("known_count"),
                 F.sum("amount").alias("spent"),
                 F.sum(F.when(known, F.col("amount"))).alias("known_spent"))
            .withColumn("known_share", F.col("known_count") / F.col("txn_count")))
