"""Stage three and the declared outputs built on comparisons.

Messages are pure column expressions (no Python per row).  The content and
offer catalogues are broadcast when their row count is within the broadcast
bound (one cheap count of the catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import OVERSPENT, insight_message, local_date
from ..schemas import MONTH_KEY
from .dimensions import lookup_side

PERIODS = ("DAILY", "MONTHLY", "YEARLY")
HIGH_VALUE_TYPES = ("DEBIT", "CREDIT")


def with_insight_message(comparison: DataFrame) -> DataFrame:
    return comparison.withColumn(
        "insight_message",
        insight_message("flag", "spent_amount", "budget", "category", "month"))


def customer_insights(comparison: DataFrame, created_at=None) -> DataFrame:
    """One sentence per comparison row, keyed by month key."""
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    return with_insight_message(comparison).select(*MONTH_KEY, "insight_message",
                                                    stamp.alias("created_at"))


def content_insights(comparison: DataFrame, content: DataFrame, created_at=None) -> DataFrame:
    """Insight sentences paired with editorial content of the same category
    and flag; a comparison without content keeps one row with a null id."""
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    items = content.select("category", "flag", "content_id")
    return (with_insight_message(comparison)
            .join(lookup_side(items, content.count()), ["category", "flag"], "left")
            .select("customer_id", "category", F.col("insight_message").alias("message"), "content_id",
                    F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp")))


def discount_offers(comparison: DataFrame, offers: DataFrame, created_at=None) -> DataFrame:
    """Offers of a category for each pair whose latest compared month is
    OVERSPENT."""
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    latest = (comparison.groupBy("customer_id", "category")
              .agg(F.max_by("flag", F.struct("year", "month")).alias("flag"))
              .where(F.col("flag") == OVERSPENT))
    items = offers.select("category", "discount", "content_id")
    return (latest.join(lookup_side(items, offers.count()), "category")
            .select("customer_id", "category", "discount", "content_id",
                    F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp")))


def high_value_insights(categorised: DataFrame, min_amount: float, tz: str = "UTC",
                        run_date=None) -> DataFrame:
    """Largest DEBIT or CREDIT per pair, type and day / month / year, when it
    reaches ``min_amount``.  Each row fans out to its three periods with one
    array explode, then a single aggregation finds the maxima."""
    day = local_date("ts", tz)
    periods = F.array(
        F.struct(F.lit("DAILY").alias("time_period"), day.alias("period_date")),
        F.struct(F.lit("MONTHLY").alias("time_period"), F.trunc(day, "month").alias("period_date")),
        F.struct(F.lit("YEARLY").alias("time_period"), F.trunc(day, "year").alias("period_date")))
    top = (categorised.where(F.col("amount_type").isin(*HIGH_VALUE_TYPES))
           .select("customer_id", "category", F.col("amount_type").alias("transaction_type"), "amount",
                   F.explode(periods).alias("p"))
           .groupBy("customer_id", "category", "transaction_type", "p.time_period", "p.period_date")
           .agg(F.max("amount").alias("top"))
           .where(F.col("top") >= F.lit(min_amount)))
    run = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    amount_text = F.col("top").cast("string")
    period_text = (F.when(F.col("time_period") == "DAILY", F.concat(F.lit("on "), F.col("period_date").cast("string")))
                   .when(F.col("time_period") == "MONTHLY",
                         F.concat(F.lit("in "), F.date_format("period_date", "MMMM yyyy")))
                   .otherwise(F.concat(F.lit("in "), F.year("period_date").cast("string"))))
    message = F.concat(F.lit("Your largest "), F.lower("transaction_type"), F.lit(" in "), F.col("category"),
                       F.lit(" "), period_text, F.lit(" was "), amount_text, F.lit("."))
    return top.select("customer_id", "category", "transaction_type",
                      F.col("top").cast("double").alias("transaction_amount"), "time_period", "period_date",
                      message.alias("insight_message"), run.alias("created_at"))


def transaction_verdicts(running: DataFrame) -> DataFrame:
    """Per-row verdict: the row's own amount, prorated budget and running flag."""
    return running.select("transaction_id", "customer_id", "category",
                          F.col("own_amount").alias("amount"), "budget", F.col("flag").alias("status"))
