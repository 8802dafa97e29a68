"""Each customer's monthly spend beside that of everybody else in the category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MONTH_KEY
from ..session import scratch_root
from .scan import running_totals

PEERS = ["category", "month", "year"]


def peer_comparison(spend: DataFrame) -> DataFrame:
    """Per row of ``spend`` (month key and ``spent_amount``): the number of other
    customers in its category and month, the share of them who spent strictly
    less (null without peers) and the median of all.

    Ranks are exact.  They come from a running count over the distinct amounts,
    which is split by range, so a category that everybody uses takes many tasks
    where a window would take one."""
    scratch_root(spend.sparkSession)
    amounts = spend.groupBy(*PEERS, "spent_amount").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(amounts, PEERS, "spent_amount", "n").withColumnRenamed("running_sum", "up_to")
    customers = amounts.groupBy(*PEERS).agg(F.sum("n").alias("customers"))
    placed = ranked.join(customers, PEERS)

    def amount_at(place: str) -> F.Column:
        return F.max(F.when(F.expr(f"{place} > up_to - n AND {place} <= up_to"), F.col("spent_amount")))
    middle = (placed.groupBy(*PEERS, "customers")
              .agg(((amount_at("(customers + 1) div 2") + amount_at("customers div 2 + 1")) / 2).cast("double").alias("median_spend")))
    others = F.col("customers") - 1
    return (spend.join(ranked, [*PEERS, "spent_amount"]).join(middle, PEERS)
            .select(*MONTH_KEY, "spent_amount", others.alias("peers"),
                    F.when(others > 0, (F.col("up_to") - F.col("n")) / others).alias("share_below"), "median_spend"))
