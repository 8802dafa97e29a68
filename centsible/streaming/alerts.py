"""Warn customers live, at the very transaction that takes them over budget.

The job categorises like the live spend tracker and then judges each new
transaction: the month's spend up to it against the budget in force at its
arrival, prorated to its own day.  The first one over budget raises the month's
only alert.  Three small tables carry the job from batch to batch:

* ``month_spend``: what each batch added to a month, so that running sums go on
  from there without the batch's rows;
* ``waiting_transactions``: rows whose customer has no budget for the category
  yet.  They are filed by a hash of customer and category, so a first budget
  reads only the few files that can hold its own rows;
* ``overspend_alerts``: the alerts, appended once per month.

As in the tracker, a batch replayed after a crash writes the same rows again.
Transactions must come in arrival order from batch to batch; updates may run
ahead of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import OVERSPENT, budget_flag, decimal_from_cents, prorated_budget, to_cents
from ..operators import dimensions as dim
from ..operators import spend
from ..operators.scan import as_of_lookup, running_totals
from ..plans.store import TableStore
from ..schemas import MONTH_KEY
from ..session import scratch_root
from . import tracker
from .tracker import PAIR

ALERTS, WAITING, SPEND = "overspend_alerts", "waiting_transactions", "month_spend"
#: Folders that waiting rows are dealt into.
WAITING_BUCKETS = 256


def _stored(**columns: str) -> T.StructType:
    """The schema of a stored table with these columns."""
    schema = T.StructType().add("customer_id", "string").add("category", "string")
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return schema.add("year", "integer").add("month", "integer")


ALERTS_SCHEMA = _stored(seq="long", transaction_id="string", spent_amount="double", budget="double")
WAITING_SCHEMA = _stored(seq="long", transaction_id="string", day="date", cents="long")
SPEND_SCHEMA = _stored(cents="long")
ROW = ["seq", "transaction_id", *MONTH_KEY, "day", "cents"]


def _bucket() -> F.Column:
    return F.pmod(F.hash(*PAIR), F.lit(WAITING_BUCKETS))


def first_overspent(rows: DataFrame, earlier: DataFrame, budget_versions: DataFrame, as_of) -> DataFrame:
    """The first row of each month key whose running spend exceeds its budget.

    ``earlier`` holds the cents that a key had spent before ``rows``.  Running
    sums and budgets both come from range-partitioned scans, so neither a busy
    customer nor a pair with many budget versions ends up in one task."""
    ran = running_totals(rows, MONTH_KEY, "seq", "cents").join(earlier.withColumnRenamed("cents", "_earlier"), MONTH_KEY, "left")
    cents = F.col("running_sum") + F.coalesce("_earlier", F.lit(0))
    # As text, a budget passes through Python unchanged, even one that is not a number.
    versions = budget_versions.select(*PAIR, F.col("monthly_budget").cast("string").alias("monthly_budget"), F.col("starts_at").alias("valid_from"))
    judged = as_of_lookup(ran.select("seq", "transaction_id", *MONTH_KEY, "day", cents.alias("cents")), versions, PAIR, "seq", ["monthly_budget"])
    spent, budget = decimal_from_cents("cents").cast("double"), prorated_budget("monthly_budget", "day", as_of)
    over = judged.withColumn("spent_amount", spent).withColumn("budget", budget).where(budget_flag("spent_amount", "budget") == OVERSPENT)
    first = F.min_by(F.struct("seq", "transaction_id", "spent_amount", "budget"), "seq")
    return over.groupBy(*MONTH_KEY).agg(first.alias("first")).select(*MONTH_KEY, "first.*")


class OverspendAlerts(tracker.SpendTracker):
    """``foreachBatch`` handler that categorises a batch and raises its alerts."""

    def after_categorising(self, store: TableStore, rows: DataFrame, budget_updates: DataFrame, budget_log: DataFrame, version: int) -> None:
        scratch_root(store.spark)
        new = spend.with_month_key(rows, self.tz).withColumn("cents", to_cents("amount")).select(*ROW)
        released = self._released_pairs(self.budgets, budget_updates, budget_log).withColumn("bucket", _bucket()).checkpoint()
        buckets = [r.bucket for r in released.select("bucket").distinct().collect()]
        waited = (store.read(WAITING, WAITING_SCHEMA, version).where(F.col("month").isin(buckets)).join(released, PAIR, "left_semi")
                  .withColumn("month", F.month("day")).withColumn("year", F.year("day")).select(*ROW))

        versions = dim.budget_history(self.budgets, budget_log, with_release=True)
        budgeted = self.budgets.select(*PAIR).unionByName(budget_log.select(*PAIR)).distinct().withColumn("budgeted", F.lit(True))
        new = new.join(budgeted, PAIR, "left").persist()
        alerted = store.read(ALERTS, ALERTS_SCHEMA, version).select(*MONTH_KEY)
        # A released row has had a budget since this batch.
        due = new.where("budgeted").select(*ROW).unionByName(waited).join(alerted, MONTH_KEY, "left_anti")
        # Waited rows are summed again with the new ones, so their months start from zero.
        earlier = (store.read(SPEND, SPEND_SCHEMA, version).join(new.select(*MONTH_KEY).distinct(), MONTH_KEY, "left_semi")
                   .join(released, PAIR, "left_anti").groupBy(*MONTH_KEY).agg(F.sum("cents").alias("cents")))
        alerts = first_overspent(due, earlier, versions, self.as_of)

        waiting = new.where("budgeted IS NULL").withColumn("year", F.lit(0)).withColumn("month", _bucket())
        added = new.groupBy(*MONTH_KEY).agg(F.sum("cents").alias("cents"))
        tracker._together(*[
            lambda name=name, table=table, schema=schema: store.publish(name, table.select(*schema.fieldNames()), version, mode="append")
            for name, table, schema in ((ALERTS, alerts, ALERTS_SCHEMA), (WAITING, waiting, WAITING_SCHEMA), (SPEND, added, SPEND_SCHEMA))])
        new.unpersist()


def start(spark: SparkSession, inputs: tracker.TrackerInputs, store_root: str, checkpoint: str, as_of, tz: str = "UTC", available_now: bool = True):
    """Start the alert job; with ``available_now`` it stops once input is consumed."""
    handler = OverspendAlerts(store_root, inputs.directory, inputs.budgets, as_of, tz, compare=False)
    writer = tracker.tagged(inputs).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def alert_table(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read(ALERTS, ALERTS_SCHEMA).select(*MONTH_KEY, "seq", "transaction_id", "spent_amount", "budget")
