"""The live spend tracker for feeds that correct transactions by re-sending them.

Of all accepted rows with one transaction id only the latest arrival counts,
wherever it was spent and whether or not its merchant is listed.  When a batch
brings a later row, the earlier one is struck out: it is noted in a log that
readers of the categorised table apply, and its month is summed anew from the
rows that are left.  A month without rows loses its comparison and its sentence.

``latest_arrivals`` remembers where the row of each id stands.  It is filed by a
hash of the id, so a small batch reads few of its files.  A batch replayed after
a crash writes the same rows again, and batches may come in any order.

To restate these tables after directory changes, give ``refile_history`` only the
counting transactions: among all of them it would take replaced ones for missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import dimensions as dim
from ..operators import spend
from ..plans import stages
from ..plans.store import PARTITIONS, TableStore
from ..schemas import MONTH_KEY
from ..session import scratch_root
from . import tracker

LATEST = "latest_arrivals"
#: Folders that ids are dealt into.
ID_BUCKETS = 256
STANDING = ["seq", "customer_id", "category", "ts"]
LATEST_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def latest_by_id(rows: DataFrame) -> DataFrame:
    """Where the latest arrival of each transaction id stands."""
    return (rows.groupBy("transaction_id").agg(F.max_by(F.struct(*STANDING), "seq").alias("_row"))
            .select("transaction_id", "_row.*"))


class CorrectedSpendTracker(tracker.SpendTracker):
    """``foreachBatch`` handler that lets later arrivals replace earlier ones."""

    def _counting(self, store: TableStore, arrivals: DataFrame, rows: DataFrame, version: int) -> DataFrame:
        scratch_root(store.spark)
        # Rows of unlisted merchants have no category, yet they replace others.
        # Dealt by folder, the rows of an id meet and a folder's rows stay in one task.
        filed = arrivals.withColumn("month", F.pmod(F.hash("transaction_id"), F.lit(ID_BUCKETS))).repartition("month")
        arrived = (filed.groupBy("transaction_id", "month").agg(F.max_by(F.struct(*STANDING), "seq").alias("_row"), F.min("seq").alias("_first"))
                   .select("transaction_id", "_row.*", "_first", F.lit(0).alias("year"), "month"))
        if store.version(LATEST, version) is not None:
            arrived = arrived.checkpoint()
        known = latest_by_id(self._known(store, arrived, version))
        known = known.withColumnsRenamed({name: f"_{name}" for name in STANDING})
        judged = (arrived.join(known, "transaction_id", "left")
                  .withColumn("_counts", F.col("_seq").isNull() | (F.col("seq") > F.col("_seq"))).persist())
        counting = judged.where("_counts")

        replaced = (counting.where(F.col("_category").isNotNull()).select(*[F.col(f"_{name}").alias(name) for name in STANDING])
                    .withColumn("by_version", F.lit(version)))
        tracker._together(
            lambda: store.publish(LATEST, counting.select(*LATEST_SCHEMA.fieldNames()), version, mode="append",
                                  gather=store.version(LATEST, version) is not None),
            lambda: store.publish(stages.SUPERSEDED, stages._utc_partition(replaced).select(*stages.SUPERSEDED_SCHEMA.fieldNames()),
                                  version, mode="append"))
        # Only ids that arrived more than once have rows that do not count.
        resent = judged.where(~F.col("_counts") | (F.col("_first") < F.col("seq"))).select(
            F.col("transaction_id").alias("_id"), F.when(F.col("_counts"), F.col("seq")).alias("_latest")).checkpoint()
        judged.unpersist()
        resent = dim.lookup_side(resent, resent.count())
        earlier = resent["_latest"].isNull() | (rows["seq"] < resent["_latest"])
        return rows.join(resent, (rows["transaction_id"] == resent["_id"]) & earlier, "left_anti")

    def _known(self, store: TableStore, arrived: DataFrame, version: int) -> DataFrame:
        """Stored latest arrivals of the ids in ``arrived``, from the folders that can hold them."""
        stored = store.read(LATEST, LATEST_SCHEMA, version)
        if store.version(LATEST, version) is None:
            return stored
        buckets = [r.month for r in arrived.select("month").distinct().collect()]
        return stored.where(F.col("month").isin(buckets)).join(arrived.select("transaction_id"), "transaction_id", "left_semi")

    def _changed_totals(self, store: TableStore, rows: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Months that lost a row are summed anew, as their last arrival may be
        the row that went; the others take in the batch's rows."""
        struck = store.read(stages.SUPERSEDED, stages.SUPERSEDED_SCHEMA, version + 1).where(F.col("by_version") == version)
        lost = spend.with_month_key(struck, self.tz).select(*MONTH_KEY).distinct().checkpoint()
        lost = dim.lookup_side(lost, lost.count())
        stored = self._rows_left(store, lost, version)
        new = spend.with_month_key(rows, self.tz)
        columns = ["seq", "customer_id", "category", "amount", "ts"]
        left = stored.select(*columns).unionByName(new.join(lost, MONTH_KEY, "left_semi").select(*columns))
        summed = stages.pending_totals(left, self.tz)
        gained, _ = super()._changed_totals(store, new.join(lost, MONTH_KEY, "left_anti"), version)
        totals = summed.unionByName(gained.select(*summed.columns)).checkpoint()
        return totals, lost.join(totals, MONTH_KEY, "left_anti")

    def _rows_left(self, store: TableStore, keys: DataFrame, version: int) -> DataFrame:
        """Stored rows of these month keys that still count.  Only the folders of
        their months and of the neighbouring ones are read: rows are filed by the
        month in UTC."""
        months = [r.year * 12 + r.month for r in keys.select(*PARTITIONS).distinct().collect()]
        near = sorted({month + step for month in months for step in (-1, 0, 1)})
        rows = (store.read(stages.CATEGORISED, stages.CATEGORISED_SCHEMA, version)
                .where((F.col("year") * 12 + F.col("month")).isin(near)))
        struck = store.read(stages.SUPERSEDED, stages.SUPERSEDED_SCHEMA, version + 1).select("seq")
        return spend.with_month_key(rows.join(struck, "seq", "left_anti"), self.tz).join(keys, MONTH_KEY, "left_semi")


def start(spark: SparkSession, inputs: tracker.TrackerInputs, store_root: str, checkpoint: str, as_of, tz: str = "UTC",
          created_at=None, available_now: bool = True):
    """Start the job; with ``available_now`` it stops once input is consumed."""
    handler = CorrectedSpendTracker(store_root, inputs.directory, inputs.budgets, as_of, tz, created_at, reread_budgets=inputs.reread_budgets)
    writer = tracker.tagged(inputs).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
