"""The live spend tracker on a broker's three topics.

Messages are decoded inside each micro-batch and handed to ``SpendTracker``,
which needs one arrival order over all topics.  A message's ``seq`` is its
broker time in milliseconds followed by its place among the messages of that
millisecond, so it follows the broker clock whatever the batches hold.  The
message log keeps the ``seq`` given to every message: a redelivered copy is
known by it in any later batch, and places are never given twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.store import TableStore
from ..sources import feed
from .tracker import BUDGET_UPDATE, DIRECTORY_UPDATE, TXN, SpendTracker

MESSAGE_LOG = "message_log"
MESSAGE_LOG_SCHEMA = (StructType().add("topic", "string").add("partition", "integer").add("offset", "long").add("seq", "long")
                      .add("year", "integer").add("month", "integer"))
QUARANTINE = "quarantine"
#: A million messages a millisecond have a place each, until the year 2248.
PLACE_BITS = 20
PLACES = 1 << PLACE_BITS
TOPICS = [(feed.TRANSACTIONS_TOPIC, feed.TRANSACTION_FIELDS, TXN),
          (feed.CATEGORIES_TOPIC, feed.CATEGORY_FIELDS, DIRECTORY_UPDATE),
          (feed.BUDGETS_TOPIC, feed.BUDGET_FIELDS, BUDGET_UPDATE)]


def in_arrival_order(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Messages that ``log`` does not hold yet, once each, with their ``seq``.

    Within a millisecond updates come before transactions, then the smaller
    partition, then the smaller offset."""
    millis = F.unix_millis("timestamp")
    taken = log.groupBy(F.shiftright("seq", PLACE_BITS).alias("_millis")).agg(
        (F.max(F.col("seq") % PLACES) + 1).alias("_taken"))
    order = Window.partitionBy("_millis").orderBy(
        "timestamp", F.col("topic") == feed.TRANSACTIONS_TOPIC, "partition", "offset", "topic")
    return (messages.dropDuplicates(feed.MESSAGE_KEY)
            .join(log.select(*feed.MESSAGE_KEY), feed.MESSAGE_KEY, "left_anti")
            .withColumn("_millis", millis)
            .join(taken, "_millis", "left")
            .withColumn("seq", F.col("_millis") * PLACES + F.coalesce("_taken", F.lit(0)) + F.row_number().over(order) - 1)
            .select(*messages.columns, "seq"))


class BrokerTracker(SpendTracker):
    """``foreachBatch`` handler for raw broker messages."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, version = TableStore(batch.sparkSession, self.store_root), batch_id + 1
        batch = batch.where(F.col("topic").isin([topic for topic, _, _ in TOPICS])).persist()
        messages = in_arrival_order(batch, self._log_of_same_time(store, batch, version)).persist()
        try:
            month = [F.year("timestamp").alias("year"), F.month("timestamp").alias("month")]
            store.publish(MESSAGE_LOG, messages.select(*feed.MESSAGE_KEY, "seq", *month), version, mode="append")
            decoded = [(feed.decode(messages, topic, fields, ["seq"]), kind) for topic, fields, kind in TOPICS]
            undecodable = reduce(DataFrame.unionByName, [part.quarantine for part, _ in decoded])
            store.publish(QUARANTINE, undecodable.select("*", *month), version, mode="append")
            rows = [part.rows.withColumn("kind", F.lit(kind)) for part, kind in decoded]
            super().__call__(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), batch_id)
        finally:
            messages.unpersist()
            batch.unpersist()

    def _log_of_same_time(self, store: TableStore, batch: DataFrame, version: int) -> DataFrame:
        """Logged messages from the span of broker time that the batch covers."""
        first, last = batch.agg(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
        log = store.read(MESSAGE_LOG, MESSAGE_LOG_SCHEMA, before=version)
        return log.where(F.col("seq").between((first or 0) * PLACES, ((last or 0) + 1) * PLACES - 1))


def start(spark: SparkSession, messages: DataFrame, directory: DataFrame, budgets: DataFrame, store_root: str,
          checkpoint: str, as_of, tz: str = "UTC", available_now: bool = True):
    """Track spend from a stream of broker messages, such as ``feed.kafka_messages``.

    ``directory`` and ``budgets`` are the baseline tables.  Messages that cannot
    be decoded go to the ``quarantine`` table with a reason."""
    writer = (messages.writeStream.foreachBatch(BrokerTracker(store_root, directory, budgets, as_of, tz))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
