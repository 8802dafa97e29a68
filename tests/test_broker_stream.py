"""The live job on raw broker messages against a replay of the decoded feed."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from centsible import jobs, schemas
from centsible.plans.store import TableStore
from centsible.schemas import COMPARISON_COLUMNS
from centsible.sources import feed
from centsible.sources.tables import read_table
from centsible.streaming import broker, tracker

AS_OF = "2024-12-31"
ORDER = ["timestamp", "is_transaction", "partition", "offset", "topic"]


def _replay(spark, folder):
    """Comparisons of the decoded feed, written as tables with one arrival order."""
    messages = (read_table(spark, folder, "txn_feed").dropDuplicates(feed.MESSAGE_KEY)
                .withColumn("is_transaction", F.col("topic") == "transactions")
                .withColumn("seq", F.row_number().over(Window.orderBy(*ORDER)).cast("long")))
    target = tempfile.mkdtemp(prefix="replay-")
    for topic, fields, name, schema in [
            ("transactions", feed.TRANSACTION_FIELDS, "card_txns", schemas.TRANSACTIONS),
            ("categories", feed.CATEGORY_FIELDS, "merchant_updates", schemas.DIRECTORY_UPDATES),
            ("categories-budget", feed.BUDGET_FIELDS, "budget_updates", schemas.BUDGET_UPDATES)]:
        rows = feed.decode(messages, topic, fields, ["seq"]).rows
        rows.select(*schema.fieldNames()).write.parquet(f"{target}/{name}.parquet")
    for name in ("merchant_directory", "budget_plans"):
        read_table(spark, folder, name).write.parquet(f"{target}/{name}.parquet")
    return _rows(jobs.comparisons_as_of_arrival(spark, target, as_of=AS_OF))


def _rows(table):
    return sorted(map(tuple, table.select(*COMPARISON_COLUMNS).collect()))


def test_stream_equals_replay(spark, small):
    found = jobs.spend_tracker_from_broker(spark, small, as_of=AS_OF)
    assert found.where("insight_message is null").isEmpty()
    want = _replay(spark, small)
    assert want and _rows(found) == want


def test_batches_that_split_a_millisecond_and_repeat_messages(spark, small):
    """Broker times are made coarse for the test, so that many messages share one."""
    folder = tempfile.mkdtemp(prefix="coarse-feed-")
    (read_table(spark, small, "txn_feed").withColumn("timestamp", F.date_trunc("month", "timestamp"))
     .write.parquet(f"{folder}/txn_feed.parquet"))
    for name in ("merchant_directory", "budget_plans"):
        read_table(spark, small, name).write.parquet(f"{folder}/{name}.parquet")
    messages = read_table(spark, folder, "txn_feed").withColumn("is_transaction", F.col("topic") == "transactions")
    placed = messages.withColumn("part", F.ntile(2).over(Window.orderBy(*ORDER))).persist()
    root = tempfile.mkdtemp(prefix="broker-")
    handler = broker.BrokerTracker(root, read_table(spark, folder, "merchant_directory"),
                                   read_table(spark, folder, "budget_plans"), AS_OF)
    columns = schemas.BROKER_MESSAGES.fieldNames()
    handler(placed.where("part = 1").select(*columns), 0)
    handler(placed.where("part = 2 or offset % 7 = 0").select(*columns), 1)
    assert _rows(tracker.comparisons(spark, root)) == _replay(spark, folder)
    log = TableStore(spark, root).read(broker.MESSAGE_LOG, broker.MESSAGE_LOG_SCHEMA)
    assert log.count() == log.select("seq").distinct().count() == messages.select(*feed.MESSAGE_KEY).distinct().count()
