"""Decoding the broker feed as a stream, newest messages first and restarted
part-way, equals the batch decode."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from centsible import schemas
from centsible.sources import feed
from centsible.sources.tables import read_table


def test_stream_with_restart_equals_batch(spark, odd):
    messages = read_table(spark, odd, "txn_feed")
    source = tempfile.mkdtemp(prefix="feed-src-")
    out = tempfile.mkdtemp(prefix="feed-out-")
    checkpoint = f"{out}/checkpoint"
    ordered = messages.withColumn("_i", F.ntile(4).over(Window.orderBy(F.desc("timestamp"), "partition", "offset")))
    for i in (1, 2, 3, 4):
        ordered.where(F.col("_i") == i).drop("_i").coalesce(1).write.mode("append").parquet(f"{source}/feed")
        stream = spark.readStream.schema(schemas.BROKER_MESSAGES).option("maxFilesPerTrigger", 1) \
            .parquet(f"{source}/feed")
        # a fresh query each time restarts from the checkpoint
        feed.ingest_stream(stream, feed.TRANSACTIONS_TOPIC, out, checkpoint).awaitTermination()
    got = sorted(spark.read.parquet(f"{out}/rows").drop("batch").collect())
    want = sorted(feed.decode_transactions(messages).rows.collect())
    assert got == want
    bad = spark.read.parquet(f"{out}/quarantine").select("partition", "offset").distinct().count()
    assert bad == feed.decode_transactions(messages).quarantine.select("partition", "offset").distinct().count()


def test_bad_messages_are_quarantined(spark):
    """The messages are made up; only the first is well formed."""
    good = '{"transactionId":"a","customerId":"b","merchantCode":"c","transactionDesc":"d","amount":1.5,"amountType":"DEBIT","timestamp":1700000000000}'
    values = [good, good.replace("1700000000000", "1700000000000000000"), good.replace("1700000000000", "9" * 25), good + " x", good + good,
              good + "," + good, good.encode().replace(b'"d"', b'"\xff"'), None, "[]", "{}"]
    rows = [(None, v.encode() if isinstance(v, str) else v, "transactions", 0, i, dt.datetime(2024, 1, 1), 1) for i, v in enumerate(values)]
    decoded = feed.decode_transactions(spark.createDataFrame(rows, schemas.BROKER_MESSAGES))
    assert [r.offset for r in decoded.rows.collect()] == [0]
    assert sorted(r.offset for r in decoded.quarantine.collect()) == list(range(1, len(values)))
