"""Send customers the insights and offers that are new since the last run.

Each run stores what customers are to know at its time.  The next one compares
its own insights and offers with that and sends only the difference, so nobody
hears the same thing twice, and an insight that changes back is news again.
Messages are bare Avro records of five strings, written by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import TableStore

KNOWN, OUTBOX, SENT = "known_messages", "outbox", "messages_sent"
INSIGHT, OFFER = "insight", "offer"

MESSAGE = ["record", "customer_id", "category", "text", "content_id"]
_FOLDER = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
KNOWN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE] + [T.StructField("times", T.LongType())] + _FOLDER)
OUTBOX_SCHEMA = T.StructType([T.StructField("record", T.StringType()), T.StructField("key", T.BinaryType()),
                              T.StructField("value", T.BinaryType())] + _FOLDER)


def avro_string(text: Column | str) -> Column:
    """A string field of an Avro record: its length in bytes, then the bytes.

    The length is doubled, as its lowest bit is the sign, and written seven bits
    at a time from the lowest; all bytes but the last have their top bit set."""
    content = (F.col(text) if isinstance(text, str) else text).cast("binary")
    length = F.octet_length(content).cast("long") * 2

    def digit(place: int) -> Column:
        rest = F.shiftright(length, 7 * place)
        byte = rest.bitwiseAND(127) + F.when(rest > 127, 128).otherwise(0)
        written = F.lpad(F.hex(byte), 2, "0")
        return written if place == 0 else F.when(rest > 0, written).otherwise("")
    return F.concat(F.unhex(F.concat(*[digit(place) for place in range(5)])), content)


def customer_messages(insights: DataFrame, offers: DataFrame) -> DataFrame:
    """Insights with content and discount offers as messages, each with the
    number of ``times`` it is given."""
    parts = [rows.select(F.lit(record).alias("record"), "customer_id", "category", F.col(text).alias("text"), "content_id")
             for record, rows, text in ((INSIGHT, insights, "message"), (OFFER, offers, "discount"))]
    return parts[0].unionByName(parts[1]).groupBy(*MESSAGE).agg(F.count(F.lit(1)).alias("times"))


def send_new(store: TableStore, messages: DataFrame, sent_at: str) -> DataFrame:
    """Put into the outbox what ``messages`` give more often than those of the
    last finished run, and return it.  A run that was cut off is done again
    under its own number, in place of what it had written."""
    version, _ = store.begin(SENT, [KNOWN, OUTBOX])
    folder = [F.lit(0).alias("year"), F.lit(0).alias("month")]
    store.publish(KNOWN, messages.select("*", *folder), version, touched=store.spark.range(1).select(*folder))
    known, given = (store.read(KNOWN, KNOWN_SCHEMA, before) for before in (version, version + 1))
    new = (given.select(*MESSAGE, "times").unionByName(known.select(*MESSAGE, (-F.col("times")).alias("times")))
           .groupBy(*MESSAGE).agg(F.sum("times").alias("times")).where("times > 0")
           .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))))
    fields = ["customer_id", "category", "text", F.coalesce("content_id", F.lit("")), F.lit(sent_at)]
    # Each run has a folder of its own, so that its messages can be read alone.
    store.publish(OUTBOX, new.select("record", F.col("customer_id").cast("binary").alias("key"), F.concat(*map(avro_string, fields)).alias("value"),
                                     F.lit(version).alias("year"), F.lit(0).alias("month")), version)
    store.write_mark(SENT, version, None)
    return store.read(OUTBOX, OUTBOX_SCHEMA).where(F.col("year") == version).select("record", "key", "value")
