"""Decode broker messages (Kafka-shaped rows) into typed changelog rows.

Values are UTF-8 JSON with camelCase fields.  Each value is parsed once into
Spark's VARIANT type, which keeps the JSON type of every field, so a number
sent as a string is told apart from a number.  A message that fails to
decode goes to a quarantine with its raw bytes and a reason; it never stops
the job.  Redelivered copies (same topic, partition and offset) collapse to
one row, on a stream by comparing each batch with the offsets stored before,
so messages may arrive however late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRANSACTIONS_TOPIC = "transactions"
CATEGORIES_TOPIC = "categories"
BUDGETS_TOPIC = "categories-budget"

NULL_VALUE = "null_value"
INVALID_JSON = "invalid_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"
# Last millisecond of the year 9999; larger times are in another unit.
LATEST_MILLIS = 253_402_300_799_999

MESSAGE_KEY = ["topic", "partition", "offset"]
QUARANTINED = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]

STRING = "string"
NUMBER = "number"
INTEGER = "integer"

# JSON fields of each topic, their JSON type and their column name.
TRANSACTION_FIELDS = [
    ("transactionId", STRING, "transaction_id"),
    ("customerId", STRING, "customer_id"),
    ("merchantCode", STRING, "merchant_code"),
    ("transactionDesc", STRING, "transaction_desc"),
    ("amount", NUMBER, "amount"),
    ("amountType", STRING, "amount_type"),
    ("timestamp", INTEGER, "ts"),
]
CATEGORY_FIELDS = [
    ("category", STRING, "category"),
    ("merchantName", STRING, "merchant_name"),
    ("merchantCode", STRING, "merchant_code"),
]
BUDGET_FIELDS = [
    ("customerId", STRING, "customer_id"),
    ("category", STRING, "category"),
    ("monthlyBudget", NUMBER, "monthly_budget"),
]


@dataclass
class Decoded:
    rows: DataFrame
    quarantine: DataFrame


def _type_ok(t: Column, kind: str) -> Column:
    if kind == STRING:
        return t == F.lit("STRING")
    if kind == INTEGER:  # a number too large for 64 bits has a decimal type
        return t == F.lit("BIGINT")
    return (t == F.lit("BIGINT")) | (t == F.lit("DOUBLE")) | t.startswith("DECIMAL(")


def _typed(v: Column, name: str, kind: str) -> Column:
    path = f"$.{name}"
    if kind == STRING:
        return F.try_variant_get(v, path, "string")
    if kind == INTEGER:
        millis = F.try_variant_get(v, path, "bigint")
        return F.when(F.abs(millis) <= LATEST_MILLIS, F.timestamp_millis(millis))
    return F.try_variant_get(v, path, "double")


def _worked_out(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark works out once: it copies expressions into every
    place that uses them, but not those inside a generator."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def decode(messages: DataFrame, topic: str, fields, extra: list[str]) -> Decoded:
    """Typed rows and quarantined messages of one topic."""
    msgs = messages.where(F.col("topic") == topic)
    v = F.col("_v")
    text = F.col("value").cast("string")
    # As the only element of an array, a value followed by anything else is invalid or has company.
    msgs = _worked_out(msgs, "_alone", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    alone = F.col("_alone")
    only = F.is_valid_utf8(text) & text.rlike(r"\}\s*$") & F.variant_get(alone, "$[1]", "variant").isNull()
    parsed = _worked_out(msgs, "_v", F.when(F.coalesce(only, F.lit(False)), F.variant_get(alone, "$[0]", "variant")))
    missing = F.lit(False)
    too_large = F.lit(False)
    wrong = F.lit(False)
    for name, kind, _ in fields:
        t = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
        absent = t.isNull() | (t == F.lit("VOID"))
        missing = missing | absent
        wrong = wrong | (~absent & ~_type_ok(t, kind))
        if kind == INTEGER:
            too_large = too_large | (F.abs(F.try_variant_get(v, f"$.{name}", "bigint")) > LATEST_MILLIS)
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(v.isNull(), F.lit(INVALID_JSON))
              .when(F.schema_of_variant(v).startswith("OBJECT") == F.lit(False), F.lit(WRONG_TYPE))
              .when(missing, F.lit(MISSING_FIELD))
              .when(wrong, F.lit(WRONG_TYPE))
              .when(too_large, F.lit(OUT_OF_RANGE)))
    checked = _worked_out(parsed, "reason", reason)
    rows = (checked.where(F.col("reason").isNull())
            .select(*[_typed(v, name, kind).alias(col) for name, kind, col in fields], *extra))
    quarantine = (checked.where(F.col("reason").isNotNull())
                  .select(*QUARANTINED))
    return Decoded(rows, quarantine)


def once(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_transactions(messages: DataFrame, keep_broker_time: bool = False) -> Decoded:
    """Transactions topic -> transaction rows with ``partition`` and ``offset``."""
    extra = ["partition", "offset"] + (["timestamp"] if keep_broker_time else [])
    return decode(once(messages), TRANSACTIONS_TOPIC, TRANSACTION_FIELDS, extra)


def decode_categories(messages: DataFrame) -> Decoded:
    """Categories topic -> directory changelog rows in arrival order."""
    return decode(once(messages), CATEGORIES_TOPIC, CATEGORY_FIELDS, ["partition", "offset", "timestamp"])


def decode_budgets(messages: DataFrame) -> Decoded:
    """Categories-budget topic -> budget changelog rows in arrival order."""
    return decode(once(messages), BUDGETS_TOPIC, BUDGET_FIELDS, ["partition", "offset", "timestamp"])


_FIELDS = {TRANSACTIONS_TOPIC: (TRANSACTION_FIELDS, ["partition", "offset"]),
           CATEGORIES_TOPIC: (CATEGORY_FIELDS, ["partition", "offset", "timestamp"]),
           BUDGETS_TOPIC: (BUDGET_FIELDS, ["partition", "offset", "timestamp"])}


def kafka_messages(spark, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest",
                   stream: bool = True) -> DataFrame:
    """Read topics from a Kafka cluster (needs the Spark Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())


def ingest_stream(stream: DataFrame, topic: str, output: str, checkpoint: str, available_now: bool = True):
    """Decode a stream of broker rows of one topic into ``output/rows`` and
    ``output/quarantine``, each message once."""
    def decode_topic(messages: DataFrame) -> Decoded:
        return decode(messages, topic, *_FIELDS[topic])
    return ingest_batches(stream.where(F.col("topic") == topic), decode_topic, ["partition", "offset"], output, checkpoint, available_now)


def ingest_batches(stream: DataFrame, decoder: Callable[[DataFrame], Decoded], key: list[str], output: str, checkpoint: str,
                   available_now: bool = True):
    """Store what ``decoder`` makes of each micro-batch.  A message delivered
    again, in the same batch or any later one, is dropped because its ``key`` is
    stored already.  Each micro-batch overwrites its own ``batch=<id>`` folders,
    so a batch replayed after a restart from the checkpoint rewrites the same
    files."""
    def stored_messages(batch: DataFrame, batch_id: int) -> DataFrame:
        """Keys that earlier batches stored, within the offsets of this one."""
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        tables = [batch.sparkSession.read.parquet(f"{output}/{name}").select(*key, "batch") for name in ("rows", "quarantine")]
        return (tables[0].unionByName(tables[1])
                .where((F.col("batch") < batch_id) & F.col("offset").between(low, high)).drop("batch"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = once(batch).persist()
        new = batch.join(stored_messages(batch, batch_id), key, "left_anti") if batch_id else batch
        decoded = decoder(new)
        decoded.rows.write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        decoded.quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
