"""Decode broker messages whose values are bare Avro binary records.

The records have no header, so each topic's layout is fixed here.  A whole
batch of messages is decoded together, field by field: every message keeps a
position in the joined bytes, and one step reads the same field of all of them.
A message that is not exactly one record of its topic goes to a quarantine with
its raw bytes and a reason.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import feed
from .feed import BUDGETS_TOPIC, CATEGORIES_TOPIC, MESSAGE_KEY, NULL_VALUE, OUT_OF_RANGE, TRANSACTIONS_TOPIC, Decoded

MALFORMED = "malformed_record"
LEFT_OVER = "left_over_bytes"
NOT_TEXT = "invalid_text"

#: Fields of each topic's records in their order.
LAYOUTS = {
    TRANSACTIONS_TOPIC: [("transaction_id", "string"), ("customer_id", "string"), ("merchant_code", "string"), ("transaction_desc", "string"),
                         ("amount", "double"), ("amount_type", "string"), ("millis", "long")],
    CATEGORIES_TOPIC: [("category", "string"), ("merchant_name", "string"), ("merchant_code", "string")],
    BUDGETS_TOPIC: [("customer_id", "string"), ("category", "string"), ("monthly_budget", "double")],
}
FIELDS = dict(field for layout in LAYOUTS.values() for field in layout)
RECORD = ", ".join(f"{name} {kind}" for name, kind in {**FIELDS, "reason": "string"}.items())
#: First and last millisecond of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, feed.LATEST_MILLIS


def read_longs(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zigzag numbers of variable length at the positions ``at``: their values,
    where they end, and whether each is complete."""
    bits, at = np.zeros(len(at), np.uint64), at.copy()
    going, whole = np.ones(len(at), np.bool_), np.zeros(len(at), np.bool_)
    for place in range(10):
        going &= at < ends
        byte = np.where(going, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
        bits |= (byte & np.uint64(127)) << np.uint64(7 * place)
        at += going
        whole |= going & (byte < (128 if place < 9 else 2))
        going &= byte >= 128
    return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(np.int64), at, whole


def decode_records(values: list[bytes], layout: list[tuple[str, str]]) -> pd.DataFrame:
    """One row per value with the fields of ``layout`` and a ``reason``, null for
    values that are exactly one record."""
    joined = b"".join(values) + bytes(8)
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(value) for value in values])
    at = ends - [len(value) for value in values]
    fine, text, out = np.ones(len(values), np.bool_), np.ones(len(values), np.bool_), {}
    for name, kind in layout:
        if kind == "double":
            fine &= at + 8 <= ends
            at = np.where(fine, at, 0)
            out[name] = data[at[:, None] + np.arange(8)].copy().view("<f8")[:, 0]
            at = at + 8
            continue
        number, at, whole = read_longs(data, at, ends)
        fine &= whole
        if kind == "long":
            out[name] = number
            continue
        fine &= (number >= 0) & (number <= ends - at)
        number = np.where(fine, number, 0)
        found = []
        for row, (start, length) in enumerate(zip(at.tolist(), number.tolist())):
            try:
                found.append(joined[start:start + length].decode())
            except UnicodeDecodeError:
                found.append(None)
                text[row] = False
        out[name] = found
        at = at + number
    reason = np.select([~fine, at != ends, ~text], [MALFORMED, LEFT_OVER, NOT_TEXT], "")
    return pd.DataFrame(out).assign(reason=np.where(reason == "", None, reason))


def decode(messages: DataFrame) -> Decoded:
    """Typed rows and quarantined messages of the three topics.

    Rows have the message's ``topic, partition, offset, timestamp`` and all
    fields of all topics; those its topic lacks are null.  A message delivered
    several times counts once; other topics are left out."""
    @F.pandas_udf(RECORD)
    def record(topics: pd.Series, values: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({name: pd.Series(0, topics.index) if kind == "long" else pd.Series(None, topics.index, object if kind == "string" else float)
                            for name, kind in FIELDS.items()}).assign(reason=NULL_VALUE)
        for topic, layout in LAYOUTS.items():
            own = topics.index[(topics == topic) & values.notna()]
            if len(own):
                found = decode_records([bytes(value) for value in values[own]], layout)
                out.loc[own, found.columns] = found.set_index(own)
        return out
    own = feed.once(messages.where(F.col("topic").isin(list(LAYOUTS))))
    # Not deterministic: Spark would otherwise decode anew wherever a field is used.
    read = own.withColumn("record", record.asNondeterministic()("topic", "value"))
    late = (F.col("topic") == TRANSACTIONS_TOPIC) & ~F.col("record.millis").between(FIRST_MILLIS, LAST_MILLIS)
    read = read.withColumn("reason", F.coalesce("record.reason", F.when(late, F.lit(OUT_OF_RANGE))))

    def number(name: str, topic: str) -> F.Column:
        """On the way from Python, numbers that are NaN turn into nulls."""
        return F.when(F.col("topic") == topic, F.coalesce(f"record.{name}", F.lit(float("nan")))).alias(name)
    rows = read.where("reason IS NULL").select(
        *MESSAGE_KEY, "timestamp", "record.transaction_id", "record.customer_id", "record.merchant_code", "record.transaction_desc",
        number("amount", TRANSACTIONS_TOPIC), "record.amount_type",
        F.when(F.col("topic") == TRANSACTIONS_TOPIC, F.timestamp_millis("record.millis")).alias("ts"),
        "record.category", "record.merchant_name", number("monthly_budget", BUDGETS_TOPIC))
    return Decoded(rows, read.where("reason IS NOT NULL").select(*feed.QUARANTINED))


def ingest_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Decode a stream of broker rows of all three topics into ``output/rows``
    and ``output/quarantine``, each message once."""
    return feed.ingest_batches(stream, decode, MESSAGE_KEY, output, checkpoint, available_now)
