"""Binary messages decode like a plain reader of one record at a time."""

import datetime as dt
import math
import struct

from pyspark.sql import functions as F

from centsible import jobs, schemas
from centsible.sources import avro
from centsible.sources.tables import read_table


def long(number: int) -> bytes:
    bits, out = (number << 1) ^ (number >> 63), b""
    while bits > 127:
        out, bits = out + bytes([bits & 127 | 128]), bits >> 7
    return out + bytes([bits])


def text(value: str) -> bytes:
    return long(len(value.encode())) + value.encode()


def read_one(value: bytes, layout) -> list | None:
    """The fields of a value that is exactly one record, else None."""
    at, out = 0, []

    def number():
        nonlocal at
        bits = shift = 0
        while True:
            byte = value[at]
            bits, shift, at = bits | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return (bits >> 1) ^ -(bits & 1)
    try:
        for _, kind in layout:
            if kind == "double":
                out.append(struct.unpack("<d", value[at:at + 8])[0])
                at += 8
            elif kind == "long":
                out.append(number())
            else:
                length = number()
                if not 0 <= length <= len(value) - at:
                    return None
                out.append(value[at:at + length].decode())
                at += length
    except (IndexError, struct.error, UnicodeDecodeError):
        return None
    return out if at == len(value) else None


def test_feed_equals_reading_records_one_by_one(spark, odd):
    messages = {(r.topic, r.partition, r.offset): r.value for r in read_table(spark, odd, "avro_feed").collect()}
    want = {}
    for (topic, *key), value in messages.items():
        found = read_one(bytes(value), avro.LAYOUTS[topic]) if value is not None else None
        if found and (topic != "transactions" or avro.FIRST_MILLIS <= found[-1] <= avro.LAST_MILLIS):
            want[topic, *key] = dict(zip([name for name, _ in avro.LAYOUTS[topic]], found))
    rows = jobs.ingest_avro_transaction_feed(spark, odd).withColumn("millis", F.unix_millis("ts")).collect()
    assert len(rows) == len(want) < len(messages)
    for row in rows:
        own = want[row.topic, row.partition, row.offset]
        assert repr({name: row[name] for name in avro.FIELDS}) == repr({name: own.get(name) for name in avro.FIELDS})


def test_bad_messages_are_quarantined(spark):
    """The messages are made up; the first two are well formed."""
    record = lambda amount=1.5, millis=1_700_000_000_000, desc="": b"".join(map(text, ["a", "b", "c", desc])) + struct.pack("<d", amount) + text("DEBIT") + long(millis)
    good = record()
    values = [good, record(math.nan, -1, "é" * 200), good[:-1], good + b"\0", b"\0" + good, b"", None, b'{"a": 1}', record(millis=10 ** 18),
              good.replace(b"\x02b", b"\x02\xff"), b"\x01" + good, b"\xff" * 12, long(2 ** 62) + good]
    rows = [(None, value, "transactions", 0, i, dt.datetime(2024, 1, 1), 1) for i, value in enumerate(values)]
    rows += [rows[0], (None, text("x") * 3, "categories", 0, 0, dt.datetime(2024, 1, 1), 1), (None, good, "other", 0, 0, dt.datetime(2024, 1, 1), 1)]
    decoded = avro.decode(spark.createDataFrame(rows, schemas.BROKER_MESSAGES))
    found = {(r.topic, r.offset): r for r in decoded.rows.collect()}
    assert set(found) == {("transactions", 0), ("transactions", 1), ("categories", 0)} and decoded.rows.count() == 3
    assert math.isnan(found["transactions", 1].amount) and found["categories", 0].amount is None
    reasons = {r.offset: r.reason for r in decoded.quarantine.collect()}
    assert set(reasons) == set(range(2, len(values)))
    assert [reasons[i] for i in (2, 3, 6, 8, 9)] == [avro.MALFORMED, avro.LEFT_OVER, avro.NULL_VALUE, avro.OUT_OF_RANGE, avro.NOT_TEXT]


def test_stream_equals_batch(spark, small, tmp_path):
    messages = read_table(spark, small, "avro_feed")
    messages.where("offset % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/feed")
    messages.where("offset % 2 = 1 OR offset % 10 = 0").coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    stream = spark.readStream.schema(schemas.BROKER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed")
    avro.ingest_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got, want = spark.read.parquet(f"{tmp_path}/out/rows").drop("batch"), avro.decode(messages).rows
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
