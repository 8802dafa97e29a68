"""Running totals per key in arrival order, without one task per key.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, which a hot customer or merchant turns into a straggler.  Here rows are
range-partitioned on ``(key, order)``, so a hot key is split over several
contiguous partitions.  Each partition computes local running totals, and a
key continued from earlier partitions receives their totals as an offset.
Only the first key of a partition can continue from earlier partitions, so
the offset table has at most one row per partition: a proven bound that
makes broadcasting it safe.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"


def _key_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """For each row of a sorted batch, the position where its key begins."""
    begins = np.zeros(len(batch), np.bool_)
    begins[0] = True
    for key in keys:
        column = batch.column(key)
        begins[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False).astype(np.bool_)
    return np.maximum.accumulate(np.where(begins, np.arange(len(batch)), 0))


def _key_at(batch: pa.RecordBatch, keys: list[str], row: int) -> tuple:
    return tuple(batch.column(key)[row].as_py() for key in keys)


def _local_scan(keys: list[str], value: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key, carry_sum, carry_count = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            starts = _key_starts(batch, keys)
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(values)
            sums -= (sums - values)[starts]
            counts = np.arange(len(batch)) - starts + 1
            if _key_at(batch, keys, 0) == carry_key:
                sums[starts == 0] += carry_sum
                counts[starts == 0] += carry_count
            carry_key, carry_sum, carry_count = _key_at(batch, keys, -1), sums[-1], counts[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums), pa.array(counts)],
                                             names=[*batch.schema.names, "_local_sum", "_local_count"])
    return scan


def running_totals(df: DataFrame, keys: list[str], order: str, value: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``running_sum`` and ``running_count``: the sum of the integer column
    ``value`` and the number of rows of the same key with ``order`` up to and
    including the row's own.  Keys must be non-null and ``order`` unique
    within a key.  The result is checkpointed so its partition layout is
    fixed before offsets are applied."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(k).asc() for k in keys], F.col(order).asc())
              .sortWithinPartitions(*keys, order)
              .withColumn(PART, F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [
        T.StructField("_local_sum", T.LongType()), T.StructField("_local_count", T.LongType())])
    local = ranged.mapInArrow(_local_scan(keys, value), schema).checkpoint()

    totals = (local.groupBy(PART, *keys)
              .agg(F.max("_local_count").alias("_n"), F.max_by("_local_sum", "_local_count").alias("_s")))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.select(PART, *keys, F.sum("_s").over(earlier).alias("_off_sum"),
                             F.sum("_n").over(earlier).alias("_off_count"))
               .where(F.col("_off_count").isNotNull()))
    return (local.join(F.broadcast(offsets), [PART, *keys], "left")
            .withColumn("running_sum", F.col("_local_sum") + F.coalesce("_off_sum", F.lit(0)))
            .withColumn("running_count", F.col("_local_count") + F.coalesce("_off_count", F.lit(0)))
            .drop(PART, "_local_sum", "_local_count", "_off_sum", "_off_count"))


def _carry_forward(keys: list[str], values: list[str], columns: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key, carried, last = None, None, None
        for batch in batches:
            if not len(batch):
                continue
            starts, rows = _key_starts(batch, keys), np.arange(len(batch))
            is_version = batch.column("_kind").to_numpy(zero_copy_only=False) == 0
            # The values of the last batch's key stand in front of the batch's own.
            source = np.maximum.accumulate(np.where(is_version, rows, -1))
            source = np.where(source >= starts, source + 1, -1)
            if carried is not None and _key_at(batch, keys, 0) == carry_key:
                source[(starts == 0) & (source < 0)] = 0
            found = source >= 0
            at = pa.array(source, mask=~found)
            filled = {}
            for v in values:
                column = batch.column(v)
                front = column[:1].take(pa.array([None], pa.int64())) if carried is None else carried[v]
                filled[v] = pa.concat_arrays([front, column]).take(at)
            out = {name: filled.get(name, batch.column(name)) for name in batch.schema.names}
            out |= {"_needs": pa.array(~found), "_has": pa.array(np.zeros(len(batch), np.bool_))}
            carry_key, last = _key_at(batch, keys, -1), batch.slice(len(batch) - 1)
            carried = {v: filled[v][-1:] for v in values} if found[-1] else None
            whole = pa.RecordBatch.from_arrays([out[c] for c in columns], names=columns)
            yield whole.filter(pc.equal(batch.column("_kind"), 1))
        if last is not None:
            kept = {name: last.column(name) for name in [PART, *keys]} | (carried or {})
            kept |= {"_kind": pa.array([2], last.column("_kind").type), "_needs": pa.array([False]), "_has": pa.array([carried is not None])}
            yield pa.RecordBatch.from_arrays([kept[c] if c in kept else pa.nulls(1, last.column(c).type) for c in columns], names=columns)
    return scan


def as_of_lookup(facts: DataFrame, versions: DataFrame, keys: list[str], order: str, values: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Facts with the ``values`` of the latest version of their key whose
    ``valid_from`` is at most the fact's ``order`` (a null ``valid_from`` is
    in force from the start; on a tie the version counts as earlier).  Facts
    with no version in force are dropped.

    Facts and versions are range-partitioned together on (key, order) and
    each partition carries the latest version forward; a key continued from
    earlier partitions takes the carry of the last earlier partition that
    held its versions.  Only a partition's first key can continue, so the
    carry table has at most one row per partition.  No key is gathered into
    one task and no fact meets more than one version."""
    spark = facts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact_cols = facts.columns
    low = F.lit(-(1 << 63)).cast("long")
    # Version rows get placeholders for the facts' integral columns: a null
    # would turn a long column into floats inside the task and lose digits.
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    fillers = [(F.lit(0) if isinstance(facts.schema[c].dataType, integral) else F.lit(None))
               .cast(facts.schema[c].dataType).alias(c)
               for c in fact_cols if c not in keys and c not in values]
    v = versions.select(*keys, *fillers, F.coalesce(F.col("valid_from"), low).alias("_order"),
                        F.lit(0).alias("_kind"), *values)
    f = facts.select(*fact_cols, F.col(order).alias("_order"), F.lit(1).alias("_kind"))
    both = f.unionByName(v, allowMissingColumns=True)
    ranged = (both.repartitionByRange(n, *[F.col(k).asc() for k in keys], F.col("_order").asc(),
                                      F.col("_kind").asc())
              .sortWithinPartitions(*keys, "_order", "_kind")
              .withColumn(PART, F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_needs", T.BooleanType()),
                                                  T.StructField("_has", T.BooleanType())])
    scanned = ranged.mapInArrow(_carry_forward(keys, values, schema.fieldNames()), schema).checkpoint()

    carries = scanned.where(F.col("_kind") == 2).select(PART, *keys, *values, F.lit(1).alias("_slot"), "_has")
    needs = (scanned.where((F.col("_kind") == 1) & F.col("_needs")).select(PART, *keys).distinct()
             .select(PART, *keys, *[F.lit(None).alias(c) for c in values], F.lit(0).alias("_slot"),
                     F.lit(False).alias("_has")))
    for c in values:
        needs = needs.withColumn(c, F.col(c).cast(versions.schema[c].dataType))
    earlier = Window.partitionBy(*keys).orderBy(PART, "_slot").rowsBetween(Window.unboundedPreceding, -1)
    found = F.last(F.when(F.col("_has"), F.struct(*values)), ignorenulls=True).over(earlier)
    offsets = (carries.unionByName(needs).withColumn("_found", found)
               .where((F.col("_slot") == 0) & F.col("_found").isNotNull())
               .select(PART, *keys, *[F.col(f"_found.{c}").alias(f"_carried_{c}") for c in values]))
    facts_out = scanned.where(F.col("_kind") == 1).join(F.broadcast(offsets), [PART, *keys], "left")
    for c in values:
        facts_out = facts_out.withColumn(c, F.when(F.col("_needs"), F.col(f"_carried_{c}")).otherwise(F.col(c)))
    has_value = ~F.col("_needs") | F.col(f"_carried_{values[0]}").isNotNull() if values else F.lit(True)
    return facts_out.where(has_value).select(*fact_cols, *values)
