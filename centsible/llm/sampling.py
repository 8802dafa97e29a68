"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def rows_per_label(labelled: DataFrame, key: str, label: str, bound: int) -> DataFrame:
    """At most ``bound`` rows of each label: those whose keys have the smallest
    hashes, so the choice does not depend on how rows are partitioned.  Of a
    frequent label only the rows below a hash that about twice the bound stay
    under are compared, so none of them gathers in one task."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    near = labelled.join(F.broadcast(sizes), label).where(place * F.col("_rows") <= 2 * bound)
    order = Window.partitionBy(label).orderBy(place, key)
    return near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= bound).select(*labelled.columns)
