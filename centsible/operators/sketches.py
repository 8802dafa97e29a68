"""Approximate aggregates with bounded memory and mergeable partial results.

* Distinct customers per merchant and month: an HLL sketch per group
  (``hll_sketch_agg``).  Sketches ignore repeated values, so the landed rows
  need no de-duplicating shuffle, and sketches from any partitioning or
  micro-batch merge with ``hll_union_agg``.
* Amount quantiles: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy-hitter merchants: a Misra-Gries summary with ``k`` counters per
  month and partition, merged per month.  Counts never overcount and
  undercount by at most N / (k + 1).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import local_date
from .quality import distinct_transactions, reject_reason

# log2 of the HLL register count: relative standard error ~1.04 / 2**7 = 0.8%.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters per month: undercount at most N / (HEAVY_HITTER_COUNTERS + 1).
HEAVY_HITTER_COUNTERS = 199


def _month_cols(tz: str):
    day = local_date("ts", tz)
    return [F.month(day).alias("month"), F.year(day).alias("year")]


def distinct_customer_sketches(txns: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mergeable HLL sketch of customer ids per merchant code and month."""
    return (txns.where(reject_reason().isNull())
            .select("merchant_code", *_month_cols(tz), "customer_id")
            .groupBy("merchant_code", "month", "year")
            .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("customers_sketch")))


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimates from (possibly several partial) sketches per group."""
    return (sketches.groupBy("merchant_code", "month", "year")
            .agg(F.hll_union_agg("customers_sketch").alias("s"))
            .select("merchant_code", "month", "year",
                    F.hll_sketch_estimate("s").cast("long").alias("approx_customers")))


def approx_spend_quantiles(categorised: DataFrame, tz: str = "UTC") -> DataFrame:
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (categorised.select("category", *_month_cols(tz), "amount")
            .groupBy("category", "month", "year")
            .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("q"))
            .select("category", "month", "year", "txn_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def _reducer(k: int):
    """Misra-Gries reduction to at most k counters (a closure, so tasks need
    nothing but the standard library)."""
    def reduce(counts: dict) -> dict:
        if len(counts) <= k:
            return counts
        cut = sorted(counts.values(), reverse=True)[k]
        return {code: n - cut for code, n in counts.items() if n > cut}
    return reduce


_SUMMARY = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("merchant_code", T.StringType()), T.StructField("approx_count", T.LongType()),
    T.StructField("rows_seen", T.LongType()),
])


def _partition_summaries(k: int):
    reduce = _reducer(k)
    columns = [f.name for f in _SUMMARY.fields]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for (year, month), group in pdf.groupby(["year", "month"], sort=False):
                counters = summaries.setdefault((year, month), {})
                for code, n in group["merchant_code"].value_counts().items():
                    counters[code] = counters.get(code, 0) + int(n)
                summaries[(year, month)] = reduce(counters)
                seen[(year, month)] = seen.get((year, month), 0) + len(group)
        out = [(y, m, code, n, 0) for (y, m), c in summaries.items() for code, n in c.items()]
        out += [(y, m, None, 0, n) for (y, m), n in seen.items()]
        if out:
            yield pd.DataFrame(out, columns=columns)
    return summarise


def _merge(k: int):
    reduce = _reducer(k)
    columns = [f.name for f in _SUMMARY.fields]

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        total = int(pdf["rows_seen"].sum())
        counts = pdf.dropna(subset=["merchant_code"]).groupby("merchant_code")["approx_count"].sum()
        kept = reduce({c: int(n) for c, n in counts.items()})
        year, month = int(pdf["year"].iloc[0]), int(pdf["month"].iloc[0])
        rows = [(year, month, c, n, total) for c, n in kept.items()]
        return pd.DataFrame(rows, columns=columns)
    return merge


def heavy_hitter_merchants(txns: DataFrame, tz: str = "UTC", k: int = HEAVY_HITTER_COUNTERS,
                           min_share: float | None = None) -> DataFrame:
    """Merchant codes holding at least ``min_share`` (default 1 / (k + 1)) of
    a month's rows by the Misra-Gries lower bound; at most k codes a month."""
    share = min_share if min_share is not None else 1.0 / (k + 1)
    rows = (distinct_transactions(txns, ["merchant_code", "ts"]).where(F.col("merchant_code").isNotNull())
            .select("merchant_code", *_month_cols(tz)))
    partial = rows.mapInPandas(_partition_summaries(k), _SUMMARY)
    merged = partial.groupBy("year", "month").applyInPandas(_merge(k), _SUMMARY)
    return (merged.where(F.col("approx_count") >= F.col("rows_seen") * F.lit(share))
            .select("month", "year", "merchant_code", "approx_count"))
