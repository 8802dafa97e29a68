"""Drop lines that many documents share, keeping one copy of each.

The distinct repeated lines are indexed by minimal perfect hashes, one per
shard, that point into compact arrays of fingerprints, document counts and the
last document holding the line.  Documents probe these arrays in place, so
neither texts nor lines are shuffled to meet each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .words import mix

SHARD_LINES = 100_000
#: Shards that executors hold at once, about 2.5 MB each; a larger index is probed in several passes.
SHARDS_PER_PASS = 32
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class PerfectHash:
    """Numbers n known keys from 0 to n - 1.  On each level a key that falls
    alone on its bit keeps it; the others move to the next level."""
    levels: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)) % np.uint64(bits)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, before = [], 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = cls.place(keys, len(levels), 64 * words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ranks = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            levels.append((bits, before + np.concatenate([[0], ranks[:-1]])))
            before += int(ranks[-1])
            keys = keys[~alone[at]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; an unknown key gets any number, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            at = self.place(keys[open_], level, 64 * len(bits))
            word, bit = bits[at >> np.uint64(6)], at & np.uint64(63)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (ranks[at >> np.uint64(6)] + below)[hit]
            open_ = open_[~hit]
        return out


@dataclass
class LineIndex:
    """A shard: for each repeated line its hash, how many documents hold it and
    the last of them."""
    numbers: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineIndex:
        numbers = PerfectHash.build(keys)
        order = np.argsort(numbers.find(keys))
        return cls(numbers, keys[order], counts[order], last[order])

    def surplus(self, keys: np.ndarray, documents: np.ndarray, least: int) -> np.ndarray:
        """Whether a later document holds the same line, and enough do."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), np.bool_)
        at = self.numbers.find(keys)
        return (at >= 0) & (self.fingerprints[at] == keys) & (self.counts[at] >= least) & (documents < self.last[at])


def line_keys(text: Column, shortest: int) -> Column:
    """Hash of each line's trimmed, lower-cased form; 0 for short lines."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(F.char_length(bare) >= shortest, F.xxhash64(F.translate(bare, UPPER, LOWER))).otherwise(F.lit(0).cast("long"))
    return F.transform(F.split(text, "\n", -1), key)


def line_index(docs: DataFrame, key: str, text: str, shortest: int, least: int) -> DataFrame:
    """``shard, keys, counts, last``: the lines found in at least ``least``
    documents as packed arrays, a bounded number to a row."""
    lines = docs.select(F.col(key).alias("doc"), F.explode(F.array_distinct(line_keys(F.col(text), shortest))).alias("line"))
    scratch_root(docs.sparkSession)
    repeated = (lines.where("line <> 0").groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last"))
                .where(F.col("n") >= least).checkpoint())
    shards = max(1, -(-repeated.count() // SHARD_LINES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("line")
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "shards": [shards], "keys": [rows["line"].to_numpy("<i8").tobytes()],
                             "counts": [rows["n"].to_numpy("<i8").tobytes()], "last": [rows["last"].to_numpy("<i8").tobytes()]})
    return (repeated.withColumn("shard", F.pmod("line", F.lit(shards)))
            .groupBy("shard").applyInPandas(pack, "shard long, shards long, keys binary, counts binary, last binary"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 40, least: int = 5) -> DataFrame:
    """The documents with surplus lines removed, plus ``n_lines`` (before) and
    ``n_dropped``.

    Lines are compared without surrounding ASCII white space and with A-Z in
    lower case.  A line of at least ``shortest`` characters that at least
    ``least`` documents hold stays only in the one with the largest key.  Null
    and empty texts are one empty line and become the empty string.  Columns
    named like the two counts are replaced; all others are kept.  ``key`` must
    be a whole number."""
    spark = docs.sparkSession
    filled = docs.withColumn(text, F.coalesce(text, F.lit("")))
    index = line_index(filled, key, text, shortest, least).checkpoint()
    found = index.agg(F.max("shards").alias("shards")).collect()[0]["shards"] or 1
    lines = F.split(F.col(f"row.{text}"), "\n", -1)
    rows = filled.select(F.struct("*").alias("row"), F.transform(F.split(text, "\n", -1), lambda _: F.lit(False)).alias("gone"))
    for first in range(0, found, SHARDS_PER_PASS):
        held = {r["shard"]: (np.frombuffer(r["keys"], "<u8"), np.frombuffer(r["counts"], "<i8"), np.frombuffer(r["last"], "<i8"))
                for r in index.where(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()}
        arrays = spark.sparkContext.broadcast({shard: LineIndex.build(*columns) for shard, columns in held.items()})

        def probe(documents: pd.Series, keys: pd.Series, gone: pd.Series) -> pd.Series:
            sizes = keys.map(len).to_numpy()
            flat = np.concatenate([*keys, np.zeros(0, np.int64)])
            known = np.flatnonzero(flat)
            values = flat[known]
            owners = np.repeat(documents.to_numpy(np.int64), sizes)[known]
            out = np.concatenate([*gone, np.zeros(0, np.bool_)]).astype(np.bool_)
            shard = values % found
            for number, shard_index in arrays.value.items():
                own = np.flatnonzero(shard == number)
                out[known[own]] |= shard_index.surplus(values[own].view(np.uint64), owners[own], least)
            return pd.Series(np.split(out, np.cumsum(sizes)[:-1]))
        probed = F.pandas_udf(probe, "array<boolean>")(F.col(f"row.{key}"), line_keys(F.col(f"row.{text}"), shortest), "gone")
        rows = rows.select("row", probed.alias("gone"))
        if first + SHARDS_PER_PASS < found:
            rows = rows.checkpoint()
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.get("gone", i)), "\n")
    counted = F.col("row").withField(text, kept).withField("n_lines", F.size("gone").cast("long")).withField(
        "n_dropped", F.size(F.filter("gone", lambda dropped: dropped)).cast("long"))
    return rows.select(counted.alias("row")).select("row.*")
