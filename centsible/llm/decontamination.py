"""Find passages of benchmark items in documents, also with some words replaced.

A spaced seed is a fixed mask over consecutive words that compares only some of
them, so a replaced word under a gap does no harm.  ``MASKS`` is chosen so that
of any ``WINDOW`` aligned words with at most ``SUBSTITUTIONS`` replaced, at
least one mask fits between the replacements.  Items shorter than a window are
found by their first words and must match whole.  Hashes of the masked words of
benchmark and documents are joined, and each hit is verified by comparing the
item with the document word by word around it.  Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root

WINDOW = 13
SUBSTITUTIONS = 2
#: Word offsets that each seed compares.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 2, 5, 7, 8))
#: The seed of items shorter than ``WINDOW``, laid at their first word only.
SHORT_MASK = (0, 1, 2, 3, 4)
#: Seeds of the benchmark, and documents with hits, up to which they are sent to all executors, at 24 bytes each.
BROADCAST_SEEDS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """``id, place, seed`` of rows with ``id, words``: the hash of each mask laid
    at each word of a text."""
    last = F.size("words") - min(map(max, masks)) - 1
    placed = texts.where(last >= 0).select("id", "words", F.explode(F.sequence(F.lit(0), last)).alias("place"))
    hashes = [F.when(F.col("place") + max(mask) < F.size("words"),
                     F.xxhash64(F.lit(str(mask)), *(F.get("words", F.col("place") + offset) for offset in mask)))
              for mask in masks]
    return placed.select("id", "place", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item_key, matched_words, item_words, first_word``: documents that
    hold part of a benchmark item, one row per document and item.

    They share ``WINDOW`` consecutive words with at most ``SUBSTITUTIONS``
    replaced.  Items shorter than that must stand there whole and unchanged, and
    those of fewer than five words take no part.  Null and empty texts match
    nothing; repeated rows count once."""
    scratch_root(docs.sparkSession)
    own = docs.select(F.col(key).alias("id"), words_of(F.col(text)).alias("words"))
    items = (benchmark.select(F.col(item_key).alias("id"), words_of(F.col(item_text)).alias("words"))
             .where(F.size("words") >= len(SHORT_MASK)).distinct())
    short = F.size("words") < WINDOW
    wanted, masks = seeds(items.where(~short)), MASKS
    words, shortest = items.agg(F.sum(F.size("words")), F.min(F.size("words"))).first()
    if shortest and shortest < WINDOW:
        masks = (*MASKS, SHORT_MASK)
        wanted = wanted.unionByName(seeds(items.where(short), (SHORT_MASK,)).where("place = 0"))
    wanted = wanted.select(F.col("id").alias("item"), F.col("place").alias("item_place"), "seed").distinct()
    if (words or 0) * len(masks) <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (seeds(own, masks).join(wanted, "seed")
            .select("id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct().checkpoint())
    if hits.count() <= BROADCAST_SEEDS:
        own = own.join(F.broadcast(hits.select("id").distinct()), "id", "left_semi")
    equal = F.transform("item_words", lambda word, i: (i + F.col("shift") >= 0) & F.coalesce(
        F.get("words", F.greatest(i + F.col("shift"), F.lit(0))) == word, F.lit(False)))
    in_window = F.exists(F.sequence(F.lit(1), F.size("equal") - WINDOW + 1), lambda start: F.size(
        F.filter(F.slice("equal", start, WINDOW), lambda same: same)) >= WINDOW - SUBSTITUTIONS)
    enough = F.when(F.size("equal") < WINDOW, F.forall("equal", lambda same: same)).otherwise(in_window)
    verified = (hits.join(items.select(F.col("id").alias("item"), F.col("words").alias("item_words")), "item")
                .join(own, "id").select("id", "item", "shift", equal.alias("equal")).where(enough))
    found = F.struct(F.size(F.filter("equal", lambda same: same)).alias("matched_words"), F.size("equal").alias("item_words"),
                     F.greatest("shift", F.lit(0)).alias("first_word"))
    return (verified.groupBy("id", "item").agg(F.max(found).alias("found"))
            .select(F.col("id").alias(key), F.col("item").alias(item_key), "found.*"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no part of any benchmark item, all columns kept."""
    found = benchmark_overlaps(docs, benchmark, key, text).select(F.col(key)).distinct()
    return docs.join(found, key, "left_anti")
