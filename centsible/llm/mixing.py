"""Mix sources into a training set in given proportions.

The words of a source form one long stream, cut into blocks of fixed length.
The training set is a row of slots, divided into shards; each slot takes one
block.  For each shard it is drawn how many slots every source gets.  A source's
slots then walk through its blocks in a pseudorandom order, a new one for every
pass, so no block comes up again before all others of its source have.

Everything here is made of Spark's own functions.  Sums along a source are taken
in two steps, within groups of bounded size and over the groups, so a source
that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_root

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source, and shards of the mix, that are summed up in one task.
GROUP_DOCUMENTS, GROUP_SHARDS = 4_096, 64
SHARD_SLOTS = 4_096
#: Slots that one task draws.
TASK_SLOTS = 200_000
#: Steps that shuffle the block numbers of a source.
SHUFFLE_STEPS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def chance(*key: Column) -> Column:
    """A fixed pseudorandom number from 0 to below 1 for each key."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sized_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """``key, source, size, part``: every document once, its words counted; of
    several rows of a key the longest counts."""
    found = docs.select(F.col(key).alias("key"), F.struct(word_count(F.col(text)).alias("size"), F.col(source).alias("source")).alias("row"))
    rows = found.groupBy("key").agg(F.max("row").alias("row")).select("key", "row.source", "row.size").checkpoint()
    parts = -(-rows.count() // GROUP_DOCUMENTS)
    return rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts or 1)))


def with_targets(sources: DataFrame, weights: tuple[int, ...], limit: int) -> DataFrame:
    """Sources (``source, source_size``) with their number in code-point order,
    nulls last, and the words the mix should take from them, ``target``.

    All targets add up to all sizes and follow the repeating ``weights``, but
    none exceeds ``limit`` times its source; the rest share what it leaves.
    Sources reach their limit in the order of limit to weight, so the share per
    weight is known once it is clear how many of them do."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (sources.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
            .withColumn("most", limit * F.col("source_size"))
            .withColumn("share", share)
            .withColumn("level", F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))).over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def shuffled(place: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom reordering of the numbers below ``size``: each step pairs
    them by reflection and swaps every pair or leaves it."""
    def step(x: Column, turn: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, mirrored)) % 2 == 0, x).otherwise(mirrored)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_STEPS)), place, step)


def drawn_slots(sources: DataFrame, block_words: int, limit: int, seed: int) -> DataFrame:
    """``shard, slot, number, block`` for every slot of the mix.

    A shard's source counts are a multinomial draw in strata: its slots divide
    the range of chances evenly, and each draws from its own stretch.  Counts so
    differ from the expected ones by less than two."""
    due = sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    due = due.withColumn("expected", F.col("blocks") * F.col("target") / F.col("source_size"))
    everything, so_far = Window.partitionBy(F.lit(0)), Window.orderBy("number")
    total = F.sum("expected").over(everything)
    ends = (due.withColumn("slots", F.greatest(F.lit(1), F.round(total).cast("long")))
            .withColumn("to", F.when(F.col("number") == F.max("number").over(everything), 1.0).otherwise(F.sum("expected").over(so_far) / total))
            .withColumn("from", F.lag("to", 1, 0.0).over(so_far)))
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {SHARD_SLOTS * GROUP_SHARDS}"))).alias("group")
    spread = ends.select("number", "blocks", "slots", "from", "to", groups).repartition("number", "group")
    shards = spread.select("*", F.explode(F.expr(
        f"sequence(group * {GROUP_SHARDS}, least((group + 1) * {GROUP_SHARDS} - 1, (slots - 1) div {SHARD_SLOTS}))")).alias("shard"))
    size = F.least(F.lit(SHARD_SLOTS), F.col("slots") - F.col("shard") * SHARD_SLOTS)

    def slots_below(end: str) -> Column:
        """Slots of the shard whose chance is below ``end``."""
        whole = F.floor(F.col(end) * size)
        return F.when(F.col(end) >= 1, size).otherwise(
            whole + (chance(F.lit(seed), F.col("shard"), whole) < F.col(end) * size - whole).cast("long"))
    counted = shards.withColumn("first", slots_below("from")).withColumn("count", slots_below("to") - F.col("first"))
    within = Window.partitionBy("number", "group").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    over_groups = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.groupBy("number", "group").agg(F.sum("count").alias("count")).select(
        "number", "group", F.coalesce(F.sum("count").over(over_groups), F.lit(0)).alias("start"))
    placed = counted.withColumn("earlier", F.coalesce(F.sum("count").over(within), F.lit(0))).join(starts, ["number", "group"])
    tasks = 1 + int((due.agg(F.sum("expected")).first()[0] or 0) // TASK_SLOTS)
    slots = (placed.where("count > 0").repartition(tasks, "number", "shard").select("shard", "number", "blocks", "first", (F.col("start") + F.col("earlier")).alias("start"),
                                              F.explode(F.expr("sequence(0L, count - 1)")).alias("n"))
             .withColumn("turn", F.col("start") + F.col("n")).where(F.col("turn") < limit * F.col("blocks")))
    order = shuffled(F.expr("turn % blocks"), F.col("blocks"), F.lit(seed), F.col("number"), F.expr("turn div blocks"))
    return slots.select("shard", (F.col("first") + F.col("n")).alias("slot"), "number", order.alias("block"))


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (1, 2, 3),
            limit: int = 3, block_words: int = 32, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws from.

    The mix has ``shard, slot, key, start, words``: words ``start`` to ``start +
    words - 1`` (from 0) of document ``key`` fill that slot of that shard, those
    of several documents in the order of ``place``.  The documents are ``key,
    source, size, source_size, target``, one row each: the words of the
    document and its source, and those that the mix should take from the source.
    What it takes is near that, and no word comes more than ``limit`` times.

    A word is a run of anything but blanks, tabs and line ends.  Null texts have
    none; null sources form one.  Equal input gives an equal mix, however it is
    partitioned."""
    scratch_root(docs.sparkSession)
    sized = sized_documents(docs, key, text, source)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")).checkpoint()
    sources = with_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, limit).checkpoint()
    over_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(over_parts), F.lit(0)))
              .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "part_start", "number", "source_size", "target"))
    within = Window.partitionBy("source", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
              .withColumn("begin", F.col("part_start") + F.col("earlier"))
              .select("key", "source", "size", "source_size", "target", "number", "begin").checkpoint())
    blocks = (placed.where("size > 0")
              .select("key", "size", "number", "begin", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")).alias("block"))
              .withColumn("start", F.greatest(F.lit(0), F.col("block") * block_words - F.col("begin")))
              .withColumn("words", F.least("size", (F.col("block") + 1) * block_words - F.col("begin")) - F.col("start"))
              .withColumn("place", F.greatest(F.lit(0), F.col("begin") - F.col("block") * block_words)))
    # Spark cannot foresee how many slots are drawn and might send them all to every task.
    mix = drawn_slots(sources, block_words, limit, seed).hint("merge").join(blocks, ["number", "block"]).select("shard", "slot", "place", "key", "start", "words")
    return mix, placed.select("key", "source", "size", "source_size", "target")


def slot_texts(mix: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``shard, slot, text``: the words that fill every slot, joined by blanks."""
    words = F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.col("start").cast("int") + 1, F.col("words").cast("int"))
    found = mix.join(docs.select(F.col(key).alias("key"), F.col(text).alias(text)), "key").select("shard", "slot", "place", words.alias("found"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "found")))
    return found.groupBy("shard", "slot").agg(F.array_join(F.flatten(F.transform(ordered, lambda part: part["found"])), " ").alias("text"))
