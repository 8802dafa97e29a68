"""The live spend tracker: categorise, compare and explain as one stream.

One streaming query reads a tagged union of three streams (transactions,
directory updates, budget updates), so a budget arriving alone still
triggers a micro-batch.  Each micro-batch, inside ``foreachBatch``:

1. appends the dimension updates to their changelog tables;
2. categorises the batch's transactions with the directory version in force
   at each row's ``seq`` (an equi-join plus a range condition on the
   changelog history) and appends them, and the rejects;
3. adds the batch to durable monthly totals (budgeted or not);
4. compares the month keys the batch touched, plus keys released by a
   pair's first budget, using the budget in force at each key's last
   ``seq``; upserts the comparisons and, for changed keys only, the insights;
5. marks the compared transactions processed.

Every table is written as version ``batch_id + 1`` from the state below that
version, so a batch replayed after a crash rewrites identical rows.  Totals
live in a table rather than in operator state, so they survive restarts and
never expire: an old transaction restates its own month.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import categorise as cat
from ..operators import dimensions as dim
from ..operators import insights, quality, spend
from ..plans import stages
from ..plans.store import TableStore
from ..schemas import MONTH_KEY
from ..session import shuffles_for

TXN, DIRECTORY_UPDATE, BUDGET_UPDATE = "txn", "directory_update", "budget_update"
DIRECTORY_LOG = "directory_changelog"
BUDGET_LOG = "budget_changelog"
#: The baseline budgets as first read, and what was edited in them since.
BASELINE_BUDGETS, BUDGET_EDITS = "baseline_budgets", "budget_edits"
PAIR = ["customer_id", "category"]


def _zero_part() -> list:
    """Changelogs are not split by month: one constant partition."""
    return [F.lit(0).alias("year"), F.lit(0).alias("month")]

DIRECTORY_LOG_SCHEMA = T.StructType(schemas.DIRECTORY_UPDATES.fields + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
BUDGET_LOG_SCHEMA = T.StructType(schemas.BUDGET_UPDATES.fields + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])

BASELINE_SCHEMA = T.StructType([field for field in BUDGET_LOG_SCHEMA.fields if field.name != "seq"])


@dataclass
class TrackerInputs:
    """Where the streams come from, and the static baseline tables."""

    transactions: DataFrame       # streaming, schema TRANSACTIONS
    directory_updates: DataFrame  # streaming, schema DIRECTORY_UPDATES
    budget_updates: DataFrame     # streaming, schema BUDGET_UPDATES
    directory: DataFrame          # static baseline
    budgets: DataFrame            # static baseline
    reread_budgets: Callable[[], DataFrame] | None = None  # the baseline as it is now


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a pattern may name a single file, so the last letter is written as one.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def tagged(inputs: TrackerInputs) -> DataFrame:
    """One stream of tagged rows; columns a kind lacks are null."""
    t = inputs.transactions.withColumn("kind", F.lit(TXN))
    d = inputs.directory_updates.withColumn("kind", F.lit(DIRECTORY_UPDATE))
    b = (inputs.budget_updates.withColumn("monthly_budget", F.col("monthly_budget").cast("double"))
         .withColumn("kind", F.lit(BUDGET_UPDATE)))
    return t.unionByName(d, allowMissingColumns=True).unionByName(b, allowMissingColumns=True)


def _together(*writes) -> None:
    """Run independent table writes at once: Spark schedules their jobs side
    by side, so small jobs do not wait for each other."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()


def read_changelog(store: TableStore, name: str, before: int) -> DataFrame:
    schema = DIRECTORY_LOG_SCHEMA if name == DIRECTORY_LOG else BUDGET_LOG_SCHEMA
    return store.read(name, schema, before).drop("year", "month").dropDuplicates(["seq"])


class SpendTracker:
    """``foreachBatch`` handler holding the job's settings."""

    def __init__(self, store_root: str, directory: DataFrame, budgets: DataFrame, as_of, tz: str = "UTC",
                 created_at=None, after_batch: Callable[[int], None] | None = None, compare: bool = True,
                 reread_budgets: Callable[[], DataFrame] | None = None):
        self.compare = compare
        self.reread_budgets = reread_budgets
        self.store_root = store_root
        self.directory = directory
        self.budgets = budgets
        self.as_of = as_of
        self.tz = tz
        self.created_at = created_at
        self.after_batch = after_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = TableStore(spark, self.store_root)
        version = batch_id + 1
        batch = batch.persist()
        try:
            stored = store.read(stages.CATEGORISED, stages.CATEGORISED_SCHEMA, version)
            with shuffles_for(spark, batch.count() + stored.count()):
                self._process(store, batch, version)
        finally:
            batch.unpersist()
        if self.after_batch:
            self.after_batch(batch_id)

    def _batch_stamp(self, store: TableStore, version: int):
        """Creation time of rows first written by this batch.  The first
        attempt records it; a replay of the batch reuses it, so replaying
        leaves even creation times unchanged."""
        import datetime as dt

        if self.created_at is not None:
            return self.created_at
        recorded = store.read_mark_at("batch_time", version)
        if recorded is None:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            recorded = int((now - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
            store.write_mark("batch_time", version, recorded)
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=recorded)

    def _process(self, store: TableStore, batch: DataFrame, version: int) -> None:
        stamp_value = self._batch_stamp(store, version)
        dir_updates = batch.where(F.col("kind") == DIRECTORY_UPDATE).select(
            *schemas.DIRECTORY_UPDATES.fieldNames())
        budget_updates = batch.where(F.col("kind") == BUDGET_UPDATE).select(*schemas.BUDGET_UPDATES.fieldNames())
        txns = self._not_stored(store, batch.where(F.col("kind") == TXN).select(*schemas.TRANSACTION_COLUMNS), version)

        # 1. changelogs
        _together(
            lambda: store.publish(DIRECTORY_LOG, dir_updates.select("*", *_zero_part()), version, mode="append"),
            lambda: store.publish(BUDGET_LOG, budget_updates.select("*", *_zero_part()), version, mode="append"))
        dir_log = read_changelog(store, DIRECTORY_LOG, version + 1)
        budget_log = read_changelog(store, BUDGET_LOG, version + 1)

        # 2. categorise as of arrival, append rows and rejects
        history = dim.directory_history(self.directory, dir_log).persist()
        entries = history.count()

        def lookup(listed: DataFrame) -> DataFrame:
            return dim.lookup_side(listed, entries)
        valid = txns.where(quality.reject_reason().isNull())
        accepted = quality.without_copies(valid, dim.MAX_BROADCAST_ROWS)
        rows = cat.categorise_as_of_arrival(accepted, history, lookup).persist()
        rejects = quality.rejected_transactions(txns).unionByName(
            cat.oversized_entry_rejects_as_of_arrival(valid, history, lookup).distinct())
        # Several writes run side by side below; none is to categorise again.
        rows.count()
        arrived = rows
        rows = self._counting(store, cat.arrivals_with_category(txns, history, lookup), rows, version)
        writes = [
            lambda: store.publish(stages.CATEGORISED, stages._utc_partition(rows).select(
                *stages.CATEGORISED_SCHEMA.fieldNames()), version, mode="append"),
            lambda: store.publish(stages.REJECTS, stages._utc_partition(rejects).select(
                *stages.REJECTS_SCHEMA.fieldNames()), version, mode="append"),
        ]
        if not self.compare:
            _together(*writes)
            self.after_categorising(store, rows, budget_updates, budget_log, version)
            arrived.unpersist()
            history.unpersist()
            return

        # 3. durable monthly totals of every categorised key (written
        # alongside the categorised rows and rejects)
        totals, emptied = self._changed_totals(store, rows, version)
        totals = totals.persist()
        _together(*writes, lambda: stages.upsert(store, stages.TOTALS, totals, version, emptied))

        # 4. compare touched and released keys with budgets as of arrival
        budgets = self.budgets
        if self.reread_budgets:
            budgets, edits = self._edited_budgets(store, batch, version)
            edits = edits.alias("e").join(budget_log.alias("l"), F.expr(
                "e.customer_id = l.customer_id AND e.category = l.category AND l.seq <= e.seq"), "left_anti")
            budget_updates = budget_updates.unionByName(edits.where(F.col("version") == version).drop("version"))
            budget_log = budget_log.unionByName(edits.drop("version"))
        versions = dim.budget_history(budgets, budget_log, with_release=True)
        released_pairs = self._released_pairs(budgets, budget_updates, budget_log)
        rewritten = totals.select(*MONTH_KEY) if emptied is None else totals.select(*MONTH_KEY).unionByName(emptied.select(*MONTH_KEY))
        waited = (stages.read(store, stages.TOTALS, before=version).join(released_pairs, PAIR, "left_semi")
                  .join(rewritten, MONTH_KEY, "left_anti"))
        due = totals.unionByName(waited.select(*totals.columns))
        compared = spend.compare_as_of(due, versions, self.as_of).persist()
        stamp = stages._stamp(stamp_value)
        changed = stages.changed_rows(stages.read(store, stages.COMPARISONS, before=version),
                                      compared, MONTH_KEY, stages.COMPARISON_VALUES, new_stamp=stamp)
        stages.upsert(store, stages.COMPARISONS, changed, version, emptied)

        # 5. insights of changed keys, and processed marks (append-only id
        # log) for the compared transactions: those whose pair has any budget, as
        # its first one holds from the start.  Both are written side by side
        budgeted = budgets.select(*PAIR).unionByName(budget_log.select(*PAIR))
        ids = rows.join(budgeted, PAIR, "left_semi").select("transaction_id")
        if not released_pairs.isEmpty():
            waiting = stages.categorised_rows(store, version).join(released_pairs, PAIR, "left_semi")
            ids = ids.unionByName(waiting.select("transaction_id"))
        last_seq = store.read(stages.TOTALS, stages.TOTALS_SCHEMA, version + 1).agg(F.max("last_seq")).first()[0]
        _together(lambda: stages.run_insights(store, version, stamp_value, comparisons=changed, removed=emptied),
                  lambda: stages.mark_processed(store, ids, version, last_seq))
        for used in (compared, totals, arrived, history):
            used.unpersist()

    def _counting(self, store: TableStore, arrivals: DataFrame, rows: DataFrame, version: int) -> DataFrame:
        """Which of the batch's categorised ``rows`` count: here, all.  ``arrivals``
        also holds those whose merchant is not listed."""
        return rows

    def _changed_totals(self, store: TableStore, rows: DataFrame, version: int) -> tuple[DataFrame, DataFrame | None]:
        """New totals of the month keys that the batch changes, and the keys it
        leaves without rows, if there can be any."""
        return stages.totals_after(stages.read(store, stages.TOTALS, before=version), stages.pending_totals(rows, self.tz)), None

    def after_categorising(self, store: TableStore, rows: DataFrame, budget_updates: DataFrame, budget_log: DataFrame,
                           version: int) -> None:
        """What a job that only categorises does with a batch's new rows."""

    def _not_stored(self, store: TableStore, txns: DataFrame, version: int) -> DataFrame:
        """Rows whose arrival number no earlier batch has stored."""
        low, high = txns.agg(F.min("seq"), F.max("seq")).first()
        if low is None or version == 1:
            return txns
        stored = [store.read(name, stages.SCHEMAS[name], version).select("seq") for name in (stages.CATEGORISED, stages.REJECTS)]
        again = stored[0].unionByName(stored[1]).where(F.col("seq").between(low, high))
        # Batches come mostly in arrival order, so few stored rows lie in this range, or none.
        known = again.count()
        return txns.join(dim.lookup_side(again, known), "seq", "left_anti").select(*txns.columns) if known else txns

    def _edited_budgets(self, store: TableStore, batch: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """The baseline budgets as the first batch read them, and all edits made
        to them since, with the ``version`` of the batch that noticed each.

        An edit counts as a budget update that arrives just before the batch's
        first row, unless a streamed update came earlier: those win over the
        baseline.  A pair that vanishes from the table keeps its budget."""
        current = dim.chosen_baseline_budgets(self.reread_budgets())
        if store.version(BASELINE_BUDGETS, version) is None:
            store.publish(BASELINE_BUDGETS, current.select("*", *_zero_part()), version)
            first, edits = store.read(BASELINE_BUDGETS, BASELINE_SCHEMA, version + 1), store.read(BUDGET_EDITS, BUDGET_LOG_SCHEMA, version)
            return first.drop("year", "month"), edits.withColumnRenamed("year", "version").drop("month")
        first = store.read(BASELINE_BUDGETS, BASELINE_SCHEMA, version).drop("year", "month")
        known = dim.effective_budgets(first, store.read(BUDGET_EDITS, BUDGET_LOG_SCHEMA, version)).withColumnRenamed("monthly_budget", "_known")
        arrival = batch.agg(F.min("seq")).first()[0]
        edited = (current.join(known, PAIR, "left").where(~F.col("monthly_budget").eqNullSafe(F.col("_known")))
                  .select(*PAIR, "monthly_budget", F.lit(arrival).cast("long").alias("seq"), F.lit(version).alias("year"), F.lit(0).alias("month")))
        store.publish(BUDGET_EDITS, edited, version)
        edits = store.read(BUDGET_EDITS, BUDGET_LOG_SCHEMA, version + 1)
        return first, edits.withColumnRenamed("year", "version").drop("month")

    def _released_pairs(self, budgets: DataFrame, budget_updates: DataFrame, budget_log: DataFrame) -> DataFrame:
        """Pairs whose first budget ever arrived in this batch and that have no
        baseline budget: their waiting month keys are compared now."""
        in_batch = budget_updates.groupBy(*PAIR).agg(F.min("seq").alias("first_here"))
        first_ever = budget_log.groupBy(*PAIR).agg(F.min("seq").alias("first_ever"))
        return (in_batch.join(first_ever, PAIR)
                .where(F.col("first_here") == F.col("first_ever"))
                .join(budgets.select(*PAIR), PAIR, "left_anti")
                .select(*PAIR))


def start(spark: SparkSession, inputs: TrackerInputs, store_root: str, checkpoint: str, as_of,
          tz: str = "UTC", created_at=None, available_now: bool = True,
          after_batch: Callable[[int], None] | None = None, compare: bool = True):
    """Start the tracker; with ``available_now`` it stops once input is consumed."""
    handler = SpendTracker(store_root, inputs.directory, inputs.budgets, as_of, tz, created_at, after_batch,
                           compare, inputs.reread_budgets)
    writer = (tagged(inputs).writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def comparisons(spark: SparkSession, store_root: str) -> DataFrame:
    return stages.read(TableStore(spark, store_root), stages.COMPARISONS)


def insight_table(spark: SparkSession, store_root: str) -> DataFrame:
    return stages.read(TableStore(spark, store_root), stages.INSIGHTS)


def categorised_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The categorised table with ``processed`` set for every row whose id
    was compared."""
    return stages.read(TableStore(spark, store_root), stages.CATEGORISED)


def file_inputs(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> TrackerInputs:
    """Stream the three changing tables of ``folder``; read the baselines statically.

    Only transactions are held back to a number of files per batch: updates may
    run ahead of them, as each row looks up its own arrival, but not behind."""
    from ..sources.tables import read_table
    return TrackerInputs(
        transactions=file_stream(spark, folder, "card_txns", schemas.TRANSACTIONS, max_files_per_trigger),
        directory_updates=file_stream(spark, folder, "merchant_updates", schemas.DIRECTORY_UPDATES),
        budget_updates=file_stream(spark, folder, "budget_updates", schemas.BUDGET_UPDATES),
        directory=read_table(spark, folder, "merchant_directory"),
        budgets=read_table(spark, folder, "budget_plans"),
    )


def run_to_end(spark: SparkSession, folder: str, root: str, as_of, tz: str = "UTC",
               max_files_per_trigger: int | None = None, compare: bool = True, created_at=None) -> str:
    """Run the tracker over everything in ``folder`` and wait for it; returns
    the folder of its tables."""
    tables = f"{root}/tables"
    query = start(spark, file_inputs(spark, folder, max_files_per_trigger), tables, f"{root}/checkpoint",
                  as_of, tz, created_at=created_at, compare=compare)
    query.awaitTermination()
    return tables


def released_backlog(spark: SparkSession, tables: str, budgets: DataFrame, tz: str = "UTC") -> DataFrame:
    """Comparisons of keys that waited for a budget: no baseline, and the
    pair's first update arrived after the key's first categorised row."""
    store = TableStore(spark, tables)
    log = read_changelog(store, BUDGET_LOG, 1 << 62)
    first_budget = (log.groupBy(*PAIR).agg(F.min("seq").alias("released_by"))
                    .join(budgets.select(*PAIR), PAIR, "left_anti"))
    released = dim.lookup_side(first_budget.select(*PAIR), log.count())
    first_row = (spend.with_month_key(stages.categorised_rows(store).join(released, PAIR, "left_semi"), tz)
                 .groupBy(*MONTH_KEY).agg(F.min("seq").alias("first_seq")))
    return (stages.read(store, stages.COMPARISONS).join(first_row, MONTH_KEY).join(first_budget, PAIR)
            .where(F.col("first_seq") < F.col("released_by"))
            .select(*MONTH_KEY, "spent_amount", "budget", "flag", "released_by"))
