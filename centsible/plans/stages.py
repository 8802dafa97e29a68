"""The three stages as table-writing runs, plus merges and backfills.

Every run is numbered.  It reads the tables it writes as of the newest version
below its own number and publishes version ``number``, so running the same
number again (after a crash or a replayed micro-batch) replaces what the first
attempt wrote.  A stage notes its number before the first write and how far it
has read after the last one; a run that finds an unfinished number takes it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.columns import local_date
from ..operators import categorise as cat
from ..operators import dimensions as dim
from ..operators import insights, quality, spend
from ..schemas import MONTH_KEY
from ..session import scratch_root, shuffles_for
from .store import PARTITIONS, TableStore

CATEGORISED = "categorised_transactions"
REJECTS = "rejected_transactions"
TOTALS = "monthly_totals"
COMPARISONS = "budget_comparisons"
INSIGHTS = "customer_insights"
PROCESSED = "processed_ids"
SUPERSEDED = "superseded_transactions"
TABLES = [CATEGORISED, REJECTS, TOTALS, COMPARISONS, INSIGHTS, PROCESSED, SUPERSEDED]

# How far each stage has read, in arrivals.
CATEGORISED_SEQ, COMPARED_SEQ, EXPLAINED = "categorise_seq", "compare_seq", "explained"

_PART = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
CATEGORISED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("merchant_code", T.StringType()),
    T.StructField("merchant_name", T.StringType()), T.StructField("transaction_desc", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)), T.StructField("amount_type", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("processed", T.BooleanType()),
    T.StructField("seq", T.LongType())] + _PART)
REJECTS_SCHEMA = T.StructType(schemas.TRANSACTIONS.fields + [T.StructField("reason", T.StringType())] + _PART)
TOTALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("spent_amount", T.DecimalType(25, 2)), T.StructField("txn_count", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_day", T.DateType())] + _PART)
COMPARISONS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("spent_amount", T.DoubleType()), T.StructField("budget", T.DoubleType()),
    T.StructField("actual_monthly_budget", T.DoubleType()), T.StructField("flag", T.StringType()),
    T.StructField("created_at", T.TimestampType())] + _PART)
INSIGHTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("insight_message", T.StringType()), T.StructField("created_at", T.TimestampType())] + _PART)

COMPARISON_VALUES = ["spent_amount", "budget", "actual_monthly_budget", "flag"]


def _stamp(value) -> Column:
    return F.current_timestamp() if value is None else F.lit(value).cast("timestamp")


def _utc_partition(df: DataFrame) -> DataFrame:
    day = local_date("ts")
    return (df.withColumn("year", F.coalesce(F.year(day), F.lit(0)))
            .withColumn("month", F.coalesce(F.month(day), F.lit(0))))


PROCESSED_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("up_to_seq", T.LongType())] + _PART)
#: Categorised rows that a later arrival under their id has replaced, filed as they are.
SUPERSEDED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("by_version", T.LongType())] + _PART)
SCHEMAS = {CATEGORISED: CATEGORISED_SCHEMA, REJECTS: REJECTS_SCHEMA, TOTALS: TOTALS_SCHEMA, COMPARISONS: COMPARISONS_SCHEMA,
           INSIGHTS: INSIGHTS_SCHEMA, PROCESSED: PROCESSED_SCHEMA, SUPERSEDED: SUPERSEDED_SCHEMA}
#: Tables upserted by month key, with a column that only removed keys leave null.
PRESENT = {TOTALS: "txn_count", COMPARISONS: "created_at", INSIGHTS: "created_at"}


def read(store: TableStore, name: str, before: int | None = None) -> DataFrame:
    """A stored table; the categorised table comes with its processed flags."""
    if name in PRESENT:
        return store.read(name, SCHEMAS[name], before, key=MONTH_KEY).where(F.col(PRESENT[name]).isNotNull())
    if name != CATEGORISED:
        return store.read(name, SCHEMAS[name], before)
    table = categorised_rows(store, before)
    return (table.join(processed_marks(store, before), "transaction_id", "left")
            .withColumn("processed", F.col("processed") | F.coalesce(F.col("seq") <= F.col("_up_to"), F.lit(False)))
            .select(*CATEGORISED_SCHEMA.fieldNames()))


def processed_marks(store: TableStore, before: int | None = None) -> DataFrame:
    """Up to which arrival ``_up_to`` the rows of each marked id are processed."""
    return store.read(PROCESSED, PROCESSED_SCHEMA, before).groupBy("transaction_id").agg(F.max("up_to_seq").alias("_up_to"))


def categorised_rows(store: TableStore, before: int | None = None, since: int | None = None) -> DataFrame:
    """The categorised table as written, without superseded rows."""
    rows = store.read(CATEGORISED, CATEGORISED_SCHEMA, before, since)
    if store.version(SUPERSEDED, before) is None:
        return rows
    gone = store.read(SUPERSEDED, SUPERSEDED_SCHEMA, before).select("seq", *PARTITIONS)
    return rows.join(gone, ["seq", *PARTITIONS], "left_anti").select(*rows.columns)


def upsert(store: TableStore, name: str, rows: DataFrame, version: int, removed: DataFrame | None = None) -> None:
    """Write ``rows`` in place of those stored under the same month keys, and
    take the keys in ``removed`` out of the table.  Only these rows are written."""
    rows = rows.select(*SCHEMAS[name].fieldNames())
    if removed is not None:
        rows = rows.unionByName(removed.select(*MONTH_KEY), allowMissingColumns=True)
    store.publish(name, rows, version, mode="upsert", key=MONTH_KEY)


# merge ----------------------------------------------------------------------

def changed_rows(target: DataFrame, updates: DataFrame, key: list[str], values: list[str],
                 stamp: str = "created_at", new_stamp: Column | None = None) -> DataFrame:
    """Rows to upsert so that ``target`` takes in ``updates``.

    A key in both takes the update's ``values`` and keeps its ``stamp``; a new
    key gets ``new_stamp``.  Keys whose values are unchanged are left out, so a
    repeated merge is a no-op.  The rows are worked out once and stored with
    ``checkpoint``, as later steps need them too."""
    scratch_root(target.sparkSession)
    old = target.select(*key, *[F.col(c).alias(f"_old_{c}") for c in values], F.col(stamp).alias("_old_stamp"))
    joined = updates.select(*key, *values).join(old, key, "left")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return (joined.where(F.col("_old_stamp").isNull() | differs)
            .select(*key, *values, F.coalesce(F.col("_old_stamp"), new_stamp if new_stamp is not None else F.current_timestamp()).alias(stamp))
            .checkpoint())


# stage one ------------------------------------------------------------------

def run_categorise(store: TableStore, txns: DataFrame, directory: DataFrame, version: int,
                   lookup=None) -> DataFrame:
    """Validate and categorise ``txns``; append accepted rows (processed =
    false) and rejects.  Returns the categorised rows of this run."""
    lookup = lookup or (lambda d: d)
    accepted = quality.accepted_transactions(txns)
    rows = _utc_partition(cat.categorise(accepted, directory, lookup))
    rejects = _utc_partition(quality.rejected_transactions(txns).unionByName(
        cat.oversized_entry_rejects(accepted, directory, lookup)))
    store.publish(CATEGORISED, rows.select(*CATEGORISED_SCHEMA.fieldNames()), version, mode="append")
    store.publish(REJECTS, rejects.select(*REJECTS_SCHEMA.fieldNames()), version, mode="append")
    return rows


def categorise_arrivals(store: TableStore, txns: DataFrame, directory: DataFrame, lookup=None) -> None:
    """Stage one over the rows of ``txns`` that arrived since its last run."""
    version, seen = store.begin(CATEGORISED_SEQ, TABLES)
    new = txns if seen is None else txns.where(F.col("seq") > F.lit(seen))
    last, arrived = new.agg(F.max("seq"), F.count(F.lit(1))).first()
    if last is not None:
        with shuffles_for(store.spark, arrived):
            run_categorise(store, new.where(F.col("seq") <= last), directory, version, lookup)
        store.write_mark(CATEGORISED_SEQ, version, last)


# stage two ------------------------------------------------------------------

def pending_totals(pending: DataFrame, tz: str) -> DataFrame:
    return spend.monthly_totals(pending, tz).select(*MONTH_KEY, "spent_amount", "txn_count", "last_seq", "last_day")


def add_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Running totals plus a batch of new per-key totals."""
    both = old.select(*TOTALS_SCHEMA.fieldNames()).unionByName(new.select(*TOTALS_SCHEMA.fieldNames()))
    return (both.groupBy(*MONTH_KEY)
            .agg(F.sum("spent_amount").cast("decimal(25,2)").alias("spent_amount"),
                 F.sum("txn_count").alias("txn_count"), F.max("last_seq").alias("last_seq"),
                 F.max_by("last_day", "last_seq").alias("last_day")))


def totals_after(old: DataFrame, batch: DataFrame) -> DataFrame:
    """New totals of the batch's own keys: the stored ones with the batch added."""
    return add_totals(old.join(batch.select(*MONTH_KEY), MONTH_KEY, "left_semi"), batch)


def run_compare(store: TableStore, budgets: DataFrame, as_of, tz: str, created_at=None) -> None:
    """Stage two over the categorised rows that arrived since its last run.

    They are added to the stored month totals, whether they have a budget or
    not.  Compared, and upserted keeping ``created_at``, are the months that
    gained rows and those that waited for a budget and have one now.  Every
    stored row that shares a transaction id with a compared row is marked
    processed; rows without a budget stay unprocessed."""
    version, seen = store.begin(COMPARED_SEQ, TABLES)
    arrived = F.lit(True) if seen is None else F.col("seq") > seen
    rows = categorised_rows(store, since=store.read_mark(f"{COMPARED_SEQ}_categorised")).where(arrived)
    last = rows.agg(F.max("seq")).first()[0]
    with shuffles_for(store.spark, store.read(CATEGORISED, CATEGORISED_SCHEMA).count()):
        _compare_arrivals(store, rows, budgets, as_of, tz, created_at, version, seen, seen if last is None else last)
    store.write_mark(f"{COMPARED_SEQ}_categorised", version, store.version(CATEGORISED))
    store.write_mark(COMPARED_SEQ, version, seen if last is None else last)


def _compare_arrivals(store: TableStore, rows: DataFrame, budgets: DataFrame, as_of, tz: str, created_at, version: int, seen, last) -> None:
    pairs = budgets.select("customer_id", "category")
    old_totals, old_comparisons = read(store, TOTALS, before=version), read(store, COMPARISONS, before=version)
    gained = totals_after(old_totals, pending_totals(rows, tz)).persist()
    upsert(store, TOTALS, gained, version)
    waited = old_totals.join(old_comparisons.select(*MONTH_KEY), MONTH_KEY, "left_anti").join(gained.select(*MONTH_KEY), MONTH_KEY, "left_anti")
    due = gained.select(*TOTALS_SCHEMA.fieldNames()).unionByName(waited.select(*TOTALS_SCHEMA.fieldNames()))
    changed = changed_rows(old_comparisons, spend.compare(due, budgets, as_of), MONTH_KEY,
                           COMPARISON_VALUES, new_stamp=_stamp(created_at))
    gained.unpersist()
    upsert(store, COMPARISONS, changed, version)

    released = changed.select("customer_id", "category").distinct().join(old_comparisons.select("customer_id", "category"), ["customer_id", "category"], "left_anti")
    compared = rows.join(pairs, ["customer_id", "category"], "left_semi").select("transaction_id")
    if seen is not None and not released.isEmpty():
        compared = compared.unionByName(categorised_rows(store).join(released, ["customer_id", "category"], "left_semi").select("transaction_id"))
    mark_processed(store, compared, version, last)


def mark_processed(store: TableStore, ids: DataFrame, version: int, up_to_seq) -> None:
    """Mark processed every categorised row whose id is in ``ids`` and that has
    arrived by ``up_to_seq``; a row that comes later under the same id is new.

    Marks are appended to a log (cost grows with the ids, not the table), which
    may name an id more than once; readers of the categorised table apply them, and ``fold_processed`` writes
    them into the table itself."""
    log = ids.select("transaction_id", F.lit(up_to_seq).cast("long").alias("up_to_seq"), F.lit(0).alias("year"), F.lit(0).alias("month"))
    # All marks share one folder, so there is nothing to gather them by.
    store.publish(PROCESSED, log, version, mode="append", gather=False)


def fold_processed(store: TableStore, version: int) -> None:
    """Rewrite, in place of their old version, the categorised partitions
    whose rows gained a processed mark."""
    scratch_root(store.spark)
    unmarked = categorised_rows(store, version).where(~F.col("processed")).select("transaction_id", "seq", *PARTITIONS)
    touched = (unmarked.join(processed_marks(store, version), "transaction_id").where("seq <= _up_to")
               .select(*PARTITIONS).distinct().checkpoint())
    # One row for each stored month.
    flagged = read(store, CATEGORISED, version).join(F.broadcast(touched), PARTITIONS, "left_semi")
    store.publish(CATEGORISED, flagged, version, touched=touched)


# stage three ----------------------------------------------------------------

def explain_comparisons(store: TableStore, created_at=None) -> None:
    """Stage three over the whole comparison table."""
    version, _ = store.begin(EXPLAINED, TABLES)
    with shuffles_for(store.spark, store.read(COMPARISONS, COMPARISONS_SCHEMA).count()):
        run_insights(store, version, created_at, comparisons=read(store, COMPARISONS))
    store.write_mark(EXPLAINED, version, None)


def run_insights(store: TableStore, version: int, created_at=None,
                 comparisons: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Upsert one sentence per comparison (all of them, or the given ones) and
    drop those of ``removed`` keys."""
    source = comparisons if comparisons is not None else read(store, COMPARISONS, before=version + 1)
    fresh = insights.with_insight_message(source).select(*MONTH_KEY, "insight_message")
    changed = changed_rows(read(store, INSIGHTS, before=version), fresh, MONTH_KEY,
                           ["insight_message"], new_stamp=_stamp(created_at))
    upsert(store, INSIGHTS, changed, version, removed)
    return read(store, INSIGHTS)
