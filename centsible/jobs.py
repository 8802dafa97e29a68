"""Runnable jobs: each takes a session and the folder holding the input
tables, and returns the result as a DataFrame (nothing is collected).

Parameters such as ``as_of`` and ``tz`` default to the end of the stored
history and UTC; callers pass their own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .model import DEFAULT_AS_OF, DEFAULT_TZ, SpendModel
from .operators import categorise as cat
from .operators import dimensions as dim
from .operators import insights, quality, reports, spend
from .schemas import CATEGORISED_COLUMNS, COMPARISON_COLUMNS, MONTH_KEY
from .session import shuffles_for
from .sources.tables import read_spend_tables, read_table


def _model(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> SpendModel:
    return SpendModel(read_spend_tables(spark, folder), as_of, tz)


def _model_around(spark: SparkSession, folder: str, as_of, tz: str) -> SpendModel:
    """A model that scans only transactions near the month of ``as_of``: that
    month is whole, with two days to spare at both ends for any time zone."""
    m = _model(spark, folder, as_of, tz)
    today = F.lit(str(as_of)).cast("date")
    begin, end = F.date_sub(F.trunc(today, "month"), 2), F.date_add(F.last_day(today), 3)
    m.tables.transactions = m.tables.transactions.where((F.col("ts") >= begin.cast("timestamp")) & (F.col("ts") < end.cast("timestamp")))
    return m


# dimensions -----------------------------------------------------------------

def effective_merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant directory in force after all updates."""
    return _model(spark, folder).directory


def effective_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """The budget in force per customer and category after all updates."""
    return _model(spark, folder).budgets


def merchant_directory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory version with the arrival range it was in force."""
    return _model(spark, folder).directory_history


def budget_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget version with the arrival range it was in force."""
    m = _model(spark, folder)
    return dim.budget_history(m.tables.budgets, m.tables.budget_updates, large=not m.budgets_broadcastable)


def directory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline codes listed with differing rows, and which row takes effect."""
    t = read_spend_tables(spark, folder)
    return dim.directory_conflicts(t.directory, t.directory_updates)


# transaction hygiene --------------------------------------------------------

def validate_transactions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected landed rows with the first rule each one breaks.  All their
    original columns and the reason are written to the rejects table; the
    result lists ``seq, transaction_id, reason``."""
    from .plans import stages
    store = _store(spark, "validate", output)
    rejects = quality.rejected_transactions(read_table(spark, folder, "card_txns"))
    version = store.next_version([stages.REJECTS])
    store.publish(stages.REJECTS, stages._utc_partition(rejects).select(*stages.REJECTS_SCHEMA.fieldNames()), version)
    return stages.read(store, stages.REJECTS).select("seq", "transaction_id", "reason")


def deduplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id, its latest arrival."""
    return quality.latest_per_transaction_id(read_table(spark, folder, "card_txns"))


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that arrived more than once, and whether copies disagree."""
    return quality.duplicate_transaction_report(read_table(spark, folder, "card_txns"))


def future_dated_transactions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted rows dated after ``as_of``."""
    return quality.future_dated_transactions(read_table(spark, folder, "card_txns"), as_of, tz)


def merchant_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that miss the directory only by case or surrounding blanks."""
    m = _model(spark, folder)
    return quality.merchant_code_variants(m.tables.transactions, m.directory, m.directory_lookup)


# stage one ------------------------------------------------------------------

def categorise_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions with their merchant's current category."""
    return _model(spark, folder).categorised


def categorise_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions categorised with the directory version in force
    when each arrived."""
    return _model(spark, folder).categorised_as_of_arrival


def unknown_merchant_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows whose merchant is not in the directory."""
    return _model(spark, folder).unknown


def unbudgeted_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Categorised rows waiting because their pair has no budget."""
    return _model(spark, folder).backlog.select(
        "transaction_id", "customer_id", "category", "merchant_code", "amount", "ts", "seq")


def recategorisation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose category at arrival differs from the merchant's current one."""
    m = _model(spark, folder)
    now = m.directory.select("merchant_code", F.col("category").alias("category_now"))
    return (m.categorised_as_of_arrival.join(m.directory_lookup(now), "merchant_code")
            .where(F.col("category") != F.col("category_now"))
            .select("seq", "transaction_id", "merchant_code",
                    F.col("category").alias("category_at_arrival"), "category_now"))


# stage two ------------------------------------------------------------------

def monthly_spend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Categorised spend per customer, category and month."""
    return spend.monthly_spend(_model(spark, folder, tz=tz).categorised_lean, tz)


def monthly_budget_comparison(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """Flagship: month-to-date spend against the budget prorated to the day of
    the last processed transaction."""
    return _model(spark, folder, as_of, tz).comparison


def comparisons_as_of_arrival(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """Comparisons as the live job leaves them (dimensions as of arrival)."""
    return _model(spark, folder, as_of, tz).comparison_as_of_arrival


def running_budget_comparison(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    """The comparison after each budgeted categorised row."""
    return _model(spark, folder, as_of, tz).running.select(*spend.RUNNING_COLUMNS)


def transaction_verdicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Per-transaction verdict: own amount, prorated budget, running flag."""
    return insights.transaction_verdicts(_model(spark, folder, as_of, tz).running)


def flag_flip_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """How often each month key's flag changed as rows arrived."""
    return spend.flag_flip_counts(_model(spark, folder, as_of, tz).running)


def overspent_this_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Who is over budget in the month of ``as_of``, where and by how much."""
    return spend.overspent_in_month(_model_around(spark, folder, as_of, tz).comparison, as_of)


def proration_day_drift(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Comparisons prorated by a late row's day instead of the latest day."""
    m = _model(spark, folder, as_of, tz)
    return spend.proration_day_drift(m.totals, m.budgets, as_of, m.budget_lookup)


def budget_utilisation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of the full and the prorated budget used per month key."""
    return spend.budget_utilisation(_model(spark, folder, as_of, tz).comparison)


def overspend_streaks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Longest and latest run of consecutive OVERSPENT months per pair."""
    return spend.overspend_streaks(_model(spark, folder, as_of, tz).comparison)


def unused_budgets(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """Budgets with no spend in the month of ``as_of``."""
    m = _model_around(spark, folder, as_of, tz)
    return spend.unused_budgets(m.budgets, m.categorised_lean, as_of, tz)


def month_over_month_spend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each month's spend beside the previous calendar month's."""
    return spend.month_over_month(monthly_spend(spark, folder, tz))


def late_data_restatement(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, as_of=DEFAULT_AS_OF,
                          output: str | None = None, created_at=None) -> DataFrame:
    """Months restated by rows arriving after a later month of the pair; the
    restated months' comparisons are upserted into the comparison table."""
    from .plans import stages
    m = _model(spark, folder, as_of, tz)
    restated = spend.late_data_restatement(m.categorised_lean, tz)
    store = _store(spark, "restatement", output)
    version = store.next_version([stages.COMPARISONS])
    fresh = m.comparison.join(restated.select(*MONTH_KEY), MONTH_KEY, "left_semi")
    changed = stages.changed_rows(stages.read(store, stages.COMPARISONS, before=version), fresh,
                                  MONTH_KEY, stages.COMPARISON_VALUES,
                                  new_stamp=stages._stamp(created_at))
    stages.upsert(store, stages.COMPARISONS, changed, version)
    return restated


# stage three and declared outputs -------------------------------------------

def content_insights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     tz: str = DEFAULT_TZ, created_at=None) -> DataFrame:
    """Insight sentences paired with matching editorial content."""
    m = _model(spark, folder, as_of, tz)
    return insights.content_insights(m.comparison, m.tables.content, created_at)


def discount_offers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    tz: str = DEFAULT_TZ, created_at=None) -> DataFrame:
    """Offers for pairs whose latest compared month is OVERSPENT."""
    m = _model(spark, folder, as_of, tz)
    return insights.discount_offers(m.comparison, m.tables.offers, created_at)


def high_value_transaction_insights(spark: SparkSession, folder: str, min_amount: float = 500.0,
                                    tz: str = DEFAULT_TZ, run_date=None, output: str | None = None) -> DataFrame:
    """Largest debit or credit per pair and day / month / year over a
    threshold, appended to the high-value insights table (partitioned by
    ``time_period``) under ``output`` or a fresh scratch folder.  A later run
    appends only new keys and those whose largest amount has grown; of several
    rows of a key the largest amount is in force."""
    rows = insights.high_value_insights(_model(spark, folder, tz=tz).categorised_lean, min_amount, tz, run_date)
    from .session import new_scratch_folder
    table = f"{output or new_scratch_folder(spark, 'high-value')}/high_value_transaction_insights"
    key = ["customer_id", "category", "transaction_type", "time_period", "period_date"]

    def in_force() -> DataFrame:
        stored = spark.read.schema(rows.schema).parquet(table)
        row = F.struct("transaction_amount", "insight_message", "created_at")
        return stored.groupBy(*key).agg(F.max_by(row, "transaction_amount").alias("row")).select(*key, "row.*").select(*rows.columns)
    try:
        stored = in_force().select(*key, F.col("transaction_amount").alias("_largest"))
        new = rows.join(stored, key, "left").where("_largest IS NULL OR transaction_amount > _largest").select(*rows.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        new = rows
    new.write.partitionBy("time_period").mode("append").parquet(table)
    return in_force()


# reports --------------------------------------------------------------------

def customer_month_statement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    m = _model(spark, folder, as_of, tz)
    return reports.customer_month_statement(spend.flagged_totals(m.totals, m.budgets, as_of, m.budget_lookup))


def category_month_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    m = _model(spark, folder, as_of, tz)
    return reports.category_month_totals(spend.flagged_totals(m.totals, m.budgets, as_of, m.budget_lookup))


def top_merchants_by_spend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    m = _model(spark, folder, tz=tz)
    return reports.top_merchants_by_spend(m.categorised_lean, m.directory, tz)


def top_overspenders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.top_overspenders(_model(spark, folder, as_of, tz).comparison)


def unbudgeted_spend_summary(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.unbudgeted_spend_summary(_model(spark, folder, tz=tz).backlog, tz)


def unknown_merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_merchant_summary(_model(spark, folder).unknown)


def daily_category_spend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.daily_category_spend(_model(spark, folder, tz=tz).categorised_lean, tz)


def merchant_directory_coverage(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly share of accepted transactions whose merchant is in the directory."""
    m = _model(spark, folder, tz=tz)
    rows = m.accepted_columns(["merchant_code", "amount", "ts"])
    return reports.merchant_directory_coverage(rows, m.directory, tz, m.directory_lookup)


def peer_spend_comparison(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each customer's monthly spend in a category against everybody else's."""
    from .operators import peers
    return peers.peer_comparison(_model(spark, folder, tz=tz).totals.select(*MONTH_KEY, "spent_amount"))


def spend_by_amount_type(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.spend_by_amount_type(_model(spark, folder, tz=tz).categorised_lean, tz)





# broker feed ----------------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, decode, name: str, output: str | None, source: str = "txn_feed",
            key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode one topic, append the typed rows to table ``name`` and the
    undecodable messages (raw bytes and reason) to the quarantine table;
    return the typed rows read back.  Offsets stored by an earlier run are
    skipped, so the job can be run again on a grown feed."""
    from .functions.columns import local_date
    from .plans.store import TableStore
    from .session import new_scratch_folder
    decoded = decode(read_table(spark, folder, source))
    store = TableStore(spark, output or new_scratch_folder(spark, "ingest"))
    version = store.next_version([name, "quarantined_messages"])

    def not_stored(table: str, rows: DataFrame, key: list[str]) -> DataFrame:
        return rows.join(store.read(table, rows.schema, version).select(*key), key, "left_anti").select(*rows.columns)
    by_month = [F.coalesce(F.year(local_date("timestamp")), F.lit(0)).alias("year"),
                F.coalesce(F.month(local_date("timestamp")), F.lit(0)).alias("month")]
    quarantine = not_stored("quarantined_messages", decoded.quarantine.select("*", *by_month), ["topic", "partition", "offset"])
    store.publish("quarantined_messages", quarantine, version, mode="append")
    rows = decoded.rows
    if "timestamp" in rows.columns:
        typed = rows.select("*", *by_month)
    else:
        typed = rows.select("*", F.year("ts").alias("year"), F.month("ts").alias("month"))
    store.publish(name, not_stored(name, typed, list(key)), version, mode="append")
    schema = typed.schema
    return store.read(name, schema).select(*rows.columns)


def ingest_transaction_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed transactions decoded from the broker's transactions topic;
    undecodable messages go to the quarantine table."""
    from .sources import feed
    return _ingest(spark, folder, feed.decode_transactions, "landed_transactions", output)


def ingest_category_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merchant category updates from the categories topic, appended to the
    directory changelog in arrival order (broker time, partition, offset)."""
    from .sources import feed
    return _ingest(spark, folder, feed.decode_categories, "directory_changelog", output)


def ingest_budget_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Budget updates from the categories-budget topic, appended to the
    budget changelog in arrival order."""
    from .sources import feed
    return _ingest(spark, folder, feed.decode_budgets, "budget_changelog", output)


def ingest_avro_transaction_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed rows of all three topics from a feed of binary Avro messages;
    undecodable messages go to the quarantine table."""
    from .sources import avro
    return _ingest(spark, folder, avro.decode, "avro_messages", output, "avro_feed", ("topic", "partition", "offset"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rejects of landed rows and undecodable messages, by reason."""
    from .operators import monitoring
    return monitoring.reject_summary(read_table(spark, folder, "card_txns"),
                                     read_table(spark, folder, "txn_feed"))


def feed_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Broker lag of transaction messages per day."""
    from .operators import monitoring
    return monitoring.feed_lag_by_day(read_table(spark, folder, "txn_feed"))


def reconcile_transaction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed row, per day, so that lost rows and money show."""
    from .operators import monitoring
    m = _model(spark, folder)
    return monitoring.transaction_outcomes(m.tables.transactions, m.directory, m.budgets, m.directory_lookup,
                                           m.budget_lookup)


# sketches -------------------------------------------------------------------

def approx_distinct_customers_per_merchant(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated distinct customers per merchant and month (HLL sketches)."""
    from .operators import sketches
    txns = read_table(spark, folder, "card_txns")
    return sketches.approx_distinct_customers(sketches.distinct_customer_sketches(txns, tz))


def approx_spend_quantiles_by_category(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Approximate p50 / p90 / p99 amount per category and month."""
    from .operators import sketches
    return sketches.approx_spend_quantiles(_model(spark, folder, tz=tz).categorised_lean, tz)


def approx_top_merchants_by_count(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Heavy-hitter merchants per month from mergeable Misra-Gries summaries."""
    from .operators import sketches
    return sketches.heavy_hitter_merchants(read_table(spark, folder, "card_txns"), tz)





# table-writing runs ---------------------------------------------------------

# Fixed creation stamps for merge demonstrations, so their output is checkable.
FIRST_WRITE = "2025-01-01 00:00:00"
SECOND_WRITE = "2025-01-02 00:00:00"


def midpoint_seq(spark: SparkSession, folder: str) -> int:
    """Default split point of the arrival order: midway between the first and
    last ``seq`` (one scalar aggregate)."""
    row = read_table(spark, folder, "card_txns").agg(
        F.expr("(min(seq) + max(seq)) div 2").alias("cut")).first()
    return int(row["cut"])


def _store(spark: SparkSession, name: str, output: str | None):
    from .plans.store import TableStore
    from .session import new_scratch_folder
    return TableStore(spark, output or new_scratch_folder(spark, name))


def _categorise_new(store, m: SpendModel) -> None:
    """Categorise what arrived since the last run on the same tables."""
    from .plans import stages
    stages.categorise_arrivals(store, m.tables.transactions, m.directory, m.directory_lookup)


def categorise_transactions_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage one as a table job: validate, categorise and append to the
    categorised table (processed = false), writing rejects alongside."""
    from .plans import stages
    m = _model(spark, folder)
    store = _store(spark, "categorise", output)
    _categorise_new(store, m)
    return stages.read(store, stages.CATEGORISED).select(*CATEGORISED_COLUMNS)


def compare_budgets(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                    output: str | None = None, created_at=None) -> DataFrame:
    """Stage two as a table job: compare unprocessed categorised rows, upsert
    the comparison table and mark compared transactions processed."""
    from .plans import stages
    m = _model(spark, folder, as_of, tz)
    store = _store(spark, "compare", output)
    _categorise_new(store, m)
    stages.run_compare(store, m.budgets, as_of, tz, created_at)
    return stages.read(store, stages.COMPARISONS).select(*COMPARISON_COLUMNS, "created_at")


def generate_customer_insights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                               output: str | None = None, created_at=None) -> DataFrame:
    """Stage three as a table job: one sentence per stored comparison,
    upserted into the insights table (only the message is replaced)."""
    from .plans import stages
    m = _model(spark, folder, as_of, tz)
    store = _store(spark, "insights", output)
    _categorise_new(store, m)
    stages.run_compare(store, m.budgets, as_of, tz, created_at)
    stages.explain_comparisons(store, created_at)
    return stages.read(store, stages.INSIGHTS).select(*MONTH_KEY, "insight_message", "created_at")


def _comparison_before_and_after(spark, folder, cut, as_of, tz):
    m = _model(spark, folder, as_of, tz)
    before = SpendModel(read_spend_tables(spark, folder), as_of, tz)
    before.tables.transactions = before.tables.transactions.where(F.col("seq") < F.lit(cut))
    return m, before.comparison, m.comparison


def upsert_budget_comparisons(spark: SparkSession, folder: str, cut: int | None = None, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ, t1=FIRST_WRITE, t2=SECOND_WRITE,
                              output: str | None = None) -> DataFrame:
    """Merge the comparisons of all rows into those of the rows before ``cut``."""
    from .plans import stages
    cut = midpoint_seq(spark, folder) if cut is None else cut
    _, target, update = _comparison_before_and_after(spark, folder, cut, as_of, tz)
    store = _store(spark, "upsert-comparisons", output)
    store.publish(stages.COMPARISONS, target.withColumn("created_at", F.lit(t1).cast("timestamp")), 1)
    changed = stages.changed_rows(stages.read(store, stages.COMPARISONS), update, MONTH_KEY,
                                  stages.COMPARISON_VALUES, new_stamp=F.lit(t2).cast("timestamp"))
    stages.upsert(store, stages.COMPARISONS, changed, 2)
    return stages.read(store, stages.COMPARISONS).select(*COMPARISON_COLUMNS, "created_at")


def upsert_customer_insights(spark: SparkSession, folder: str, cut: int | None = None, as_of=DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ, t1=FIRST_WRITE, t2=SECOND_WRITE,
                             output: str | None = None) -> DataFrame:
    """Merge fresh insight messages into those of the rows before ``cut``."""
    from .plans import stages
    cut = midpoint_seq(spark, folder) if cut is None else cut
    _, target, update = _comparison_before_and_after(spark, folder, cut, as_of, tz)
    store = _store(spark, "upsert-insights", output)
    store.publish(stages.INSIGHTS, insights.customer_insights(target, t1), 1)
    fresh = insights.with_insight_message(update).select(*MONTH_KEY, "insight_message")
    changed = stages.changed_rows(stages.read(store, stages.INSIGHTS), fresh, MONTH_KEY,
                                  ["insight_message"], new_stamp=F.lit(t2).cast("timestamp"))
    stages.upsert(store, stages.INSIGHTS, changed, 2)
    return stages.read(store, stages.INSIGHTS).select(*MONTH_KEY, "insight_message", "created_at")


def mark_processed_transactions(spark: SparkSession, folder: str, cut: int | None = None,
                                output: str | None = None) -> DataFrame:
    """Mark processed every categorised row sharing an id with a budgeted row
    that arrived before ``cut``."""
    from .plans import stages
    cut = midpoint_seq(spark, folder) if cut is None else cut
    m = _model(spark, folder)
    store = _store(spark, "mark-processed", output)
    _categorise_new(store, m)
    table = stages.read(store, stages.CATEGORISED)
    compared = (table.where(F.col("seq") < F.lit(cut))
                .join(m.budgets.select("customer_id", "category"), ["customer_id", "category"], "left_semi"))
    version = store.next_version(stages.TABLES)
    stages.mark_processed(store, compared, version, table.agg(F.max("seq")).first()[0])
    stages.fold_processed(store, version + 1)
    return stages.read(store, stages.CATEGORISED).select("seq", "transaction_id", "customer_id", "category",
                                                         "processed")


def incremental_categorisation(spark: SparkSession, folder: str, cut: int | None = None,
                               output: str | None = None) -> DataFrame:
    """Two runs over a growing table; the second processes only arrivals
    after the last seq the first one read."""
    from .plans import stages
    cut = midpoint_seq(spark, folder) if cut is None else cut
    m = _model(spark, folder)
    store = _store(spark, "incremental", output)
    for visible in (m.tables.transactions.where(F.col("seq") < F.lit(cut)), m.tables.transactions):
        stages.categorise_arrivals(store, visible, m.directory, m.directory_lookup)
    return stages.read(store, stages.CATEGORISED).select(*CATEGORISED_COLUMNS)


def nights_in_thirds(tables) -> list[tuple[int, str]]:
    """Three nights that each take in a third of the arrival order."""
    seqs = tables.transactions.select("seq").unionByName(tables.directory_updates.select("seq")).unionByName(
        tables.budget_updates.select("seq"))
    first, last = seqs.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    return [(first + (last - first) * n // 3 + 1, f"2025-01-0{n} 00:00:00") for n in (1, 2, 3)]


def nightly_spend_run(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, nights=None,
                      output: str | None = None) -> DataFrame:
    """Categorise, compare and explain night by night on the same tables, each
    night taking in only what arrived since the last.  ``nights`` lists, for
    each, the ``seq`` it reads up to (exclusive) and its run time.  Returns the
    comparisons with their sentences."""
    from .plans import nightly, stages
    tables = read_spend_tables(spark, folder)
    store = _store(spark, "nightly", output)
    for before_seq, run_time in nights or nights_in_thirds(tables):
        nightly.run_night(store, tables, before_seq, run_time, tz)
    messages = stages.read(store, stages.INSIGHTS).select(*MONTH_KEY, "insight_message")
    return (stages.read(store, stages.COMPARISONS).join(messages, MONTH_KEY)
            .select(*COMPARISON_COLUMNS, "insight_message", "created_at"))


def changed_comparison_keys(spark: SparkSession, folder: str, cut: int | None = None, as_of=DEFAULT_AS_OF,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Month keys whose comparison is new or different after the rows from
    ``cut`` on arrive."""
    cut = midpoint_seq(spark, folder) if cut is None else cut
    _, before, after = _comparison_before_and_after(spark, folder, cut, as_of, tz)
    old = before.select(*MONTH_KEY, *[F.col(c).alias(f"old_{c}") for c in
                                      ("spent_amount", "budget", "actual_monthly_budget", "flag")])
    j = after.join(old, MONTH_KEY, "left")
    differs = F.lit(False)
    for c in ("spent_amount", "budget", "actual_monthly_budget", "flag"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return (j.where(F.col("old_flag").isNull() | differs)
            .select(*MONTH_KEY, F.when(F.col("old_flag").isNull(), "new").otherwise("changed").alias("change"),
                    "flag", F.col("old_flag")))


def refresh_comparisons_for_budget_edits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                         tz: str = DEFAULT_TZ, t1=FIRST_WRITE, t2=SECOND_WRITE,
                                         output: str | None = None) -> DataFrame:
    """Recompute stored comparisons only for pairs whose budget was edited."""
    from .plans import stages
    m = _model(spark, folder, as_of, tz)
    baseline = dim.chosen_baseline_budgets(m.tables.budgets)
    store = _store(spark, "budget-edits", output)
    stored = spend.compare(m.totals, baseline, as_of, m.budget_lookup)
    store.publish(stages.COMPARISONS, stored.withColumn("created_at", F.lit(t1).cast("timestamp")), 1)
    store.publish(stages.INSIGHTS, insights.customer_insights(stored, t1), 1)
    edited = m.budgets
    changed = (edited.join(baseline.withColumnRenamed("monthly_budget", "_was"), ["customer_id", "category"], "left")
               .where(~F.col("monthly_budget").eqNullSafe(F.col("_was")))
               .select("customer_id", "category", "monthly_budget"))
    fresh = spend.compare(m.totals, changed, as_of)
    delta = stages.changed_rows(stages.read(store, stages.COMPARISONS), fresh, MONTH_KEY,
                                stages.COMPARISON_VALUES, new_stamp=F.lit(t2).cast("timestamp"))
    stages.upsert(store, stages.COMPARISONS, delta, 2)
    stages.run_insights(store, 2, t2, comparisons=delta)
    return stages.read(store, stages.COMPARISONS).select(*COMPARISON_COLUMNS, "created_at")


def restate_history_for_directory_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                                          output: str | None = None, created_at=None) -> DataFrame:
    """Correct the tables of the live job in ``output`` after merchants were
    re-filed or newly listed; returns the comparison table.  Where there are no
    tables yet, they are first filled with what the live job would have left."""
    from .plans import restatement, stages
    m = _model(spark, folder, as_of, tz)
    store = _store(spark, "restated-history", output)
    if store.version(stages.INSIGHTS) is None:
        rows = stages._utc_partition(m.categorised_as_of_arrival).select(*stages.CATEGORISED_SCHEMA.fieldNames())
        store.publish(stages.CATEGORISED, rows, 1)
        totals = stages.pending_totals(stages.read(store, stages.CATEGORISED), tz)
        store.publish(stages.TOTALS, totals.select(*stages.TOTALS_SCHEMA.fieldNames()), 1)
        compared = spend.compare_as_of(stages.read(store, stages.TOTALS), m.budget_versions, as_of, m.budget_lookup)
        store.publish(stages.COMPARISONS, compared.withColumn("created_at", stages._stamp(created_at)), 1)
        store.publish(stages.INSIGHTS, insights.customer_insights(stages.read(store, stages.COMPARISONS), created_at), 1)
    restatement.refile_history(store, m, created_at)
    return stages.read(store, stages.COMPARISONS).select(*COMPARISON_COLUMNS)


def publish_customer_messages(spark: SparkSession, folder: str, cut: int | None = None, as_of=DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ, sent_at=SECOND_WRITE, output: str | None = None) -> DataFrame:
    """Avro messages with the insights and offers that customers have not been
    sent yet.  Where nothing has been sent from ``output``, a first run sends what
    the transactions before ``cut`` give; returned is what the last run sends."""
    from .plans import messages
    cut = midpoint_seq(spark, folder) if cut is None else cut
    m, before, after = _comparison_before_and_after(spark, folder, cut, as_of, tz)
    store = _store(spark, "customer-messages", output)
    runs = [(after, sent_at)]
    if store.latest_mark(messages.SENT)[0] == 0:
        runs.insert(0, (before, FIRST_WRITE))
    for comparison, time in runs:
        given = messages.customer_messages(insights.content_insights(comparison, m.tables.content),
                                           insights.discount_offers(comparison, m.tables.offers))
        with shuffles_for(spark, m.tables.transactions.count()):
            sent = messages.send_new(store, given, str(time))
    return sent


def backfill_budget_comparisons(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                                output: str | None = None, created_at=None) -> DataFrame:
    """Categorise, compare and explain the whole history, then publish the
    comparison and insight tables by year and month, replacing only the
    partitions the backfill touched.  Returns comparisons with their insight."""
    from .plans import stages
    m = _model(spark, folder, as_of, tz)
    store = _store(spark, "backfill", output)
    version = store.next_version([stages.CATEGORISED, stages.COMPARISONS, stages.INSIGHTS])
    rows = stages._utc_partition(m.categorised).select(*stages.CATEGORISED_SCHEMA.fieldNames())
    store.publish(stages.CATEGORISED, rows, version)
    rejects = stages._utc_partition(quality.rejected_transactions(m.tables.transactions).unionByName(
        cat.oversized_entry_rejects(m.accepted, m.directory, m.directory_lookup)))
    store.publish(stages.REJECTS, rejects.select(*stages.REJECTS_SCHEMA.fieldNames()), version)
    stamp = stages._stamp(created_at)
    changed = stages.changed_rows(stages.read(store, stages.COMPARISONS, before=version), m.comparison,
                                  MONTH_KEY, stages.COMPARISON_VALUES, new_stamp=stamp)
    stages.upsert(store, stages.COMPARISONS, changed, version)
    stages.run_insights(store, version, created_at, comparisons=m.comparison)
    comparisons = stages.read(store, stages.COMPARISONS)
    messages = stages.read(store, stages.INSIGHTS).select(*MONTH_KEY, "insight_message")
    return comparisons.join(messages, MONTH_KEY).select(*COMPARISON_COLUMNS, "insight_message")





# streaming ------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str, output: str | None) -> str:
    from .session import new_scratch_folder
    return output or new_scratch_folder(spark, name)


def spend_tracker_stream(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                         output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live job: categorise, compare and explain the transaction and
    update streams as one checkpointed query; returns the comparison table
    once all input is consumed."""
    from .streaming import tracker
    tables = tracker.run_to_end(spark, folder, _stream_root(spark, "tracker", output), as_of, tz,
                                max_files_per_trigger)
    return tracker.comparisons(spark, tables).select(*COMPARISON_COLUMNS)


def spend_tracker_from_broker(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                              output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live job on raw broker messages (``txn_feed``): decode the three
    topics, then categorise, compare and explain; returns the comparisons with
    their sentences once all messages are consumed."""
    from .plans import stages
    from .plans.store import TableStore
    from .streaming import broker, tracker
    root = _stream_root(spark, "broker-tracker", output)
    messages = tracker.file_stream(spark, folder, "txn_feed", schemas.BROKER_MESSAGES, max_files_per_trigger)
    broker.start(spark, messages, read_table(spark, folder, "merchant_directory"), read_table(spark, folder, "budget_plans"),
                 f"{root}/tables", f"{root}/checkpoint", as_of, tz).awaitTermination()
    sentences = stages.read(TableStore(spark, f"{root}/tables"), stages.INSIGHTS).select(*MONTH_KEY, "insight_message")
    return (tracker.comparisons(spark, f"{root}/tables").join(sentences, MONTH_KEY, "left")
            .select(*COMPARISON_COLUMNS, "insight_message"))


def live_transaction_corrections(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                                 output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live job where a re-sent transaction replaces its earlier version:
    comparisons with their sentences, counting each transaction id once."""
    from .plans import stages
    from .plans.store import TableStore
    from .streaming import corrections, tracker
    root = _stream_root(spark, "corrections", output)
    corrections.start(spark, tracker.file_inputs(spark, folder, max_files_per_trigger), f"{root}/tables", f"{root}/checkpoint",
                      as_of, tz).awaitTermination()
    sentences = stages.read(TableStore(spark, f"{root}/tables"), stages.INSIGHTS).select(*MONTH_KEY, "insight_message")
    return (tracker.comparisons(spark, f"{root}/tables").join(sentences, MONTH_KEY)
            .select(*COMPARISON_COLUMNS, "insight_message"))


def live_budget_tracking_stream(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                                output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running month totals over the categorised stream, re-compared on every
    batch; returns the comparison table."""
    return spend_tracker_stream(spark, folder, as_of, tz, output, max_files_per_trigger)


def live_categorisation_stream(spark: SparkSession, folder: str, output: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Categorise the transaction stream against a directory that changes
    while the job runs; returns the categorised table."""
    from .plans import stages
    from .plans.store import TableStore
    from .streaming import tracker
    tables = tracker.run_to_end(spark, folder, _stream_root(spark, "categorise-stream", output), DEFAULT_AS_OF,
                                DEFAULT_TZ, max_files_per_trigger, compare=False)
    return stages.read(TableStore(spark, tables), stages.CATEGORISED).select(*CATEGORISED_COLUMNS)


def backlog_release_stream(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                           output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Comparisons released by a pair's first budget after its rows waited."""
    from .streaming import tracker
    tables = tracker.run_to_end(spark, folder, _stream_root(spark, "backlog", output), as_of, tz,
                                max_files_per_trigger)
    return tracker.released_backlog(spark, tables, read_table(spark, folder, "budget_plans"), tz)


def live_insight_refresh_stream(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                                output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Insight sentences kept in step with the streamed comparisons."""
    from .streaming import tracker
    tables = tracker.run_to_end(spark, folder, _stream_root(spark, "insight-stream", output), as_of, tz,
                                max_files_per_trigger)
    return tracker.insight_table(spark, tables).select(*MONTH_KEY, "insight_message", "created_at")





def overspend_alert_stream(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                           output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per customer, category and month, raised at the transaction
    that takes its spend over the prorated budget."""
    from .streaming import alerts, tracker
    root = _stream_root(spark, "overspend-alerts", output)
    alerts.start(spark, tracker.file_inputs(spark, folder, max_files_per_trigger), f"{root}/tables", f"{root}/checkpoint",
                 as_of, tz).awaitTermination()
    return alerts.alert_table(spark, f"{root}/tables")


# models and forecasts -------------------------------------------------------

def merchant_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant codes grouped into businesses by shared normalised names."""
    from .operators import clusters
    t = read_spend_tables(spark, folder)
    return clusters.merchant_name_clusters(t.directory, t.directory_updates)


def predict_unknown_merchant_category(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested categories for unknown merchants' transactions, learned from
    descriptors of known ones (with held-out rows to measure accuracy)."""
    from .operators import learning
    m = _model(spark, folder)
    return learning.predict_categories(m.categorised, m.unknown)


def customer_spend_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Customer segments by k-means over category spend shares."""
    from .operators import learning
    return learning.customer_segments(_model(spark, folder).categorised_lean, k)


def month_end_overspend_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Pairs projected, part-way through the month, to end over budget."""
    from .operators import forecasts
    m = _model(spark, folder, as_of, tz)
    today = F.lit(str(as_of)).cast("date")
    begin, end = (F.to_utc_timestamp(day.cast("timestamp"), tz) for day in (F.trunc(today, "month"), F.date_add(today, 1)))
    m.tables.transactions = m.tables.transactions.where((F.col("ts") >= begin) & (F.col("ts") < end))
    return forecasts.month_end_forecast(m.totals, m.budgets, as_of)


def spend_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each categorised amount is for its customer and category."""
    from .operators import forecasts
    return forecasts.anomaly_scores(_model(spark, folder).categorised_lean)


def recurring_payments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Charges each customer pays in a steady rhythm, with the next one expected."""
    from .operators import recurring
    return recurring.recurring_payments(_model(spark, folder, as_of, tz).categorised_lean, as_of, tz)


def budget_suggestions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Suggested monthly budgets for unbudgeted or persistently missed pairs."""
    from .operators import forecasts
    m = _model(spark, folder, as_of, tz)
    return forecasts.budget_suggestions(m.totals, m.budgets, as_of)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "annotations", "AnalysisException", "DataFrame", "SparkSession", "F", "SpendModel", "dim", "insights", "quality",
    "reports", "spend", "cat", "FIRST_WRITE", "SECOND_WRITE", "read_spend_tables", "read_table", "DEFAULT_AS_OF", "DEFAULT_TZ",
    "CATEGORISED_COLUMNS", "COMPARISON_COLUMNS", "MONTH_KEY"}]
