"""Correct stored history after merchants were re-filed or newly listed.

The live job files each transaction under the directory entry in force when it
arrives and never looks back.  This run gives every stored transaction its
merchant's current entry and takes in those that were dropped because their
merchant was not listed yet.  Months that lose or gain a transaction are
compared and explained anew, and those left without transactions disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import SpendModel
from ..operators import categorise as cat
from ..operators import spend
from ..schemas import MONTH_KEY
from ..session import scratch_root
from . import stages
from .store import PARTITIONS, TableStore, gathered

RESTATED = "directory_restated"


def refile_history(store: TableStore, model: SpendModel, created_at=None) -> None:
    """Bring the tables in ``store`` in line with the current directory.

    Only months with corrected transactions are rewritten, and of totals,
    comparisons and insights only the customers and categories concerned.  Comparisons of other
    months stay as they are, even if a budget has changed since; so does
    everything on a second run."""
    scratch_root(store.spark)
    version, _ = store.begin(RESTATED, stages.TABLES)
    stored = stages.read(store, stages.CATEGORISED, before=version)
    entries = model.directory_lookup(model.directory.select("merchant_code", F.col("category").alias("_category"), F.col("merchant_name").alias("_name")))
    differs = F.coalesce((F.col("category") != F.col("_category")) | (F.col("merchant_name") != F.col("_name")), F.lit(False))
    listed = stored.join(entries, "merchant_code", "left").withColumn("_refiled", differs)
    refiled = listed.where("_refiled").drop("_refiled").checkpoint()
    updated = model.directory_lookup(model.tables.directory_updates.select("merchant_code").distinct())
    missed = (model.accepted.join(updated, "merchant_code", "left_semi").join(stored.select("seq"), "seq", "left_anti")
              .select(*model.accepted.columns))
    columns = stages.CATEGORISED_SCHEMA.fieldNames()
    # Rows that only got another name lose and gain nothing.
    moved = (F.col("category") != F.col("_category")).alias("_moved")
    renewed = refiled.select(*[c for c in columns if c not in ("category", "merchant_name")], F.col("_category").alias("category"),
                             F.col("_name").alias("merchant_name"), moved).where(cat.fits())
    added = stages._utc_partition(cat.categorise(missed, model.directory, model.directory_lookup)).withColumn("_moved", F.lit(True))
    corrected = renewed.select(*columns, "_moved").unionByName(added.select(*columns, "_moved")).checkpoint()
    months = refiled.select(*PARTITIONS).unionByName(corrected.select(*PARTITIONS)).distinct().checkpoint()
    # One row for each stored month.
    kept = listed.where(~F.col("_refiled")).join(F.broadcast(months), PARTITIONS, "left_semi")
    store.publish(stages.CATEGORISED, kept.select(*columns).unionByName(gathered(corrected.select(*columns))), version, touched=months, gather=False)

    lost, gained = refiled.where(moved), corrected.where("_moved")
    affected = (spend.with_month_key(lost.select("customer_id", "category", "ts").unionByName(gained.select("customer_id", "category", "ts")), model.tz)
                .select(*MONTH_KEY).distinct().checkpoint())
    rows = spend.with_month_key(stages.categorised_rows(store, before=version + 1), model.tz)
    totals = stages.pending_totals(rows.join(affected, MONTH_KEY, "left_semi"), model.tz).checkpoint()
    replace_keys(store, stages.TOTALS, totals, affected, version)

    compared = spend.compare(totals, model.budgets, model.as_of, model.budget_lookup)
    stamp = stages._stamp(created_at)
    old = stages.read(store, stages.COMPARISONS, before=version).select(*MONTH_KEY, "created_at")
    compared = compared.join(old, MONTH_KEY, "left").withColumn("created_at", F.coalesce("created_at", stamp)).checkpoint()
    replace_keys(store, stages.COMPARISONS, compared, affected, version)
    replace_keys(store, stages.INSIGHTS, stages.insights.with_insight_message(compared), affected, version)
    store.write_mark(RESTATED, version, None)


def replace_keys(store: TableStore, name: str, rows: DataFrame, keys: DataFrame, version: int) -> None:
    """Put ``rows`` in place of everything stored under ``keys``."""
    gone = keys.join(rows.select(*MONTH_KEY), MONTH_KEY, "left_anti")
    stages.upsert(store, name, rows, version, removed=gone)
