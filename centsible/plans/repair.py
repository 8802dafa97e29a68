"""Repair stored comparisons whose running totals were lost.

A live job that keeps its totals only in memory starts again from zero when it
restarts, and the months it touches afterwards show too little spend.  The
stored transactions are complete, so the true totals can be had from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import budget_flag
from ..schemas import MONTH_KEY
from ..session import scratch_root
from . import restatement, stages
from .store import TableStore

REPAIRED = "totals_repaired"


def repair_totals(store: TableStore, tz: str = "UTC", created_at=None) -> DataFrame:
    """Correct the spend and flag of every stored comparison that disagrees with
    the stored transactions, and the insights of those; return their old and new
    values.

    Budgets and creation times stay as they are, right comparisons are left
    alone, and a second repair finds nothing.  Stored month totals, where the
    job keeps any, are put right for the same months."""
    scratch_root(store.spark)
    version, _ = store.begin(REPAIRED, stages.TABLES)
    comparisons = stages.read(store, stages.COMPARISONS, before=version)
    totals = stages.pending_totals(stages.categorised_rows(store, version), tz)
    spent = totals.select(*MONTH_KEY, F.col("spent_amount").cast("double").alias("_spent"))
    wrong = (comparisons.withColumnsRenamed({"spent_amount": "stored_spent_amount", "flag": "stored_flag"}).join(spent, MONTH_KEY)
             .where(~F.col("stored_spent_amount").eqNullSafe(F.col("_spent"))).withColumnRenamed("_spent", "spent_amount")
             .withColumn("flag", budget_flag("spent_amount", "budget")).checkpoint())

    changed = stages.changed_rows(comparisons, wrong, MONTH_KEY, stages.COMPARISON_VALUES)
    stages.upsert(store, stages.COMPARISONS, changed, version)
    stages.run_insights(store, version, created_at, comparisons=changed)
    if store.version(stages.TOTALS, version) is not None:
        keys = wrong.select(*MONTH_KEY)
        restatement.replace_keys(store, stages.TOTALS, totals.join(keys, MONTH_KEY, "left_semi"), keys, version)
    store.write_mark(REPAIRED, version, None)
    return wrong.select(*MONTH_KEY, "stored_spent_amount", "spent_amount", "stored_flag", "flag")
