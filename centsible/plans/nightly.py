"""All three stages as one job that runs every night on the same tables.

Each night takes in only what arrived since the last one: new transactions are
categorised with the directory as it stands and added to stored month totals,
and only months that gained rows, or whose customer and category got their
first budget, are compared and explained again.  The job records how far it has
read last of all, so a night that broke off is done again under the same
version and a finished one is not repeated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from ..functions.columns import local_date
from ..model import SpendModel
from ..operators import spend
from ..schemas import MONTH_KEY
from ..sources.tables import SpendTables
from . import stages
from .store import TableStore

PROGRESS = "nightly_before_seq"
PAIR = ["customer_id", "category"]


def run_night(store: TableStore, tables: SpendTables, before_seq: int, run_time, tz: str = "UTC") -> None:
    """Take in everything that arrived before ``before_seq`` and was not read by
    an earlier night.  ``run_time`` dates new comparisons and, as a date in
    ``tz``, is the day up to which budgets are prorated."""
    last_version, read_before = store.latest_mark(PROGRESS)
    if read_before is not None and before_seq <= read_before:
        return
    version = last_version + 1
    arrived = F.lit(True) if read_before is None else F.col("seq") >= read_before
    so_far = F.col("seq") < before_seq
    tables.directory_row_bound(), tables.budget_row_bound()
    model = SpendModel(replace(tables, transactions=tables.transactions.where(so_far & arrived),
                               directory_updates=tables.directory_updates.where(so_far),
                               budget_updates=tables.budget_updates.where(so_far)),
                       local_date(stages._stamp(run_time), tz), tz)

    stages.run_categorise(store, model.tables.transactions, model.directory, version, model.directory_lookup)
    # The later steps read what the first one stored, instead of categorising again.
    categorised = stages.categorised_rows(store, version + 1, since=version - 1).where(arrived)
    batch = stages.pending_totals(categorised, tz)
    stages.upsert(store, stages.TOTALS, stages.totals_after(stages.read(store, stages.TOTALS, before=version), batch), version)

    first_budgets = (model.tables.budget_updates.groupBy(*PAIR).agg(F.min("seq").alias("seq")).where(arrived)
                     .join(tables.budgets, PAIR, "left_anti").select(*PAIR))
    stored = stages.read(store, stages.TOTALS, before=version + 1)
    gained_rows = arrived if read_before is None else F.col("last_seq") >= read_before
    due = stored.where(gained_rows).unionByName(
        stored.where(~gained_rows).join(model.budget_lookup(first_budgets), PAIR, "left_semi"))
    changed = stages.changed_rows(
        stages.read(store, stages.COMPARISONS, before=version),
        spend.compare(due, model.budgets, model.as_of, model.budget_lookup),
        MONTH_KEY, stages.COMPARISON_VALUES, new_stamp=stages._stamp(run_time))
    stages.upsert(store, stages.COMPARISONS, changed, version)
    stages.run_insights(store, version, run_time, comparisons=changed)

    budgeted = categorised.join(model.budget_lookup(model.budgets.select(*PAIR)), PAIR, "left_semi")
    waiting = stages.read(store, stages.CATEGORISED, before=version).join(model.budget_lookup(first_budgets), PAIR, "left_semi")
    stages.mark_processed(store, budgeted.select("transaction_id").unionByName(waiting.select("transaction_id")), version, before_seq - 1)
    store.write_mark(PROGRESS, version, before_seq)
