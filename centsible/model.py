"""The derived tables of one spend job, each built once and reused.

``SpendModel`` wires the operators together for a set of input tables, an
``as_of`` date and a calendar zone.  Dimension lookups are broadcast only
when the row bound of their source tables (a count of the baseline and
changelog files) is within ``max_broadcast_rows``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from .operators import categorise as cat
from .operators import dimensions as dim
from .operators import quality, spend
from .sources.tables import SpendTables

DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_TZ = "UTC"


class SpendModel:
    def __init__(self, tables: SpendTables, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                 max_broadcast_rows: int = dim.MAX_BROADCAST_ROWS):
        self.tables = tables
        self.as_of = as_of
        self.tz = tz
        self.max_broadcast_rows = max_broadcast_rows

    # lookups -------------------------------------------------------------
    @cached_property
    def directory_broadcastable(self) -> bool:
        return self.tables.directory_row_bound() <= self.max_broadcast_rows

    @cached_property
    def budgets_broadcastable(self) -> bool:
        return self.tables.budget_row_bound() <= self.max_broadcast_rows

    def directory_lookup(self, df: DataFrame) -> DataFrame:
        return dim.lookup_side(df, self.tables.directory_row_bound(), self.max_broadcast_rows)

    def budget_lookup(self, df: DataFrame) -> DataFrame:
        return dim.lookup_side(df, self.tables.budget_row_bound(), self.max_broadcast_rows)

    # dimensions ----------------------------------------------------------
    @cached_property
    def directory(self) -> DataFrame:
        return dim.effective_directory(self.tables.directory, self.tables.directory_updates)

    @cached_property
    def budgets(self) -> DataFrame:
        return dim.effective_budgets(self.tables.budgets, self.tables.budget_updates)

    @cached_property
    def directory_history(self) -> DataFrame:
        return dim.directory_history(self.tables.directory, self.tables.directory_updates,
                                     large=not self.directory_broadcastable)

    @cached_property
    def budget_versions(self) -> DataFrame:
        return dim.budget_history(self.tables.budgets, self.tables.budget_updates, with_release=True,
                                  large=not self.budgets_broadcastable)

    # stage one -----------------------------------------------------------
    @cached_property
    def accepted(self) -> DataFrame:
        return quality.accepted_transactions(self.tables.transactions)

    def accepted_columns(self, columns: list[str]) -> DataFrame:
        """Accepted rows, de-duplicated over only the columns a job needs."""
        return quality.accepted_transactions(self.tables.transactions, columns)

    @cached_property
    def categorised(self) -> DataFrame:
        return cat.categorise(self.accepted, self.directory, self.directory_lookup)

    @cached_property
    def categorised_lean(self) -> DataFrame:
        """Categorised rows without the free-text descriptor, for every job
        that never reads it: the de-duplicating shuffle then carries only
        short columns."""
        columns = [c for c in self.tables.transactions.columns if c != "transaction_desc"]
        return cat.categorise(self.accepted_columns(columns), self.directory, self.directory_lookup)

    @cached_property
    def categorised_as_of_arrival(self) -> DataFrame:
        if self.directory_broadcastable:
            return cat.categorise_as_of_arrival(self.accepted, self.directory_history, self.directory_lookup)
        return cat.categorise_as_of_arrival_by_scan(self.accepted, self.directory_history)

    @cached_property
    def unknown(self) -> DataFrame:
        return cat.unknown_merchant_transactions(self.accepted, self.directory, self.directory_lookup)

    @cached_property
    def backlog(self) -> DataFrame:
        return self.categorised_lean.join(self.budget_lookup(self.budgets.select("customer_id", "category")),
                                     ["customer_id", "category"], "left_anti")

    # stage two -----------------------------------------------------------
    @cached_property
    def totals(self) -> DataFrame:
        rows = self.accepted_columns(["customer_id", "merchant_code", "amount", "ts"])
        return spend.monthly_totals_from_transactions(rows, self.directory, self.tz,
                                                      self.directory_broadcastable)

    @cached_property
    def comparison(self) -> DataFrame:
        return spend.compare(self.totals, self.budgets, self.as_of, self.budget_lookup)

    @cached_property
    def comparison_as_of_arrival(self) -> DataFrame:
        return spend.comparisons_as_of_arrival(self.categorised_as_of_arrival, self.budget_versions,
                                               self.as_of, self.tz, self.budget_lookup)

    @cached_property
    def running(self) -> DataFrame:
        return spend.running_budget_comparison(self.categorised_lean, self.budgets, self.as_of, self.tz,
                                               self.budget_lookup)
