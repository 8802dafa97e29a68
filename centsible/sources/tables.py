"""Batch readers for the spend tables stored as Parquet.

Each table is read with its fixed schema.  ``SpendTables`` also carries
cheap, proven upper bounds on the size of the two dimensions (the row counts
of their baseline and changelog files), which decide whether a lookup may be
broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas

TABLE_SCHEMAS = {
    "card_txns": schemas.TRANSACTIONS,
    "merchant_directory": schemas.DIRECTORY,
    "merchant_updates": schemas.DIRECTORY_UPDATES,
    "budget_plans": schemas.BUDGETS,
    "budget_updates": schemas.BUDGET_UPDATES,
    "content_catalogue": schemas.CONTENT,
    "offer_catalogue": schemas.OFFERS,
    "txn_feed": schemas.BROKER_MESSAGES,
    "avro_feed": schemas.BROKER_MESSAGES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class SpendTables:
    """The five inputs of the spend job (plus optional catalogues and feed)."""

    transactions: DataFrame
    directory: DataFrame
    directory_updates: DataFrame
    budgets: DataFrame
    budget_updates: DataFrame
    content: DataFrame | None = None
    offers: DataFrame | None = None
    feed: DataFrame | None = None
    _bounds: dict = field(default_factory=dict, repr=False)

    def directory_row_bound(self) -> int:
        """Upper bound on the rows of any directory-derived lookup."""
        if "directory" not in self._bounds:
            self._bounds["directory"] = _count_both(self.directory, self.directory_updates)
        return self._bounds["directory"]

    def budget_row_bound(self) -> int:
        """Upper bound on the rows of any budget-derived lookup."""
        if "budgets" not in self._bounds:
            self._bounds["budgets"] = _count_both(self.budgets, self.budget_updates)
        return self._bounds["budgets"]


def _count_both(a: DataFrame, b: DataFrame) -> int:
    """Rows of two tables, counted in one job."""
    from pyspark.sql import functions as F

    one = [F.lit(1).alias("one")]
    return a.select(*one).unionByName(b.select(*one)).count()


def read_spend_tables(spark: SparkSession, folder: str) -> SpendTables:
    """Read all spend tables found in ``folder``; the catalogues and the feed
    may be absent."""
    def optional(name: str) -> DataFrame | None:
        try:
            return read_table(spark, folder, name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    return SpendTables(
        transactions=read_table(spark, folder, "card_txns"),
        directory=read_table(spark, folder, "merchant_directory"),
        directory_updates=read_table(spark, folder, "merchant_updates"),
        budgets=read_table(spark, folder, "budget_plans"),
        budget_updates=read_table(spark, folder, "budget_updates"),
        content=optional("content_catalogue"),
        offers=optional("offer_catalogue"),
        feed=optional("txn_feed"),
    )
