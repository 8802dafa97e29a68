"""Stage one: give each accepted transaction its merchant's category.

The lookup is an exact, case-sensitive equi-join on ``merchant_code``.  The
directory is broadcast only when its proven row bound allows; otherwise it is
a shuffle join whose hot merchants adaptive execution splits.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cents
from ..schemas import CATEGORISED_COLUMNS, TRANSACTION_COLUMNS
from .dimensions import in_force
from .quality import MAX_NAME_CHARS, TOO_LONG, reject_reason

Lookup = Callable[[DataFrame], DataFrame]


def _no_hint(df: DataFrame) -> DataFrame:
    return df


def _categorised_row(available: list[str], processed: bool = False) -> list:
    """Categorised columns, skipping transaction columns the input left out
    (callers that never read the descriptor do not shuffle it)."""
    cols = {c: F.col(c) for c in CATEGORISED_COLUMNS if c in available}
    cols["amount"] = cents("amount").alias("amount")
    cols["processed"] = F.lit(processed).alias("processed")
    return [cols[c].alias(c) for c in CATEGORISED_COLUMNS if c in cols]


def fits() -> F.Column:
    return ((F.char_length("category") <= MAX_NAME_CHARS)
            & (F.char_length("merchant_name") <= MAX_NAME_CHARS))


def matched_transactions(accepted: DataFrame, directory: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Accepted rows joined with their directory entry (before the length check)."""
    entries = directory.select("merchant_code", "category", "merchant_name")
    return accepted.join(lookup(entries), "merchant_code")


def categorise(accepted: DataFrame, directory: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Categorised rows: the transaction's fields, category, merchant name,
    amount in cents and ``processed = false``.  Unknown merchants drop out."""
    matched = matched_transactions(accepted, directory, lookup)
    return matched.where(fits()).select(_categorised_row(matched.columns))


def oversized_entry_rejects(accepted: DataFrame, directory: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Matched rows whose category or merchant name is too long to store."""
    over = directory.where(~fits()).select("merchant_code")
    return (accepted.join(lookup(over), "merchant_code", "left_semi")
            .select(*TRANSACTION_COLUMNS, F.lit(TOO_LONG).alias("reason")))


def unknown_merchant_transactions(accepted: DataFrame, directory: DataFrame,
                                  lookup: Lookup = _no_hint) -> DataFrame:
    """Accepted rows whose code matches no directory code exactly."""
    return (accepted.join(lookup(directory.select("merchant_code")), "merchant_code", "left_anti")
            .select(*TRANSACTION_COLUMNS))


def categorise_as_of_arrival(accepted: DataFrame, history: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Categorise each row with the directory version in force at its ``seq``.

    ``history`` holds every version with its arrival range (see
    ``directory_history``).  The join is an equi-join on the code plus a
    range condition, so a hot merchant only meets its own few versions."""
    versions = history.select("merchant_code", "category", "merchant_name",
                              F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    joined = accepted.join(lookup(versions), "merchant_code")
    return (joined.where(in_force(F.col("seq"), F.col("_from"), F.col("_to")))
            .where(fits())
            .select(_categorised_row(joined.columns)))


def _entry_at_arrival(txns: DataFrame, entries: DataFrame) -> F.Column:
    """Joins each row with its merchant's version in force at its ``seq``."""
    return ((txns["merchant_code"] == entries["_code"])
            & in_force(txns["seq"], entries["_from"], entries["_to"]))


def oversized_entry_rejects_as_of_arrival(accepted: DataFrame, history: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Rows whose entry in force at their ``seq`` is too long to store."""
    over = lookup(history.where(~fits()).select(F.col("merchant_code").alias("_code"), F.col("valid_from").alias("_from"),
                                                F.col("valid_to").alias("_to")))
    return (accepted.join(over, _entry_at_arrival(accepted, over), "left_semi")
            .select(*TRANSACTION_COLUMNS, F.lit(TOO_LONG).alias("reason")))


def arrivals_with_category(txns: DataFrame, history: DataFrame, lookup: Lookup = _no_hint) -> DataFrame:
    """Valid landed rows, copies included, with the category in force at their
    ``seq``: null where the merchant is not listed.  Rows whose entry is too long
    to store are left out."""
    valid = txns.where(reject_reason().isNull()).select("transaction_id", "seq", "customer_id", "ts", "merchant_code")
    entries = lookup(history.select(F.col("merchant_code").alias("_code"), F.col("valid_from").alias("_from"),
                                    F.col("valid_to").alias("_to"), "category", "merchant_name"))
    return (valid.join(entries, _entry_at_arrival(valid, entries), "left")
            .where(F.col("_code").isNull() | fits())
            .select("transaction_id", "seq", "customer_id", "ts", "category"))


def categorise_as_of_arrival_by_scan(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """``categorise_as_of_arrival`` for a history too large to broadcast:
    transactions and versions are range-partitioned together and the version
    in force is carried forward, so a hot merchant with many versions costs
    one pass instead of one comparison per version."""
    from .scan import as_of_lookup

    versions = history.select("merchant_code", "valid_from", "category", "merchant_name")
    looked_up = as_of_lookup(accepted, versions, ["merchant_code"], "seq", ["category", "merchant_name"])
    return looked_up.where(fits()).select(_categorised_row(looked_up.columns))
