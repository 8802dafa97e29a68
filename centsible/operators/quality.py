"""Landed-transaction hygiene: copies, validation, re-sent ids, feed typos.

Copies of a landed row share its ``seq``, so de-duplication shuffles on
``seq`` alone: a uniform key that no hot customer or merchant can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cents, local_date, as_date
from ..schemas import TRANSACTION_COLUMNS
from ..session import scratch_root

MISSING_FIELD = "missing_field"
TOO_LONG = "too_long"
BAD_AMOUNT = "bad_amount"

# Longest values the categorised table stores, in characters.
MAX_ID_CHARS = 255
MAX_MERCHANT_CODE_CHARS = 50
MAX_AMOUNT_TYPE_CHARS = 10
MAX_NAME_CHARS = 255


def distinct_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Landed rows with exact copies removed.

    Copies are identical, so a keys-only ``distinct`` over the columns the
    caller needs (always including ``seq``, which tells different rows
    apart) removes them with a hash aggregate and shuffles only those
    columns."""
    if columns is not None:
        txns = txns.select(*dict.fromkeys([*columns, "seq"]))
    return txns.distinct()


def without_copies(txns: DataFrame, most_repeated: int) -> DataFrame:
    """``distinct_transactions`` for rows that are cheap to read more than once.

    Few rows are copied, so a count per ``seq`` finds the numbers that occur
    more than once, and only their rows are compared and shuffled whole.  With
    more than ``most_repeated`` such numbers, all rows are."""
    scratch_root(txns.sparkSession)
    repeated = txns.groupBy("seq").count().where("count > 1").select("seq", F.lit(True).alias("_repeated")).checkpoint()
    numbers = repeated.count()
    if numbers == 0:
        return txns
    if numbers > most_repeated:
        return distinct_transactions(txns)
    marked = txns.join(F.broadcast(repeated), "seq", "left")
    once = marked.where(F.col("_repeated").isNull() & F.col("seq").isNotNull())
    several = marked.where(F.col("_repeated").isNotNull() | F.col("seq").isNull())
    return once.select(*txns.columns).unionByName(several.select(*txns.columns).distinct())


def reject_reason() -> F.Column:
    """First rule of the categorised table that the row breaks, null if none."""
    c = F.col
    missing = (c("transaction_id").isNull() | c("customer_id").isNull() | c("merchant_code").isNull()
               | c("amount").isNull() | c("amount_type").isNull() | c("ts").isNull())
    too_long = ((F.char_length("transaction_id") > MAX_ID_CHARS)
                | (F.char_length("customer_id") > MAX_ID_CHARS)
                | (F.char_length("merchant_code") > MAX_MERCHANT_CODE_CHARS)
                | (F.char_length("amount_type") > MAX_AMOUNT_TYPE_CHARS))
    bad_amount = cents("amount").isNull()
    return (F.when(missing, F.lit(MISSING_FIELD))
            .when(too_long, F.lit(TOO_LONG))
            .when(bad_amount, F.lit(BAD_AMOUNT)))


def with_reject_reason(txns: DataFrame) -> DataFrame:
    return txns.withColumn("reason", reject_reason())


def accepted_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct landed rows that pass validation (optionally only ``columns``).

    Validation runs before the de-duplicating shuffle, so rejected rows are
    never shuffled (copies share every column, hence the same verdict)."""
    return distinct_transactions(txns.where(reject_reason().isNull()), columns)


def rejected_transactions(txns: DataFrame) -> DataFrame:
    """Distinct rejected rows: all original columns plus ``reason``."""
    return distinct_transactions(with_reject_reason(txns).where(F.col("reason").isNotNull()))


def latest_per_transaction_id(txns: DataFrame) -> DataFrame:
    """One row per non-null transaction id: its latest arrival (greatest seq)."""
    row = F.struct(*TRANSACTION_COLUMNS)
    return (txns.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.max_by(row, "seq").alias("r"))
            .select([F.col(f"r.{c}").alias(c) for c in TRANSACTION_COLUMNS]))


def duplicate_transaction_report(txns: DataFrame) -> DataFrame:
    """Transaction ids present in two or more distinct rows, with how many
    distinct payloads the copies carry (nulls equal, NaN equal)."""
    payload = F.struct("customer_id", "merchant_code", "transaction_desc", "amount", "amount_type", "ts")
    return (distinct_transactions(txns)
            .where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(payload).alias("distinct_payloads"),
                 F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("copies") >= 2))


def future_dated_transactions(txns: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Accepted rows dated (in ``tz``) after ``as_of``, with whole days ahead."""
    day = local_date("ts", tz)
    today = as_date(as_of)
    return (accepted_transactions(txns, ["transaction_id", "customer_id", "ts"])
            .where(day > today)
            .select("seq", "transaction_id", "customer_id", "ts",
                    F.datediff(day, today).cast("int").alias("days_ahead")))


def normal_code(code) -> F.Column:
    """Code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def merchant_code_variants(txns: DataFrame, directory: DataFrame, lookup=None) -> DataFrame:
    """Transaction codes that miss the effective directory only by case or
    surrounding blanks, with the directory code they most likely mean."""
    codes = directory.select("merchant_code")
    unmatched = (distinct_transactions(txns, ["merchant_code"])
                 .where(F.col("merchant_code").isNotNull())
                 .join(lookup(codes) if lookup else codes, "merchant_code", "left_anti")
                 .groupBy(F.col("merchant_code").alias("raw_code"))
                 .agg(F.count(F.lit(1)).alias("txn_count")))
    normal = (codes.select(normal_code(F.col("merchant_code")).alias("norm"), "merchant_code")
              .groupBy("norm").agg(F.min("merchant_code").alias("matched_code")))
    return (unmatched.withColumn("norm", normal_code(F.col("raw_code")))
            .join(lookup(normal) if lookup else normal, "norm")
            .select("raw_code", "matched_code", "txn_count"))
