"""Scalar column expressions: money, calendar and message formatting.

Every function returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

OVERSPENT = "OVERSPENT"
UNDERSPENT = "UNDERSPENT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """Round a double amount to cents, half away from zero, from its shortest
    decimal form (10.005 -> 10.01).  NaN, infinities and amounts of 10^13 or
    more give null."""
    return _col(amount).try_cast("decimal(15,2)")


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in zone ``tz``, independent of the session zone."""
    shifted = _col(ts) if tz == "UTC" else F.from_utc_timestamp(_col(ts), tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def days_in_month(d: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_col(d)))


def proration_day(d: Column | str, as_of: dt.date | str | Column) -> Column:
    """Day number used for proration: the row's own day, or today's when the
    row is dated after ``as_of``."""
    d = _col(d)
    today = as_date(as_of)
    return F.when(today < d, F.dayofmonth(today)).otherwise(F.dayofmonth(d))


def prorated_budget(monthly: Column | str, d: Column | str, as_of) -> Column:
    """Monthly budget divided by the month's length, then times the proration
    day, in double arithmetic and in that order."""
    monthly = _col(monthly).cast("double")
    return (monthly / days_in_month(d).cast("double")) * proration_day(d, as_of).cast("double")


def budget_flag(spent: Column | str, budget: Column | str) -> Column:
    """OVERSPENT only when spend is strictly greater; a tie is UNDERSPENT."""
    return F.when(_col(spent) > _col(budget), F.lit(OVERSPENT)).otherwise(F.lit(UNDERSPENT))


def month_name(month: Column | str) -> Column:
    """Full upper-case English month name, such as FEBRUARY."""
    return F.upper(F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM"))


def money_text(x: Column | str) -> Column:
    """Two decimals, rounded half up from the shortest decimal form, no
    thousands separator, leading '-' when negative."""
    return _col(x).try_cast("decimal(38,2)").cast("string")


def insight_message(flag: Column | str, spent: Column | str, budget: Column | str,
                    category: Column | str, month: Column | str) -> Column:
    """One sentence explaining a budget comparison."""
    spent, budget = _col(spent), _col(budget)
    over = _col(flag) == F.lit(OVERSPENT)
    when_over = F.concat(F.lit("You have overspent by "), money_text(spent - budget), F.lit(" in "),
                         _col(category), F.lit(" for "), month_name(month), F.lit("."))
    when_under = F.concat(F.lit("Great job! You saved "), money_text(budget - spent), F.lit(" in "),
                          _col(category), F.lit(" for "), month_name(month), F.lit("."))
    return F.when(over.isNotNull() & over, when_over).otherwise(when_under)


def decimal_from_cents(c: Column | str, precision: int = 25) -> Column:
    """Exact decimal(precision,2) value of an integer number of cents."""
    return (_col(c).cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def to_cents(amount: Column | str) -> Column:
    """Integer cents of a decimal(…,2) amount."""
    return (_col(amount) * F.lit(100)).cast("long")
