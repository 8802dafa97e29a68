"""Twelve hand-made transactions that exercise the boundary rules.

All rows are made up for the tests.  Five merchants, one per category; no
dimension updates; zone UTC; ``as_of`` 2024-06-10.
"""

import datetime as dt
from decimal import Decimal

from centsible import schemas
from centsible.sources.tables import SpendTables

AS_OF = dt.date(2024, 6, 10)

MERCHANTS = [("food", "Merchant One", "M001"), ("entertainment", "Merchant Two", "M002"),
             ("rent", "Merchant Three", "M003"), ("insurance", "Merchant Four", "M004"),
             ("misc", "Merchant Five", "M005")]

BUDGETS = [("00000001", "food", 500), ("00000001", "entertainment", 200), ("00000001", "rent", 1200),
           ("00000001", "insurance", 300), ("00000001", "misc", 150), ("00000002", "food", 600),
           ("00000008", "food", 490)]

# seq, customer, merchant, amount, type, ts, description
TRANSACTIONS = [
    (1, "00000001", "M001", 190.00, "DEBIT", "2024-02-10 12:00:00", "leap February"),
    (2, "00000001", "M003", 600.00, "DEBIT", "2024-04-15 12:00:00", "exact tie"),
    (3, "00000001", "M002", 50.00, "DEBIT", "2024-04-20 12:00:00", "under budget at first"),
    (4, "00000001", "M002", 10.00, "DEBIT", "2024-04-03 12:00:00", "late row flips the flag"),
    (5, "00000002", "M001", 100.00, "DEBIT", "2024-04-06 12:00:00", "plain debit"),
    (6, "00000002", "M001", 100.00, "CREDIT", "2024-04-07 12:00:00", "credit raises spend"),
    (7, "00000001", "M999", 25.00, "DEBIT", "2024-04-08 12:00:00", "unknown merchant"),
    (8, "00000099", "M001", 30.00, "DEBIT", "2024-04-09 12:00:00", "no budget"),
    (9, "00000001", "M004", 120.00, "DEBIT", "2024-07-25 12:00:00", "future date"),
    (10, "00000001", "M005", 10.005, "DEBIT", "2023-12-31 23:59:59.999", "rounded to cents"),
    (11, "00000001", "M005", 5.00, "DEBIT", "2024-01-01 00:00:00", "new year starts a new total"),
    (12, "00000008", "M001", 490.00, "DEBIT", "2024-04-30 12:00:00", "division loses a bit"),
]

EXPECTED = [
    ("00000001", "food", 2, 2024, 190.00, 172.4138, "OVERSPENT", "You have overspent by 17.59 in food for FEBRUARY."),
    ("00000001", "rent", 4, 2024, 600.00, 600.0000, "UNDERSPENT", "Great job! You saved 0.00 in rent for APRIL."),
    ("00000001", "entertainment", 4, 2024, 60.00, 20.0000, "OVERSPENT",
     "You have overspent by 40.00 in entertainment for APRIL."),
    ("00000002", "food", 4, 2024, 200.00, 140.0000, "OVERSPENT", "You have overspent by 60.00 in food for APRIL."),
    ("00000001", "insurance", 7, 2024, 120.00, 96.7742, "OVERSPENT",
     "You have overspent by 23.23 in insurance for JULY."),
    ("00000001", "misc", 12, 2023, 10.01, 150.0000, "UNDERSPENT", "Great job! You saved 139.99 in misc for DECEMBER."),
    ("00000001", "misc", 1, 2024, 5.00, 4.8387, "OVERSPENT", "You have overspent by 0.16 in misc for JANUARY."),
    ("00000008", "food", 4, 2024, 490.00, 490.0000, "OVERSPENT", "You have overspent by 0.00 in food for APRIL."),
]


def _ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def transactions(spark, rows=TRANSACTIONS):
    data = [(str(seq), cust, code, desc, float(amount), kind, _ts(ts), seq)
            for seq, cust, code, amount, kind, ts, desc in rows]
    return spark.createDataFrame(data, schemas.TRANSACTIONS)


def tables(spark, rows=TRANSACTIONS, directory_updates=(), budget_updates=()) -> SpendTables:
    return SpendTables(
        transactions=transactions(spark, rows),
        directory=spark.createDataFrame(MERCHANTS, schemas.DIRECTORY),
        directory_updates=spark.createDataFrame(list(directory_updates), schemas.DIRECTORY_UPDATES),
        budgets=spark.createDataFrame([(c, k, Decimal(b)) for c, k, b in BUDGETS], schemas.BUDGETS),
        budget_updates=spark.createDataFrame(list(budget_updates), schemas.BUDGET_UPDATES),
    )
