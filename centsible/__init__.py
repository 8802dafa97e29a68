"""Spend analytics on Spark: categorise card transactions, compare month-to-date
spend with prorated budgets, and explain the result in plain language.

The same DataFrame operators serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
