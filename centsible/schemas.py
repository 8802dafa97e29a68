"""Fixed schemas of the inputs and the stored tables.

Inputs are always read with these schemas, never inferred, so a drifting
file fails loudly instead of silently changing a type.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_code", T.StringType()),
    T.StructField("transaction_desc", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("amount_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

DIRECTORY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_code", T.StringType()),
])

DIRECTORY_UPDATES = T.StructType(DIRECTORY.fields + [T.StructField("seq", T.LongType())])

BUDGETS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("monthly_budget", T.DecimalType(15, 2)),
])

BUDGET_UPDATES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("monthly_budget", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

CONTENT = T.StructType([
    T.StructField("content_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("headline", T.StringType()),
])

OFFERS = T.StructType([
    T.StructField("offer_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("content_id", T.StringType()),
])

BROKER_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CATEGORISED_COLUMNS = [
    "transaction_id", "customer_id", "category", "merchant_code", "merchant_name",
    "transaction_desc", "amount", "amount_type", "ts", "processed", "seq",
]

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

MONTH_KEY = ["customer_id", "category", "month", "year"]

COMPARISON_COLUMNS = MONTH_KEY + [
    "spent_amount", "budget", "actual_monthly_budget", "flag",
]

INSIGHT_COLUMNS = MONTH_KEY + ["insight_message", "created_at"]
