"""Declared schemas and domain constants of the ledger.

Every source is read with one of these schemas: nothing is inferred, so a
stream and a batch read of the same log always agree on types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction type enum, in its declared order (the Avro enum index).
TRANSACTION_TYPES = ("OPENING", "WITHDRAW", "DEPOSIT")
# The one debit type; every other known type is a credit.
DEBIT_TYPE = "WITHDRAW"
CREDIT_TYPES = ("OPENING", "DEPOSIT")

# Money inside the engine: cents, exactly.
MONEY = T.DecimalType(18, 2)
# Sums of money.
MONEY_SUM = T.DecimalType(38, 2)

# Subjects of the writer-schema registry.
TRANSACTION_SUBJECT = "transactions-value"
BALANCE_SUBJECT = "account-balance-value"

# Topic names of the two balance changelogs.
BALANCE_TOPIC = "account-balance"
NET_BALANCE_TOPIC = "account-balance-ll"

TX_LOG = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType(), False),
        T.StructField("src_offset", T.LongType(), False),
        T.StructField("log_time", T.TimestampType(), False),
        T.StructField("record_key", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("is_fraud", T.BooleanType(), True),
        T.StructField("transaction_time", T.LongType(), True),
    ]
)

WIRE_RECORDS = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType(), False),
        T.StructField("src_offset", T.LongType(), False),
        T.StructField("log_time", T.TimestampType(), False),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), False),
        T.StructField("subject", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("schema_type", T.StringType(), False),
        T.StructField("schema_text", T.StringType(), False),
        T.StructField("registered_at", T.TimestampType(), False),
    ]
)

BALANCE_CHANGELOG = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("src_partition", T.IntegerType(), False),
        T.StructField("src_offset", T.LongType(), False),
        T.StructField("log_time", T.TimestampType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
    ]
)

SERVED_BALANCES = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("amount", T.DoubleType(), False),
    ]
)

ACCOUNT_DRAWS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("draw_seq", T.IntegerType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("template_id", T.IntegerType(), False),
        T.StructField("run_started", T.TimestampType(), False),
    ]
)

POSTING_TEMPLATES = T.StructType(
    [
        T.StructField("template_id", T.IntegerType(), False),
        T.StructField("seq", T.IntegerType(), False),
        T.StructField("transaction_type", T.StringType(), False),
        T.StructField("amount", T.DoubleType(), False),
        T.StructField("is_fraud", T.BooleanType(), False),
        T.StructField("offset_ms", T.LongType(), False),
    ]
)

TABLES = {
    "tx_log": TX_LOG,
    "wire_records": WIRE_RECORDS,
    "schema_registry": SCHEMA_REGISTRY,
    "balance_changelog": BALANCE_CHANGELOG,
    "served_balances": SERVED_BALANCES,
    "account_draws": ACCOUNT_DRAWS,
    "posting_templates": POSTING_TEMPLATES,
}

# A conformed transaction, as the rest of the engine sees it.
TRANSACTION = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType(), False),
        T.StructField("src_offset", T.LongType(), False),
        T.StructField("log_time", T.TimestampType(), False),
        T.StructField("transaction_type", T.StringType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("amount", MONEY, False),
        T.StructField("is_fraud", T.BooleanType(), False),
        T.StructField("transaction_time", T.TimestampType(), False),
    ]
)
