"""Framed binary topics: decoding, quarantine, schema mix and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators import balances as B
from tally.plans.common import counted, transactions
from tally.sources import read_table
from tally.session import ship_package
from tally.sources import wire as W

TRANSACTION_WRITER_ID = 11
BALANCE_WRITER_ID = 13

DECODED_COLUMNS = ["src_partition", "src_offset", "schema_id", "transaction_type", "customer_id",
                   "amount", "is_fraud", "transaction_time", "channel"]
REJECT_COLUMNS = ["src_partition", "src_offset", "schema_id", "reason"]


def decoded_messages(spark: SparkSession, root: str, wire: DataFrame | None = None) -> DataFrame:
    registry = W.load_registry(read_table(spark, root, "schema_registry"))
    if wire is None:
        wire = read_table(spark, root, "wire_records")
    return W.decode_transactions(wire, registry)


def typed_rows(decoded: DataFrame) -> DataFrame:
    ok = decoded.where(F.col("reason").isNull())
    return ok.select(*[C.millis_to_timestamp(c).alias(c) if c == "transaction_time" else F.col(c)
                       for c in DECODED_COLUMNS])


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def avro_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each message split into magic byte, writer schema id and decoded body."""
    d = decoded_messages(spark, root)
    ok = F.col("reason").isNull()
    return d.select("src_partition", "src_offset", "magic", "schema_id", ok.alias("decoded"),
                    "transaction_type", "customer_id", "amount", "is_fraud",
                    C.millis_to_timestamp("transaction_time").alias("transaction_time"), "channel")


def wire_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason."""
    return quarantine(decoded_messages(spark, root))


def wire_schema_mix(spark: SparkSession, root: str) -> DataFrame:
    """Messages per arrival day and header schema id."""
    wire = read_table(spark, root, "wire_records")
    return wire.groupBy(C.utc_date("log_time").alias("day"), W.header_schema_id().alias("schema_id")).agg(
        F.count(F.lit(1)).alias("messages"))


def _schema_text(spark: SparkSession, root: str, schema_id: int) -> str:
    ship_package(spark)
    registry = W.load_registry(read_table(spark, root, "schema_registry"))
    return registry[schema_id][1]


def avro_export(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions as unkeyed framed messages under writer schema 11."""
    text = _schema_text(spark, root, TRANSACTION_WRITER_ID)
    tx = transactions(spark, root, ["transaction_type", "customer_id", "amount", "is_fraud",
                                    "transaction_time"])
    value = W.encode_value(TRANSACTION_WRITER_ID, text, {
        "transaction_type": F.col("transaction_type"),
        "customer_id": F.col("customer_id"),
        "amount": F.col("amount").cast("double"),
        "is_fraud": F.col("is_fraud"),
        "transaction_time": C.timestamp_to_millis("transaction_time"),
    })
    return tx.select("src_partition", "src_offset", F.lit(None).cast("binary").alias("msg_key"),
                     value.alias("msg_value"))


def avro_export_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current balances as framed messages keyed by customer id, under writer schema 13."""
    text = _schema_text(spark, root, BALANCE_WRITER_ID)
    bal = B.account_balance(counted(spark, root))
    value = W.encode_value(BALANCE_WRITER_ID, text, {
        "customer_id": F.col("customer_id"), "amount": F.col("amount")})
    return bal.select("customer_id", F.encode("customer_id", "UTF-8").alias("msg_key"),
                      value.alias("msg_value"))


