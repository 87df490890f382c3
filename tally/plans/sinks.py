"""Publishing and loading queries: logs, bucketed folders and serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions import columns as C
from tally.operators import balances as B
from tally.plans.common import counted, transactions
from tally.session import work_dir
from tally.sinks.files import read_log, write_buckets, write_log
from tally.sinks.serving import ServingTable, serving_schema
from tally.sources import read_table

LOG_PARTITIONS = 5
KEY_BUCKETS = 5
BALANCE_WRITERS = 6


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions published, unkeyed and compressed, to a new 5-partition log."""
    tx = transactions(spark, root, ["transaction_type", "customer_id", "amount", "is_fraud",
                                    "transaction_time"])
    payload = tx.select(
        F.col("src_partition").alias("origin_partition"), F.col("src_offset").alias("origin_offset"),
        "transaction_type", "customer_id", F.col("amount").cast("double").alias("amount"), "is_fraud",
        C.timestamp_to_millis("transaction_time").alias("transaction_time"),
        F.lit(None).cast("string").alias("record_key"))
    path = work_dir(spark, "published-transactions")
    write_log(payload, path, LOG_PARTITIONS, ["origin_partition", "origin_offset"])
    return read_log(spark, path).select(
        "origin_partition", "origin_offset", "src_partition", "src_offset", "transaction_type",
        "customer_id", "amount", "is_fraud", "transaction_time")


def keyed_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions written into 5 bucket folders by customer id, read back."""
    tx = transactions(spark, root, ["transaction_type", "customer_id", "amount", "is_fraud",
                                    "transaction_time"])
    path = work_dir(spark, "keyed-buckets")
    write_buckets(tx, path, "customer_id", KEY_BUCKETS)
    return spark.read.parquet(path).select(
        F.col("bucket").cast("int").alias("bucket"), "src_partition", "src_offset", "transaction_type",
        "customer_id", "amount", "is_fraud", "transaction_time")


def balance_table(spark: SparkSession, path: str, key: str = "customer_id",
                  value: str = "amount", writers: int = BALANCE_WRITERS) -> ServingTable:
    return ServingTable(spark, path, key, serving_schema(key, value), writers)


def upsert_serving_balances(spark: SparkSession, root: str) -> DataFrame:
    """Fresh balances upserted into the existing serving table by customer_id."""
    table = balance_table(spark, f"{work_dir(spark, 'serving')}/{S.BALANCE_TOPIC}")
    table.create(read_table(spark, root, "served_balances"))
    batch = B.account_balance(counted(spark, root))
    table.upsert(batch)
    return table.read()


def create_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """First load of balances into a serving table created on demand."""
    table = balance_table(spark, f"{work_dir(spark, 'serving')}/{S.BALANCE_TOPIC}")
    batch = B.account_balance(counted(spark, root))
    table.upsert(batch)
    return table.read()
