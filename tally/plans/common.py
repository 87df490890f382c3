"""Shared input steps of the ledger queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import conform as CF
from tally.sources import read_table


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_log")


# Columns the balance operators need from a counted transaction.
BALANCE_COLUMNS = ["customer_id", "transaction_type", "amount"]


def transactions(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Conformed transactions: one per distinct position, defaults applied."""
    return CF.conform(raw_log(spark, root), keep)


def counted(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Conformed, non-fraud transactions: the rows every balance counts."""
    return CF.valid_non_fraud(raw_log(spark, root), keep or BALANCE_COLUMNS)
