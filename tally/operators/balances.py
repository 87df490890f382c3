"""Balances per customer from conformed, non-fraud transactions.

Two balance paths exist and they differ on purpose:

* the signed sum (:func:`account_balance`) keeps every customer with a
  counted row: openings and deposits add, withdrawals subtract;
* the joined net balance (:func:`net_balance_join`) is credit total minus
  debit total by an inner join, so customers lacking a side are absent.

All sums are exact decimals (cents) and become doubles only at the edge.  A
``groupBy`` aggregates partially on the map side, so a customer holding a
large share of the log costs one partial row per input split, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import columns as C


def _balance_frame(df: DataFrame, value: Column, name: str = "amount") -> DataFrame:
    return df.groupBy("customer_id").agg(F.sum(value).alias("_sum")).select(
        "customer_id", F.col("_sum").cast("double").alias(name)
    )


def exclude_fraud(tx: DataFrame) -> DataFrame:
    """Transactions not flagged as fraud; the flag is already defaulted."""
    return tx.where(~F.col("is_fraud"))


def with_signed_amount(tx: DataFrame) -> DataFrame:
    return tx.withColumn("signed_amount", C.signed_amount().cast("decimal(18,2)"))


def debit_credit_split(tx: DataFrame) -> DataFrame:
    side = F.when(C.is_debit(), F.lit("debit")).otherwise(F.lit("credit"))
    return tx.select("src_partition", "src_offset", "customer_id", "transaction_type",
                     "amount", side.alias("side"))


def account_balance(counted: DataFrame) -> DataFrame:
    """Signed-sum balance per customer over counted (non-fraud) transactions."""
    return _balance_frame(counted, C.signed_amount())


def account_balance_exact(counted: DataFrame) -> DataFrame:
    """As :func:`account_balance`, keeping the exact decimal ``balance``."""
    return counted.groupBy("customer_id").agg(
        F.sum(C.signed_amount()).cast("decimal(38,2)").alias("balance"))


def debit_totals(counted: DataFrame) -> DataFrame:
    return _balance_frame(counted.where(C.is_debit()), F.col("amount"))


def credit_totals(counted: DataFrame) -> DataFrame:
    return _balance_frame(counted.where(C.is_credit()), F.col("amount"))


def net_balance_join(counted: DataFrame) -> DataFrame:
    """Credit total minus debit total for customers that have both.

    This is the inner join of the two keyed totals on customer_id, evaluated
    as one aggregate that holds both totals: a customer is in the join
    exactly when both of its sums exist.  One scan and one shuffle replace
    two aggregations and a join (which Catalyst does not fuse on its own).
    The literal join is kept in SQL form in :mod:`tally.plans.sql_views`.
    """
    return net_balance_fused(counted)


def net_balance_by_join(counted: DataFrame) -> DataFrame:
    """The same rows as :func:`net_balance_join`, computed as a literal inner join."""
    debits = counted.where(C.is_debit()).groupBy("customer_id").agg(
        F.sum("amount").alias("debit"))
    credits = counted.where(C.is_credit()).groupBy("customer_id").agg(
        F.sum("amount").alias("credit"))
    joined = credits.join(debits, "customer_id", "inner")
    return joined.select("customer_id", (F.col("credit") - F.col("debit")).cast("double").alias("balance"))


def path_sums(counted: DataFrame) -> DataFrame:
    """Per customer, the signed sum and the two side totals, from one aggregate.

    The signed sum is summed on its own (not derived from the side totals),
    so comparing it with credit minus debit checks both computations.
    """
    return counted.groupBy("customer_id").agg(
        F.sum(C.signed_amount()).alias("signed"),
        F.sum(F.when(C.is_debit(), F.col("amount"))).alias("debit"),
        F.sum(F.when(~C.is_debit(), F.col("amount"))).alias("credit"))


def side_totals(counted: DataFrame) -> DataFrame:
    """Debit and credit totals in one pass: null marks a missing side.

    This is the fused form of the two keyed totals: one scan and one shuffle
    instead of two of each, and it also works on a stream, where a join of two
    streaming aggregates is not allowed.
    """
    return counted.groupBy("customer_id").agg(
        F.sum(F.when(C.is_debit(), F.col("amount"))).alias("debit_total"),
        F.sum(F.when(~C.is_debit(), F.col("amount"))).alias("credit_total"),
        F.count(F.lit(1)).alias("rows"),
    )


def net_balance_fused(counted: DataFrame) -> DataFrame:
    """Same rows as :func:`net_balance_join` from a single conditional aggregate."""
    t = side_totals(counted)
    return t.where(F.col("debit_total").isNotNull() & F.col("credit_total").isNotNull()).select(
        "customer_id", (F.col("credit_total") - F.col("debit_total")).cast("double").alias("balance"))


def balance_as_of(counted: DataFrame, as_of) -> DataFrame:
    """Balance over transactions whose event time is at or before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp")
    return account_balance(counted.where(F.col("transaction_time") <= cutoff))
