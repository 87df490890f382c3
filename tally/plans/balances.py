"""Balance queries over the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators import balances as B
from tally.operators import reports as R
from tally.operators import running as RUN
from tally.operators.peaks import peak_windows
from tally.plans.common import counted, transactions
from tally.sources import read_table

AS_OF = "2026-03-16T00:00:00Z"
ORDER = ["transaction_time", "src_partition", "src_offset"]


def account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Current balance per customer: openings and deposits add, withdrawals subtract."""
    return B.account_balance(counted(spark, root))


def debit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of non-fraud withdrawals per customer."""
    return B.debit_totals(counted(spark, root))


def credit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of non-fraud openings and deposits per customer."""
    return B.credit_totals(counted(spark, root))


def net_balance_join(spark: SparkSession, root: str) -> DataFrame:
    """Credit total minus debit total, for customers with both sides."""
    return B.net_balance_join(counted(spark, root))


def exclude_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Conformed transactions not flagged as fraud."""
    return B.exclude_fraud(transactions(spark, root))


def debit_credit_split(spark: SparkSession, root: str) -> DataFrame:
    """Non-fraud transactions labelled debit (withdrawals) or credit (the rest)."""
    return B.debit_credit_split(counted(spark, root, ["customer_id", "transaction_type", "amount"]))


def signed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each valid transaction's signed effect on the balance, flagged ones included."""
    tx = transactions(spark, root, ["customer_id", "transaction_type", "amount"])
    return B.with_signed_amount(tx).select("src_partition", "src_offset", "customer_id",
                                           "transaction_type", "amount", "signed_amount")


def balance_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Balance per customer counting only transactions with event time at or before ``as_of``."""
    return B.balance_as_of(counted(spark, root, ["customer_id", "transaction_type", "amount",
                                                 "transaction_time"]), as_of)


def overdrawn_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose current balance is below zero."""
    bal = B.account_balance_exact(counted(spark, root))
    return bal.where(F.col("balance") < 0).select(
        "customer_id", F.col("balance").cast("double").alias("amount"))


def balance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of customers and total balance per fixed balance band."""
    return R.balance_histogram(B.account_balance_exact(counted(spark, root)))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of current balances."""
    return R.approx_balance_quantiles(B.account_balance_exact(counted(spark, root)))


def one_sided_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with only credits or only debits, whom the joined balance omits."""
    t = B.side_totals(counted(spark, root))
    debit, credit = F.col("debit_total"), F.col("credit_total")
    one_side = debit.isNull() != credit.isNull()
    side = F.when(debit.isNull(), F.lit("credit_only")).otherwise(F.lit("debit_only"))
    amount = F.coalesce(credit, F.lit(0)) - F.coalesce(debit, F.lit(0))
    return t.where(one_side).select("customer_id", side.alias("side"),
                                    amount.cast("double").alias("amount"), "rows")


def fraud_only_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers all of whose valid transactions are flagged."""
    tx = transactions(spark, root, ["customer_id", "amount", "is_fraud"])
    per = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fraud_rows"),
        F.count_if(~F.col("is_fraud")).alias("_clean"),
        F.sum("amount").alias("_amount"))
    return per.where(F.col("_clean") == 0).select(
        "customer_id", "fraud_rows", F.col("_amount").cast("double").alias("fraud_amount"))


def fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the flagged debits and credits kept out of the balance."""
    tx = transactions(spark, root, ["customer_id", "transaction_type", "amount", "is_fraud"])
    fraud = F.col("is_fraud")
    per = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(fraud).alias("fraud_rows"),
        F.sum(F.when(fraud & C.is_debit(), F.col("amount"))).alias("_debit"),
        F.sum(F.when(fraud & C.is_credit(), F.col("amount"))).alias("_credit"))
    return per.where(F.col("fraud_rows") > 0).select(
        "customer_id", "fraud_rows",
        F.coalesce("_debit", F.lit(0)).cast("decimal(38,2)").alias("fraud_debit"),
        F.coalesce("_credit", F.lit(0)).cast("decimal(38,2)").alias("fraud_credit"),
        (F.col("fraud_rows") / F.col("_rows")).alias("fraud_share"))


def balance_path_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Signed-sum balance against joined net balance, per customer, with a status.

    Both balances come out of one aggregate over the counted rows: the signed
    sum of every row, and credit total minus debit total where both exist (the
    inner join's condition); the comparison then needs no join at all.
    """
    sums = B.path_sums(counted(spark, root))
    s = F.col("signed").cast("decimal(38,2)")
    n = F.when(F.col("debit").isNotNull() & F.col("credit").isNotNull(),
               F.col("credit") - F.col("debit")).cast("decimal(38,2)")
    status = (F.when(s.isNotNull() & n.isNotNull() & (s == n), F.lit("match"))
              .when(n.isNull(), F.lit("missing_in_net"))
              .when(s.isNull(), F.lit("missing_in_signed"))
              .otherwise(F.lit("differs")))
    return sums.select("customer_id", s.cast("double").alias("signed_balance"),
                       n.cast("double").alias("net_balance"), status.alias("status"))


def balance_recompute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers where the serving table disagrees with a full recomputation."""
    recomputed = B.account_balance_exact(counted(spark, root)).withColumnRenamed("balance", "_r")
    served = read_table(spark, root, "served_balances").select(
        "customer_id", F.col("amount").alias("served"))
    both = recomputed.join(served, "customer_id", "full_outer")
    r, s = F.col("_r"), F.col("served")
    status = (F.when(r.isNull(), F.lit("missing_recomputed"))
              .when(s.isNull(), F.lit("missing_served"))
              .when(C.money(s).isNull() | (C.money(s) != r), F.lit("differs")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "customer_id", "served", r.cast("double").alias("recomputed"), "status")


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance after every non-fraud transaction, in event-time order per customer."""
    c = counted(spark, root, ["customer_id", "transaction_type", "amount", "transaction_time"])
    signed = c.select("customer_id", "src_partition", "src_offset", "transaction_time",
                      C.signed_amount().cast("decimal(18,2)").alias("signed_amount"))
    return RUN.running_sum(signed, "customer_id", ORDER, "signed_amount", "balance_after",
                           time_col="transaction_time")


def min_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Lowest running balance per customer, when it was first reached, and rows left negative."""
    rb = running_balance(spark, root)
    per = rb.groupBy("customer_id").agg(
        F.min(F.struct("balance_after", *ORDER)).alias("_m"),
        F.count_if(F.col("balance_after") < 0).alias("negative_rows"))
    return per.select("customer_id", F.col("_m.balance_after").alias("min_balance"),
                      F.col("_m.transaction_time").alias("min_at"), "negative_rows")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    c = counted(spark, root, ["customer_id", "transaction_type", "amount", "transaction_time"])
    return c.groupBy("customer_id", C.utc_date("transaction_time").alias("day")).agg(
        F.sum(F.when(C.is_credit(), F.col("amount"))).alias("_credits"),
        F.sum(F.when(C.is_debit(), F.col("amount"))).alias("_debits"),
        F.count(F.lit(1)).alias("postings"))


def daily_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balance per customer for each day with non-fraud activity.

    Rows are summed per (customer, day) first; the running total then runs
    over at most one row per active day of a customer.
    """
    d = _daily(spark, root)
    net = F.coalesce("_credits", F.lit(0)) - F.coalesce("_debits", F.lit(0))
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return d.select("customer_id", "day", F.sum(net).over(w).cast("decimal(38,2)").alias("closing_balance"))


def daily_statement(spark: SparkSession, root: str) -> DataFrame:
    """Daily statement: opening balance, credits, debits, closing balance, postings."""
    d = _daily(spark, root)
    credits = F.coalesce("_credits", F.lit(0)).cast("decimal(38,2)")
    debits = F.coalesce("_debits", F.lit(0)).cast("decimal(38,2)")
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(credits - debits).over(w), F.lit(0)).cast("decimal(38,2)")
    s = d.select("customer_id", "day", opening.alias("opening_balance"),
                 credits.alias("credits"), debits.alias("debits"), "postings")
    return s.select("customer_id", "day", "opening_balance", "credits", "debits",
                    (F.col("opening_balance") + F.col("credits") - F.col("debits"))
                    .cast("decimal(38,2)").alias("closing_balance"), "postings")


def peak_withdrawals(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """The most each customer withdrew within any ``hours`` hours, when, and in how many withdrawals.

    Finds bursts that the fraud flag missed.  Negative amounts lower a window's total.
    """
    c = counted(spark, root, ["customer_id", "transaction_type", "amount", "transaction_time"])
    return peak_windows(c.where(C.is_debit()), "customer_id", "transaction_time", "amount", hours)
