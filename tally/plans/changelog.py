"""Queries over the keyed balance changelog topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions import columns as C
from tally.operators import balances as B
from tally.operators import changelog as CL
from tally.plans.common import counted
from tally.sources import read_table


def _changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "balance_changelog")


def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """The table an upsert of each changelog topic leaves behind."""
    return CL.latest_balance(_changelog(spark, root))


def compact_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Each topic compacted to its latest record per message key, tombstones applied."""
    return CL.compact(_changelog(spark, root))


def changelog_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose message key and value key disagree."""
    return CL.key_mismatches(_changelog(spark, root))


def replay_log(spark: SparkSession, root: str, topic: str = S.BALANCE_TOPIC) -> DataFrame:
    """Every record of one changelog topic from its beginning."""
    return CL.replay(_changelog(spark, root), topic)


def _changelog_drift(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    both = recomputed.join(published, "customer_id", "full_outer")
    r, p = F.col("recomputed"), F.col("published")
    status = (F.when(r.isNull(), F.lit("missing_recomputed"))
              .when(p.isNull(), F.lit("missing_in_changelog"))
              .when(C.money(p).isNull() | (C.money(p) != r), F.lit("differs")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "customer_id", "published", r.cast("double").alias("recomputed"), "status")


def changelog_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest published signed-sum balance disagrees with a
    recomputation from the transaction log, or is missing on one side."""
    latest = CL.latest_balance(_changelog(spark, root)).where(F.col("topic") == S.BALANCE_TOPIC)
    published = latest.select("customer_id", F.col("amount").alias("published"))
    recomputed = B.account_balance_exact(counted(spark, root)).withColumnRenamed("balance", "recomputed")
    return _changelog_drift(published, recomputed)


def changelog_net_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest published net balance disagrees with the net
    balance recomputed from the transaction log, or is missing on one side."""
    latest = CL.latest_balance(_changelog(spark, root)).where(F.col("topic") == S.NET_BALANCE_TOPIC)
    published = latest.select("customer_id", F.col("amount").alias("published"))
    sums = B.path_sums(counted(spark, root))
    recomputed = sums.where(F.col("debit").isNotNull() & F.col("credit").isNotNull()).select(
        "customer_id", (F.col("credit") - F.col("debit")).cast("decimal(38,2)").alias("recomputed"))
    return _changelog_drift(published, recomputed)
