"""Routing and rekeying queries over the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.operators import conform as CF
from tally.operators import routing as RT
from tally.plans.common import raw_log, transactions
from tally.session import work_dir


def route_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Every record labelled 'fraud' (flagged) or 'valid' (the rest)."""
    return RT.route_positions(raw_log(spark, root), inverted=False)


def route_fraud_inverted(spark: SparkSession, root: str) -> DataFrame:
    """Every record labelled as a validity-testing router does: flagged rows 'valid'."""
    return RT.route_positions(raw_log(spark, root), inverted=True)


def branch_first_match(spark: SparkSession, root: str) -> DataFrame:
    """Records sent to the first matching branch (fraud, then valid); unmatched dropped."""
    pos = CF.distinct_positions(raw_log(spark, root).select(*CF.POSITION, "customer_id", "is_fraud"))
    return RT.branch(pos, RT.fraud_branches()).select("src_partition", "src_offset", "customer_id", "branch")


def rekey_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions with a key equal to their customer id."""
    return RT.rekey(transactions(spark, root))


def route_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit log of routed records, with the record count of each route.

    The audit lines are written once; the counts per route are observed
    while they are written (``DataFrame.observe``), not by a second pass.
    """
    routed = RT.with_audit(RT.route_positions(raw_log(spark, root))).select(
        "src_partition", "src_offset", "route", "audit")
    counts = Observation("route_counts")
    observed = routed.observe(counts, F.count_if(F.col("route") == "valid").alias("valid"),
                              F.count_if(F.col("route") == "fraud").alias("fraud"))
    path = work_dir(spark, "route-audit")
    observed.write.parquet(path)
    seen = counts.get
    per_route = F.when(F.col("route") == "fraud", F.lit(seen["fraud"])).otherwise(F.lit(seen["valid"]))
    return spark.read.parquet(path).withColumn("route_records", per_route.cast("long"))
