"""Routing records by predicates: branches, the valid/fraud split, rekeying.

A route is a column, not a separate DataFrame per output: one pass labels
every record, and a sink partitioned by the route writes all outputs in one
commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators.conform import POSITION, distinct_positions


def first_match(branches: list[tuple[str, Column]]) -> Column:
    """The name of the first predicate that holds; null when none does.

    A null predicate value does not hold.
    """
    expr = None
    for name, predicate in branches:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def branch(df: DataFrame, branches: list[tuple[str, Column]], out: str = "branch") -> DataFrame:
    """Rows with the name of their first matching branch; rows matching none are dropped."""
    return df.withColumn(out, first_match(branches)).where(F.col(out).isNotNull())


def fraud_branches() -> list[tuple[str, Column]]:
    """The balance job's branches: flagged rows first, then the clean ones."""
    return [("fraud", F.col("is_fraud") == F.lit(True)),
            ("valid", F.col("is_fraud") == F.lit(False))]


def route(df: DataFrame, inverted: bool = False) -> DataFrame:
    """Every row with ``route``: 'fraud' or 'valid' by its flag (null is not flagged)."""
    return df.withColumn("route", C.route_label("is_fraud", inverted))


def with_audit(routed: DataFrame) -> DataFrame:
    return routed.withColumn("audit", C.audit_line("route", "customer_id"))


def route_positions(raw: DataFrame, inverted: bool = False) -> DataFrame:
    pos = distinct_positions(raw.select(*POSITION, "customer_id", "is_fraud"))
    return route(pos, inverted)


def rekey(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``key``: the customer id exactly as stored, so a customer's rows share a key.

    No repartition here: a grouping on the key shuffles by it anyway, after a
    partial aggregation, which a repartition would defeat.
    """
    return df.select(F.col(key).alias("key"), *df.columns)


def bucket_of(key: str | Column, buckets: int) -> Column:
    """A stable bucket number in [0, buckets) for a key (Murmur3, as Spark's own hash partitioning)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k), F.lit(buckets)).cast("int")
