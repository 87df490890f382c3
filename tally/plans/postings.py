"""Queries over the producer's account draws and posting templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import postings as P
from tally.sources import read_table


def _expanded(spark: SparkSession, root: str) -> DataFrame:
    return P.expand_postings(read_table(spark, root, "account_draws"),
                             read_table(spark, root, "posting_templates"))


def expand_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every drawn account expanded into its run's template postings."""
    return _expanded(spark, root)


def schedule_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected balance of each drawn account after its run's postings."""
    return P.schedule_balance_check(read_table(spark, root, "account_draws"), _expanded(spark, root))


def draw_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Customers drawn more than once in one producer run."""
    return P.draw_repeats(read_table(spark, root, "account_draws"))
