"""Keyed changelogs: latest value per key, compaction, key audits, replay.

A changelog row is an absolute value, never an increment; the record with the
highest offset of a key wins.  The records of a key share one partition of
its topic, so "highest offset" is well defined per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.conform import distinct_positions

CHANGELOG_POSITION = ["topic", "src_partition", "src_offset"]


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, ``values`` of its record with the highest (src_offset, src_partition).

    Works on streams too.  Replays of a position are identical, so whichever copy
    wins gives the same row.  The position is compared as one number: with a struct
    Spark would sort all records, while numbers and times fit a hash table that
    holds each key once.
    """
    place = F.col("src_offset").cast("decimal(19,0)") * F.lit(2**32) + F.col("src_partition")
    return df.groupBy(*keys).agg(*[F.max_by(c, place).alias(c) for c in ("src_partition", "src_offset", *values)])


def latest_balance(changelog: DataFrame) -> DataFrame:
    """The table an upsert of the changelog leaves: latest applied value per key."""
    applied = changelog.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    out = latest_per_key(applied, ["topic", "customer_id"], ["amount", "log_time"])
    return out.select("topic", "customer_id", "amount", "src_partition", "src_offset", "log_time")


def compact(changelog: DataFrame) -> DataFrame:
    """Log compaction by message key; a tombstone (no customer and no amount) deletes its key."""
    keyed = changelog.where(F.col("msg_key").isNotNull())
    latest = latest_per_key(keyed, ["topic", "msg_key"], ["customer_id", "amount"])
    live = latest.where(F.col("customer_id").isNotNull() | F.col("amount").isNotNull())
    return live.select("topic", "msg_key", "src_partition", "src_offset", "customer_id", "amount")


def key_mismatches(changelog: DataFrame) -> DataFrame:
    k, c = F.col("msg_key"), F.col("customer_id")
    rows = distinct_positions(changelog.where(F.coalesce(k != c, F.lit(True))).select(
        *CHANGELOG_POSITION, "msg_key", "customer_id"))
    problem = (F.when(k.isNull() & c.isNull(), F.lit("both_missing"))
               .when(k.isNull(), F.lit("missing_key"))
               .when(c.isNull(), F.lit("missing_value_key"))
               .otherwise(F.lit("different")))
    return rows.select(*CHANGELOG_POSITION, "msg_key", "customer_id", problem.alias("problem"))


def replay(changelog: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` from the start, one per position, as stored."""
    return distinct_positions(changelog.where(F.col("topic") == topic).select(
        "src_partition", "src_offset", "log_time", "msg_key", "customer_id", "amount"))
