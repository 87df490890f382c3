"""The producer's posting schedule: drawn accounts expanded into transactions.

Each producer run draws accounts (with replacement) and sends every drawn
account the postings of the run's template.  Templates are a small table that
does not grow; draws grow with volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import columns as C


def expand_postings(draws: DataFrame, templates: DataFrame) -> DataFrame:
    """One transaction per (draw, posting of its template).

    Templates are few, so Spark broadcasts them as long as they are under its
    size limit for that; beyond it, it splits the draws of a common template.
    """
    joined = draws.join(templates, "template_id")
    t = F.timestamp_micros(F.unix_micros("run_started") + F.col("offset_ms") * F.lit(1000))
    return joined.select("run_id", "draw_seq", "seq", "customer_id", "transaction_type",
                         "amount", "is_fraud", t.alias("transaction_time"))


def schedule_balance_check(draws: DataFrame, postings: DataFrame) -> DataFrame:
    """Expected balance and posting count per (run, customer) from the schedule."""
    signed = C.signed_amount(C.money("amount"))
    per = postings.groupBy("run_id", "customer_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(~F.col("is_fraud"), signed)).alias("_bal"))
    drawn = draws.groupBy("run_id", "customer_id").agg(F.count(F.lit(1)).alias("draws"))
    out = drawn.join(per, ["run_id", "customer_id"], "left")
    return out.select("run_id", "customer_id", "draws",
                      F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                      F.coalesce("_bal", F.lit(0)).cast("decimal(38,2)").alias("balance"))


def draw_repeats(draws: DataFrame) -> DataFrame:
    return draws.groupBy("run_id", "customer_id").agg(
        F.count(F.lit(1)).alias("draws"), F.min("draw_seq").alias("first_seq")
    ).where(F.col("draws") >= 2)
