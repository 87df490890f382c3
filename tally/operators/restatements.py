"""End-of-day balances as they were known on each day, restated when late transactions change them.

Two times matter: the event day, on which a transaction happened, and the arrival
day, on which it reached the log.  A day's closing balance is issued when the day's
first transaction arrives, and again on each later arrival day that changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.session import work_dir

# Stands for "issued before", ahead of every arrival day.
BEFORE = "0001-01-01"


def daily_nets(counted: DataFrame) -> DataFrame:
    """Signed sums per customer_id, event day and arrival day (``issued``)."""
    return counted.groupBy("customer_id", C.utc_date("transaction_time").alias("day"),
                           C.utc_date("log_time").alias("issued")).agg(F.sum(C.signed_amount()).alias("net"))


def new_issues(nets: DataFrame, known: DataFrame) -> DataFrame:
    """Issues for the arrival days of ``nets``: customer_id, day, issued, closing_balance, previous_balance.

    ``known`` has the last closing_balance issued for each customer_id and day
    before; all its issues must be older than those of ``nets``.

    The last balance of each day is a running sum over days.  An earlier issue is
    that balance less all changes that arrived later, so no issue waits for another.
    Work grows with the number of issues, and a customer's rows are summed by day
    first, so no group is larger than the calendar.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    closing = F.col("closing_balance")
    old = known.select("customer_id", "day", F.lit(BEFORE).cast("date").alias("issued"),
                       (closing - F.coalesce(F.lag(closing).over(by_day), F.lit(0))).alias("net"))
    path = work_dir(nets.sparkSession, "daily-nets")
    nets.select(*old.columns).unionByName(old).write.parquet(path)
    both = nets.sparkSession.read.parquet(path)

    days = both.groupBy("customer_id", "day").agg(F.sum("net").alias("net"), F.min("issued").alias("first"))
    days = days.select("customer_id", "day", "first", F.sum("net").over(by_day).alias("final"))

    # arrivals that reach back to a day, or before a day, that was seen earlier
    earlier = Window.partitionBy("customer_id").orderBy("issued").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = both.groupBy("customer_id", "issued").agg(F.min("day").alias("oldest"), F.max("day").alias("newest"))
    late = arrivals.withColumn("seen", F.max("newest").over(earlier)).where("seen >= oldest")
    touched = late.join(days, "customer_id").where("day >= oldest and first <= issued")
    change = F.sum(F.coalesce("net", F.lit(0))).over(Window.partitionBy("customer_id", "issued").orderBy("day"))
    changes = touched.join(both, ["customer_id", "day", "issued"], "left").select(
        "customer_id", "day", "issued", "first", "final", change.alias("change")).where("first < issued and change <> 0")

    firsts = days.select("customer_id", "day", F.col("first").alias("issued"), "first", "final",
                         F.lit(None).cast("decimal(38,2)").alias("change"))
    later = Window.partitionBy("customer_id", "day").orderBy("issued").rowsBetween(1, Window.unboundedFollowing)
    balance = F.col("final") - F.coalesce(F.sum("change").over(later), F.lit(0))
    issues = firsts.unionByName(changes).withColumn("closing_balance", balance.cast("decimal(38,2)"))
    return issues.where(F.col("issued") > F.lit(BEFORE).cast("date")).select(
        "customer_id", "day", "issued", "closing_balance",
        (F.col("closing_balance") - F.col("change")).cast("decimal(38,2)").alias("previous_balance"))
