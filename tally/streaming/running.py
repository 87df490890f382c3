"""The balance after each transaction of a stream, carried from micro-batch to micro-batch.

Each micro-batch is summed up like a batch: running totals that split hot customers.
They start from the last balance of each customer, which a serving table keeps; an
upsert touches only customers that the micro-batch had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators import running as RUN
from tally.sinks.batches import BatchTable
from tally.sinks.serving import ServingTable
from tally.streaming.runner import drain

POSTINGS = ("customer_id string, src_partition int, src_offset bigint, signed_amount decimal(18,2), "
            "seq_no bigint, balance_after decimal(38,2)")
LAST = "customer_id string, balance_after decimal(38,2), seq_no bigint"


def in_reach(counted: DataFrame) -> DataFrame:
    """The rows of ``counted`` with the time that decides when they are applied.

    A customer's rows from one log partition are applied in offset order, and the
    partitions are merged by the latest event time so far; that never decreases along
    a partition, and is the event time itself where times follow the offsets.
    """
    along = Window.partitionBy("customer_id", "src_partition").orderBy("src_offset")
    return counted.select(
        "customer_id", "src_partition", "src_offset", C.signed_amount().cast("decimal(18,2)").alias("signed_amount"),
        F.max("transaction_time").over(along).alias("reached"), F.lit(1).cast("long").alias("one"))


def apply_postings(rows: DataFrame, last: DataFrame, **hot: int) -> DataFrame:
    """``rows`` (of :func:`in_reach`) with their number and the balance after them, going on from ``last``."""
    order = ["reached", "src_partition", "src_offset"]
    sums = RUN.running_sums(rows, "customer_id", order, {
        "sum": ("signed_amount", "decimal(38,2)"), "number": ("one", "long")}, "reached", **hot)
    return sums.join(last, "customer_id", "left").select(
        "customer_id", "src_partition", "src_offset", "signed_amount",
        (F.col("number") + F.coalesce("seq_no", F.lit(0))).alias("seq_no"),
        (F.col("sum") + F.coalesce("balance_after", F.lit(0))).cast("decimal(38,2)").alias("balance_after"))


def running_balances(spark: SparkSession, counted: DataFrame, base: str, **hot: int) -> DataFrame:
    """Run the stream ``counted`` with its state under ``base``; returns all rows so far.

    A micro-batch that is sent again finds its rows written, and the balances they
    left applied or not, and only does what is missing.
    """
    postings = BatchTable(spark, f"{base}/postings", POSTINGS)
    last = ServingTable(spark, f"{base}/balances", "customer_id", spark.createDataFrame([], LAST).schema)
    last.create()

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = postings.last()
        if done is None or batch_id > done["batch_id"]:
            rows = in_reach(batch).persist()  # read to find hot customers, and by each step of the sums
            postings.append(apply_postings(rows, last.read(), **hot), batch_id)
            rows.unpersist()
        own = postings.read().where(F.col("batch_id") == batch_id)
        newest = own.groupBy("customer_id").agg(F.max_by("balance_after", "seq_no").alias("balance_after"), F.max("seq_no").alias("seq_no"))
        last.upsert(newest, batch_id)

    drain(counted.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return postings.read().drop("batch_id")
