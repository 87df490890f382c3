"""Balances from the framed transaction topic to the framed balance topic, in one job.

Messages are decoded once, into a folder of typed rows and a quarantine that commit
together.  A second stream follows the typed rows, keeps each customer's balance
and publishes it whenever a micro-batch has touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions import columns as C
from tally.operators.conform import BAD_AMOUNT
from tally.plans.wire import BALANCE_WRITER_ID
from tally.session import ship_package, work_dir
from tally.sinks.topics import Topic
from tally.sources import read_table
from tally.sources import wire as W
from tally.sources.streams import FILES_PER_BATCH, read_stream
from tally.streaming.runner import drain

MESSAGE = "msg_key binary, msg_value binary"
DECODED = ("src_partition int, src_offset bigint, schema_id int, reason string, transaction_type string, "
           "customer_id string, amount decimal(18,2), is_fraud boolean, outcome string")


def sort_messages(messages: DataFrame, registry: dict[int, tuple[str, str]], path: str, checkpoint: str) -> None:
    """Write each message of a stream once: typed under ``outcome=decoded``, or with a reason under ``outcome=rejected``."""
    amount = C.money(F.coalesce("amount", F.lit(0.0)))
    rows = W.decode_transactions(messages, registry)
    rows = rows.withColumn("reason", F.coalesce("reason", F.when(amount.isNull(), F.lit(BAD_AMOUNT))))
    rows = rows.withColumns({"amount": F.when(F.col("reason").isNull(), amount), "outcome": F.when(
        F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejected"))})
    names = messages.sparkSession.createDataFrame([], DECODED).columns
    drain(rows.select(*names).writeStream.format("parquet").partitionBy("outcome").option("path", path), checkpoint)


def publish_balances(spark: SparkSession, decoded: str, schema_text: str, publish: Callable[[DataFrame, int], object],
                     checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Follow the rows of :func:`sort_messages` and ``publish`` a message for each customer that a batch touched."""
    rows = spark.readStream.schema(DECODED).option("maxFilesPerTrigger", str(files_per_batch)).parquet(decoded)
    counted = rows.where(F.col("outcome") == "decoded").where(C.known_type() & ~F.coalesce("is_fraud", F.lit(False)))
    balances = counted.dropna(subset=["customer_id"]).groupBy("customer_id").agg(
        F.sum(C.signed_amount()).cast("double").alias("amount"))
    ship_package(spark)
    value = W.encode_value(BALANCE_WRITER_ID, schema_text, {"customer_id": F.col("customer_id"), "amount": F.col("amount")})

    def sink(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(F.encode("customer_id", "UTF-8").alias("msg_key"), value.alias("msg_value")).persist()
        publish(messages, batch_id)
        messages.unpersist()

    drain(balances.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def wire_balances(spark: SparkSession, messages: DataFrame, registry: dict[int, tuple[str, str]], base: str,
                  publish: Callable[[DataFrame, int], object] | None = None, files_per_batch: int = FILES_PER_BATCH) -> Topic:
    """Run the job over a stream of framed messages, with its state under ``base``; run it again to go on.

    Balance messages go to a topic of files, or to ``publish`` (messages, batch id):
    for a broker, ``lambda m, _: kafka.publish_messages(m, servers, topic)``.
    """
    topic = Topic(spark, f"{base}/topics/{S.BALANCE_TOPIC}", MESSAGE)
    sort_messages(messages, registry, f"{base}/messages", f"{base}/checkpoints/messages")
    publish_balances(spark, f"{base}/messages", registry[BALANCE_WRITER_ID][1], publish or topic.publish,
                     f"{base}/checkpoints/balances", files_per_batch)
    return topic


def wire_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest balance message of every customer, after all framed transactions."""
    registry = W.load_registry(read_table(spark, root, "schema_registry"))
    topic = wire_balances(spark, read_stream(spark, root, "wire_records"), registry, work_dir(spark, "wire-balances"))
    return topic.latest().select(F.col("msg_key").cast("string").alias("customer_id"), "msg_key", "msg_value")
