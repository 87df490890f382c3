"""Continuously maintained balances over the transaction stream.

The aggregates are the batch operators applied to a stream: Spark keeps one
state row per key (never expired, since late rows always count) and emits the
changed keys of each micro-batch in update mode.  The sink writes each
micro-batch's changes as a changelog batch; the table a consumer sees is the
latest changelog value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators import conform as CF
from tally.sinks.files import read_batches, write_batch
from tally.streaming.runner import drain, once_per_position

BALANCE_DDL = "customer_id string, amount double"


def counted_stream(raw_stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conformed, non-fraud transactions of a raw stream, each position once."""
    passing = raw_stream.where(CF.is_valid() & ~F.coalesce(F.col("is_fraud"), F.lit(False)))
    keep = keep or ["customer_id", "transaction_type", "amount"]
    return once_per_position(passing.select(*CF.conformed_columns(keep)))


def balance_updates(counted: DataFrame) -> DataFrame:
    """Running signed-sum balance per customer (a streaming aggregate)."""
    return counted.groupBy("customer_id").agg(
        F.sum(C.signed_amount()).cast("double").alias("amount"))


def _side_sums(counted: DataFrame) -> DataFrame:
    return counted.groupBy("customer_id").agg(
        F.sum(F.when(C.is_debit(), F.col("amount"))).alias("_debit"),
        F.sum(F.when(~C.is_debit(), F.col("amount"))).alias("_credit"))


def side_total_updates(counted: DataFrame) -> DataFrame:
    """Debit and credit totals per customer in one keyed state; null marks a missing side."""
    return _side_sums(counted).select(
        "customer_id", F.col("_debit").cast("double").alias("debit_total"),
        F.col("_credit").cast("double").alias("credit_total"))


def net_balance_updates(counted: DataFrame) -> DataFrame:
    """Net balance, emitted only once a customer has both a debit and a credit.

    The two keyed totals live in one aggregate (a join of two streaming
    aggregates is not supported); a side never disappears on an append-only
    log, so a customer once emitted is never retracted.  The difference is
    taken in exact cents before it becomes a double.
    """
    t = _side_sums(counted)
    return t.where(F.col("_debit").isNotNull() & F.col("_credit").isNotNull()).select(
        "customer_id", (F.col("_credit") - F.col("_debit")).cast("double").alias("balance"))


def write_changelog(updates: DataFrame, changelog_path: str, checkpoint: str,
                    key: str | None = None) -> None:
    """Run ``updates`` in update mode, writing each micro-batch's changed rows.

    With ``key``, each record also carries it as its message key ``msg_key``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if key is not None:
            batch = batch.select(F.col(key).alias("msg_key"), *batch.columns)
        write_batch(batch, changelog_path, batch_id)

    drain(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def latest_from_changelog(spark: SparkSession, changelog_path: str, key: str,
                          values: list[str], ddl: str) -> DataFrame:
    """The table a changelog leaves: per key, the values of its highest batch."""
    log = read_batches(spark, changelog_path, ddl)
    latest = log.groupBy(key).agg(F.max(F.struct("batch_id", *values)).alias("_w"))
    return latest.select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def resumable_balances(spark: SparkSession, input_folder: str, base: str,
                       max_files_per_trigger: int | None = 64) -> DataFrame:
    """Process whatever arrived in ``input_folder`` since the last run; return all balances.

    The checkpoint under ``base`` is stable and never deleted here: the first
    run starts from the earliest file, every later run restores position and
    state from it and takes only new files.  The changelog is written per
    batch id, so a batch retried after a crash rewrites the same records.
    """
    from tally.sources.streams import read_stream_folder
    raw = read_stream_folder(spark, input_folder, "tx_log", max_files_per_trigger)
    write_changelog(balance_updates(counted_stream(raw)), f"{base}/changelog", f"{base}/checkpoint")
    return latest_from_changelog(spark, f"{base}/changelog", "customer_id", ["amount"], BALANCE_DDL)


def repair_event_times(spark: SparkSession, positions: DataFrame, out_path: str, state_path: str,
                       checkpoint: str, fallback_ms: int) -> None:
    """Repair event times on a stream of positions, one micro-batch at a time.

    Each micro-batch runs the parallel batch repair (offset buckets with a
    carry table), seeded with each log partition's last valid time from the
    batches before it.  That carry is a table of one row per log partition,
    written per batch id, so a replayed batch reads the same carry and
    rewrites the same rows.  Partitions must arrive in offset order.
    """
    from tally.operators.log_audit import last_valid_times, repair_event_time

    def carry_before(batch_id: int) -> DataFrame | None:
        done = read_batches(spark, state_path, "src_partition int, last_valid bigint")
        earlier = done.where(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return None
        return earlier.where(F.col("batch_id") == latest).select("src_partition", "last_valid")

    def sink(batch: DataFrame, batch_id: int) -> None:
        carry_in = carry_before(batch_id)
        batch.persist()
        write_batch(repair_event_time(batch, fallback_ms, carry_in=carry_in), out_path, batch_id)
        write_batch(last_valid_times(batch, carry_in), state_path, batch_id)
        batch.unpersist()

    drain(positions.writeStream.foreachBatch(sink), checkpoint)
