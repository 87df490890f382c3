"""Streaming queries: each drains its stream to the end of the available input
into a fresh folder under the session's checkpoint root and returns the result
read back as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.operators import conform as CF
from tally.operators import routing as RT
from tally.operators.changelog import latest_per_key
from tally.plans.wire import quarantine, typed_rows
from tally.session import work_dir
from tally.sinks.files import read_batches, write_batch
from tally.sinks.serving import ServingTable, serving_schema
from tally.sources import read_table
from tally.sources import wire as W
from tally.sources.streams import read_stream
from tally.streaming import balances as SB
from tally.streaming.runner import drain, once_per_position
from tally.streaming.running import running_balances

FALLBACK_MS = 9000


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def source_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction log read as a stream with its declared schema, every stored row."""
    out, cp = _dirs(spark, "source-transactions")
    stream = read_stream(spark, root, "tx_log")
    drain(stream.writeStream.format("parquet").option("path", out), cp)
    return spark.read.schema(S.TX_LOG).parquet(out)


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Every received row appended unchanged to an output folder with a commit log."""
    out, cp = _dirs(spark, "sink-append")
    drain(read_stream(spark, root, "tx_log").writeStream.format("parquet")
          .outputMode("append").option("path", out), cp)
    # Reading the folder from its root goes through the sink's commit log, so
    # only files of committed batches are seen.
    return spark.read.parquet(out)


def stream_account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance per customer kept by a streaming aggregate; the latest value per customer."""
    out, cp = _dirs(spark, "stream-account-balance")
    counted = SB.counted_stream(read_stream(spark, root, "tx_log"))
    SB.write_changelog(SB.balance_updates(counted), out, cp)
    return SB.latest_from_changelog(spark, out, "customer_id", ["amount"], SB.BALANCE_DDL)


def emit_balance_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch, the new absolute balance of every customer it touched."""
    out, cp = _dirs(spark, "balance-changelog")
    counted = SB.counted_stream(read_stream(spark, root, "tx_log"))
    SB.write_changelog(SB.balance_updates(counted), out, cp, key="customer_id")
    return read_batches(spark, out, SB.BALANCE_DDL).select("batch_id", "customer_id", "amount")


def stream_net_balance(spark: SparkSession, root: str) -> DataFrame:
    """Net balance per customer, emitted once it has both a credit and a debit."""
    out, cp = _dirs(spark, "stream-net-balance")
    counted = SB.counted_stream(read_stream(spark, root, "tx_log"))
    SB.write_changelog(SB.net_balance_updates(counted), out, cp)
    return SB.latest_from_changelog(spark, out, "customer_id", ["balance"],
                                    "customer_id string, balance double")


def stream_debit_credit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit totals per customer in one keyed streaming state."""
    out, cp = _dirs(spark, "stream-side-totals")
    counted = SB.counted_stream(read_stream(spark, root, "tx_log"))
    SB.write_changelog(SB.side_total_updates(counted), out, cp)
    return SB.latest_from_changelog(spark, out, "customer_id", ["debit_total", "credit_total"],
                                    "customer_id string, debit_total double, credit_total double")


def stream_route_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Valid and fraud outputs written by one file-sink query partitioned by route.

    Both outputs commit together per micro-batch through the sink's commit
    log; a restart from the checkpoint rewrites nothing already committed.
    """
    out, cp = _dirs(spark, "route-exactly-once")
    stream = once_per_position(read_stream(spark, root, "tx_log"))
    routed = RT.route(stream).select("src_partition", "src_offset", "customer_id", "transaction_type",
                                     "amount", "is_fraud", "transaction_time", "route")
    drain(routed.writeStream.format("parquet").partitionBy("route").option("path", out), cp)
    return spark.read.parquet(out).select("src_partition", "src_offset", "customer_id", "transaction_type",
                                          "amount", "is_fraud", "transaction_time", "route")


def stream_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running record counts per route while the router streams."""
    out, cp = _dirs(spark, "route-counts")
    stream = once_per_position(read_stream(spark, root, "tx_log").select(*CF.POSITION, "is_fraud"))
    counts = RT.route(stream).groupBy("route").agg(F.count(F.lit(1)).alias("records"))
    SB.write_changelog(counts, out, cp)
    return SB.latest_from_changelog(spark, out, "route", ["records"], "route string, records bigint")


def stream_conform_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Conformance on the stream: valid rows to a typed table, rejects to a quarantine."""
    base = work_dir(spark, "conform-quarantine")
    valid_path, quarantine_path = f"{base}/transactions", f"{base}/quarantine"
    stream = once_per_position(CF.with_reject_reason(read_stream(spark, root, "tx_log")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("reject_reason").isNull()).select(*CF.conformed_columns()),
                    valid_path, batch_id)
        write_batch(batch.where(F.col("reject_reason").isNotNull()).select(
            "src_partition", "src_offset", "reject_reason", "transaction_type", "customer_id",
            "amount", "is_fraud", "transaction_time"), quarantine_path, batch_id)
        batch.unpersist()

    drain(stream.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    valid = read_batches(spark, valid_path, "src_partition int, src_offset bigint").select(
        *CF.POSITION, F.lit("valid").alias("status"))
    rejected = read_batches(spark, quarantine_path,
                            "src_partition int, src_offset bigint, reject_reason string").select(
        *CF.POSITION, F.col("reject_reason").alias("status"))
    return valid.unionByName(rejected)


def stream_latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """Latest changelog value per (topic, customer) kept by a stream and upserted per batch."""
    base = work_dir(spark, "stream-latest-balance")
    stream = read_stream(spark, root, "balance_changelog").where(
        F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    latest = latest_per_key(stream, ["topic", "customer_id"], ["amount"])
    updates = latest.select(F.concat_ws("\u0000", "topic", "customer_id").alias("table_key"),
                            "topic", "customer_id", "amount")
    schema = serving_schema("table_key", "amount")
    schema = schema.add("topic", "string").add("customer_id", "string")
    table = ServingTable(spark, f"{base}/table", "table_key", schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    drain(updates.writeStream.outputMode("update").foreachBatch(sink), f"{base}/checkpoint")
    table.create()
    return table.read().select("topic", "customer_id", "amount")


def stream_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """For every counted transaction, the customer's balance just after it, in processing order."""
    counted = SB.counted_stream(read_stream(spark, root, "tx_log"),
                                ["customer_id", "transaction_type", "amount", "transaction_time"])
    return running_balances(spark, counted, work_dir(spark, "stream-running-balance"))


def stream_repair_event_time(spark: SparkSession, root: str, fallback_ms: int = FALLBACK_MS) -> DataFrame:
    """Invalid event times repaired continuously, the last valid time carried per partition."""
    base = work_dir(spark, "stream-repair-event-time")
    positions = once_per_position(read_stream(spark, root, "tx_log").select(*CF.POSITION, "transaction_time"))
    SB.repair_event_times(spark, positions, f"{base}/out", f"{base}/carry", f"{base}/checkpoint", fallback_ms)
    return read_batches(spark, f"{base}/out",
                        "src_partition int, src_offset bigint, transaction_time bigint, event_ms bigint").drop("batch_id")


def stream_wire_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Framed messages decoded continuously; undecodable ones quarantined with a reason."""
    base = work_dir(spark, "stream-wire-ingest")
    decoded_path, quarantine_path = f"{base}/decoded", f"{base}/quarantine"
    registry = W.load_registry(read_table(spark, root, "schema_registry"))
    stream = W.decode_transactions(read_stream(spark, root, "wire_records"), registry)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(typed_rows(batch), decoded_path, batch_id)
        write_batch(quarantine(batch), quarantine_path, batch_id)
        batch.unpersist()

    drain(stream.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return read_batches(spark, decoded_path, "src_partition int").drop("batch_id")


CUT = "2026-03-16T00:00:00Z"


def stream_resume(spark: SparkSession, sf_dir: str, cut: str = CUT) -> DataFrame:
    """Balances after each of two runs of one job, with the log arriving in two parts.

    Both runs share a checkpoint; ``cut`` is the log time at which the second part begins.
    """
    base = work_dir(spark, "stream-resume")
    arrivals = f"{base}/arrivals"
    log = read_table(spark, sf_dir, "tx_log")
    before = F.col("log_time") < F.lit(cut).cast("timestamp")
    snapshots = f"{base}/snapshots"
    log.where(before).write.mode("append").parquet(arrivals)
    SB.resumable_balances(spark, arrivals, f"{base}/job").write.parquet(f"{snapshots}/run=1")
    log.where(~before).write.mode("append").parquet(arrivals)
    SB.resumable_balances(spark, arrivals, f"{base}/job").write.parquet(f"{snapshots}/run=2")
    return spark.read.parquet(snapshots).select(
        F.col("run").cast("int").alias("run"), "customer_id", "amount")
