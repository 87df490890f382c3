"""Audits of the raw transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import conform as CF
from tally.operators import log_audit as L
from tally.plans.common import raw_log
from tally.session import work_dir

FALLBACK_MS = 9000


def partition_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Records and offset range per log partition and arrival hour."""
    return L.partition_hourly_volume(raw_log(spark, root))


def offset_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each log partition."""
    return L.offset_gaps(raw_log(spark, root))


def replayed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Log positions stored more than once."""
    return L.replayed_deliveries(raw_log(spark, root))


def repeated_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Identical payloads at two or more positions (real, separate records)."""
    return L.repeated_payloads(raw_log(spark, root))


def type_domain_report(spark: SparkSession, root: str) -> DataFrame:
    """Every raw transaction type value with its frequency and enum membership."""
    return L.type_domain_report(raw_log(spark, root))


def customer_id_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that are not clean digit strings, by first problem."""
    return L.customer_id_anomalies(raw_log(spark, root))


def repair_event_time(spark: SparkSession, root: str, fallback_ms: int = FALLBACK_MS) -> DataFrame:
    """Event time per position with invalid payload times repaired."""
    return L.repair_event_time(raw_log(spark, root), fallback_ms)


def epoch_millis_time(spark: SparkSession, root: str) -> DataFrame:
    """Payload epoch milliseconds to timestamps and back."""
    return L.epoch_millis_time(raw_log(spark, root))


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Raw records conformed to the record schema, one per distinct position.

    Every position is classified once and written out; failing records land
    in the quarantine folder beside the valid ones, with their reason.
    """
    path = work_dir(spark, "conformance")
    CF.write_outcomes(raw_log(spark, root), path)
    return CF.read_valid_outcomes(spark, path)


def conform_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records failing conformance, with the first reason."""
    return CF.rejects(raw_log(spark, root))
