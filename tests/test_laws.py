"""Laws of the queries whose result is not a fixed table: publishing, buckets,
changelogs, codecs and the decoder, checked on the sample tables."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from tally.functions import avro
from tally.operators import conform as CF
from tally.plans import balances, sinks, streams, wire
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def positions_are_a_log(rows, partitions=5):
    seen = {}
    for r in rows:
        seen.setdefault(r.src_partition, []).append(r.src_offset)
    assert set(seen) <= set(range(partitions))
    for offs in seen.values():
        assert sorted(offs) == list(range(len(offs)))


def test_publish_transactions(spark, root):
    rows = sinks.publish_transactions(spark, root).collect()
    valid = CF.conform(spark.read.parquet(f"{root}/tx_log.parquet")).count()
    assert len(rows) == valid
    assert len({(r.origin_partition, r.origin_offset) for r in rows}) == valid
    positions_are_a_log(rows)


def test_keyed_file_sink(spark, root):
    out = sinks.keyed_file_sink(spark, root)
    assert out.count() == CF.conform(spark.read.parquet(f"{root}/tx_log.parquet")).count()
    assert out.groupBy("customer_id").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0
    assert {r.bucket for r in out.select("bucket").distinct().collect()} <= set(range(5))


def test_emit_balance_changelog(spark, root):
    log = streams.emit_balance_changelog(spark, root)
    latest = log.groupBy("customer_id").agg(F.max_by("amount", "batch_id").alias("amount"))
    assert sorted(latest.collect()) == sorted(balances.account_balance(spark, root).collect())
    assert log.groupBy("batch_id", "customer_id").count().where("count > 1").count() == 0


def test_avro_export_round_trip(spark, root):
    registry = {r.schema_id: r.schema_text for r in spark.read.parquet(f"{root}/schema_registry.parquet").collect()}
    fields = avro.parse_schema(registry[11])
    exported = {(r.src_partition, r.src_offset): bytes(r.msg_value) for r in wire.avro_export(spark, root).collect()}
    tx = CF.conform(spark.read.parquet(f"{root}/tx_log.parquet")).collect()
    assert len(exported) == len(tx)
    for r in tx:
        value = exported[(r.src_partition, r.src_offset)]
        assert value[:5] == b"\x00" + struct.pack(">i", 11)
        back = avro.decode(fields, value[5:])
        assert back["customer_id"] == r.customer_id and back["transaction_type"] == r.transaction_type
        assert back["amount"] == float(r.amount) and back["is_fraud"] == r.is_fraud


def test_avro_export_balances_round_trip(spark, root):
    registry = {r.schema_id: r.schema_text for r in spark.read.parquet(f"{root}/schema_registry.parquet").collect()}
    fields = avro.parse_schema(registry[13])
    want = {r.customer_id: r.amount for r in balances.account_balance(spark, root).collect()}
    got = {}
    for r in wire.avro_export_balances(spark, root).collect():
        assert bytes(r.msg_key).decode("utf-8") == r.customer_id
        rec = avro.decode(fields, bytes(r.msg_value)[5:])
        got[rec["customer_id"]] = rec["amount"]
    assert got == want


def brute_force_decode(value, registry):
    """Decode one message in plain Python, for comparison with the Spark job."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty_value", None
    if len(value) < 5:
        return "short_header", None
    if value[0] != 0:
        return "bad_magic", None
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in registry:
        return "unknown_schema", None
    subject, text = registry[sid]
    if subject != "transactions-value":
        return "wrong_subject", None
    try:
        return None, avro.decode(avro.parse_schema(text), bytes(value[5:]))
    except avro.AvroError:
        return "bad_body", None
