"""Framed messages: Avro codec round trips, header checks and decode reasons."""

import datetime as dt
import json
import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally import schema as S
from tally.functions import avro
from tally.sources import wire as W

TX_SCHEMA = json.dumps({"type": "record", "name": "Transaction", "fields": [
    {"name": "transaction_type", "type": {"type": "enum", "name": "T",
                                          "symbols": ["OPENING", "WITHDRAW", "DEPOSIT"]}},
    {"name": "customer_id", "type": "string"},
    {"name": "amount", "type": "double", "default": 0},
    {"name": "is_fraud", "type": "boolean", "default": False},
    {"name": "transaction_time", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})
TX_SCHEMA_V3 = json.dumps({**json.loads(TX_SCHEMA), "fields": json.loads(TX_SCHEMA)["fields"] + [
    {"name": "channel", "type": ["null", "string"], "default": None}]})
BALANCE_SCHEMA = json.dumps({"type": "record", "name": "AccountBalance", "fields": [
    {"name": "customer_id", "type": "string"}, {"name": "amount", "type": "double", "default": 0}]})

REGISTRY = {11: (S.TRANSACTION_SUBJECT, TX_SCHEMA), 12: (S.TRANSACTION_SUBJECT, TX_SCHEMA_V3),
            13: (S.BALANCE_SUBJECT, BALANCE_SCHEMA)}


def test_known_bytes():
    fields = avro.parse_schema(TX_SCHEMA)
    body = avro.encode(fields, {"transaction_type": "WITHDRAW", "customer_id": "12", "amount": 2.5,
                                "is_fraud": True, "transaction_time": 1000})
    assert body == b"\x02" + b"\x04" + b"12" + struct.pack("<d", 2.5) + b"\x01" + b"\xd0\x0f"
    assert avro.frame(11, body)[:5] == b"\x00\x00\x00\x00\x0b"


@settings(max_examples=200, deadline=None)
@given(t=st.sampled_from(["OPENING", "WITHDRAW", "DEPOSIT"]), c=st.text(max_size=200),
       a=st.floats(allow_nan=False), f=st.booleans(),
       ms=st.integers(min_value=-(2**62), max_value=2**62), ch=st.one_of(st.none(), st.text(max_size=5)))
def test_round_trip(t, c, a, f, ms, ch):
    fields = avro.parse_schema(TX_SCHEMA_V3)
    rec = {"transaction_type": t, "customer_id": c, "amount": a, "is_fraud": f,
           "transaction_time": ms, "channel": ch}
    assert avro.decode(fields, avro.encode(fields, rec)) == rec


# Corrupted bodies, made up for the test: empty, cut short, enum index out of
# range, and a byte left over after the record.
@pytest.mark.parametrize("body", [b"", b"\x02\x04", b"\x06\x00" + bytes(8) + b"\x00\x00",
                                  b"\x02\x00" + bytes(8) + b"\x00\x00\x00"])
def test_bad_bodies(body):
    with pytest.raises(avro.AvroError):
        avro.decode(avro.parse_schema(TX_SCHEMA), body)


def test_nan_amounts_stay_and_times_beyond_64_bits_are_bad_bodies(spark):
    # Messages made up for the test.
    head = b"\x00" + struct.pack(">i", 11) + b"\x02\x02" + b"7" + struct.pack("<d", float("nan")) + b"\x00"
    values = [head + b"\x0a", head + b"\xff" * 9 + b"\x7f"]
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(0, i, now, None, v) for i, v in enumerate(values)], S.WIRE_RECORDS)
    good, bad = sorted(W.decode_transactions(df, REGISTRY).collect(), key=lambda r: r.src_offset)
    assert math.isnan(good.amount) and (good.reason, good.transaction_time) == (None, 5)
    assert (bad.reason, bad.amount) == ("bad_body", None)


def test_decode_reasons_and_fields(spark):
    fields = avro.parse_schema(TX_SCHEMA)
    good = avro.frame(11, avro.encode(fields, {"transaction_type": "DEPOSIT", "customer_id": "7",
                                               "amount": 1.5, "is_fraud": False, "transaction_time": 5}))
    v3 = avro.frame(12, avro.encode(avro.parse_schema(TX_SCHEMA_V3), {
        "transaction_type": "OPENING", "customer_id": "8", "amount": 3.0, "is_fraud": True,
        "transaction_time": 6, "channel": "web"}))
    balance = avro.frame(13, avro.encode(avro.parse_schema(BALANCE_SCHEMA), {"customer_id": "7", "amount": 1.0}))
    # Messages made up for the test, most of them deliberately broken.
    values = {
        0: good, 1: v3, 2: None, 3: b"", 4: b"\x00\x00", 5: b"\x01" + good[1:],
        6: b"\x00" + struct.pack(">i", 99) + good[5:], 7: balance, 8: good[:-1], 9: good + b"\x00",
        10: b"\x00" + struct.pack(">i", -2) + good[5:],
    }
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(0, o, now, None, v) for o, v in values.items()], S.WIRE_RECORDS)
    out = {r.src_offset: r for r in W.decode_transactions(df, REGISTRY).collect()}
    reasons = {o: r.reason for o, r in out.items()}
    assert reasons == {0: None, 1: None, 2: "null_value", 3: "empty_value", 4: "short_header",
                       5: "bad_magic", 6: "unknown_schema", 7: "wrong_subject", 8: "bad_body",
                       9: "bad_body", 10: "unknown_schema"}
    assert (out[0].transaction_type, out[0].customer_id, out[0].amount, out[0].channel) == ("DEPOSIT", "7", 1.5, None)
    assert (out[1].channel, out[1].is_fraud, out[1].schema_id) == ("web", True, 12)
    assert out[10].schema_id == -2
    assert out[8].customer_id is None


def test_encoded_values_decode_back(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("OPENING", "42", 10.25, False, 123456789)],
                               "transaction_type string, customer_id string, amount double, is_fraud boolean, transaction_time long")
    value = W.encode_value(11, TX_SCHEMA, {c: F.col(c) for c in df.columns})
    raw = df.select(value.alias("v")).first().v
    assert raw[:5] == b"\x00\x00\x00\x00\x0b"
    assert avro.decode(avro.parse_schema(TX_SCHEMA), bytes(raw[5:]))["amount"] == 10.25


def test_kafka_rows_map_onto_framed_messages_and_back(spark):
    from tally.sources.kafka import as_kafka_records, as_wire_records
    fields = avro.parse_schema(TX_SCHEMA)
    value = avro.frame(11, avro.encode(fields, {"transaction_type": "OPENING", "customer_id": "5",
                                                "amount": 100.0, "is_fraud": False, "transaction_time": 9}))
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    kafka = spark.createDataFrame(
        [(None, value, "transactions", 3, 41, now, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    wire = as_wire_records(kafka)
    assert wire.columns == S.WIRE_RECORDS.fieldNames()
    decoded = W.decode_transactions(wire, REGISTRY).first()
    assert (decoded.src_partition, decoded.src_offset, decoded.customer_id, decoded.reason) == (3, 41, "5", None)
    log = W.as_transaction_log(W.decode_transactions(wire, REGISTRY))
    assert log.columns == S.TX_LOG.fieldNames()
    assert log.first().transaction_time == 9
    out = as_kafka_records(spark.createDataFrame([("5", value)], "customer_id string, msg_value binary"),
                           "customer_id").first()
    assert bytes(out.key) == b"5" and bytes(out.value) == value
