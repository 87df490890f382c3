"""Balances from framed messages to framed messages: bytes, offsets and restarts."""

import os
import struct
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tally.functions import avro
from tally.plans.wire import wire_decode_rejects
from tally.plans.wire_balances import wire_balance_job, wire_balances
from tally.sources import wire as W
from tally.sources.streams import read_stream_folder


def plain_messages(spark, folder):
    """The last message of each customer, decoded, summed and encoded row by row."""
    registry = {r.schema_id: r for r in spark.read.parquet(f"{folder}/schema_registry.parquet").collect()}
    sums, bad = defaultdict(Decimal), set()
    for r in spark.read.parquet(f"{folder}/wire_records.parquet").collect():
        value = bytes(r.msg_value or b"")
        known = registry.get(int.from_bytes(value[1:5], "big")) if len(value) >= 5 and value[0] == 0 else None
        try:
            if known is None or known.subject != "transactions-value":
                raise avro.AvroError
            row = avro.decode(avro.parse_schema(known.schema_text), value[5:])
            if not abs(row["amount"]) < 1e16:
                raise avro.AvroError
        except avro.AvroError:
            bad.add((r.src_partition, r.src_offset))
            continue
        if not row["is_fraud"]:
            cents = Decimal(repr(row["amount"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
            sums[row["customer_id"]] += -cents if row["transaction_type"] == "WITHDRAW" else cents
    out = {}
    for customer, cents in sums.items():
        key = customer.encode()
        assert len(key) < 64  # a length of one byte
        out[customer] = b"\0\0\0\0\r" + bytes([2 * len(key)]) + key + struct.pack("<d", float(cents) + 0.0)
    return out, bad


def test_job_equals_a_row_by_row_account(spark, sf0001):
    got = {r.customer_id: (bytes(r.msg_key), bytes(r.msg_value)) for r in wire_balance_job(spark, sf0001).collect()}
    want, _ = plain_messages(spark, sf0001)
    assert got == {c: (c.encode(), value) for c, value in want.items()}


def test_offsets_and_balances_go_on_across_batches_and_a_restart(spark, sf0001, tmp_path):
    wire = spark.read.parquet(f"{sf0001}/wire_records.parquet")
    registry = W.load_registry(spark.read.parquet(f"{sf0001}/schema_registry.parquet"))
    arrivals, base = str(tmp_path / "in"), str(tmp_path / "job")

    def arrive_and_run(part):
        wire.where(F.pmod("src_offset", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(arrivals)
        stream = read_stream_folder(spark, arrivals, "wire_records", 1)
        return wire_balances(spark, stream, registry, base, files_per_batch=1)

    topic = [arrive_and_run(part) for part in range(3)][-1]
    want, bad = plain_messages(spark, sf0001)
    assert {bytes(r.msg_key).decode(): bytes(r.msg_value) for r in topic.latest().collect()} == want
    rows = topic.read().collect()
    offsets, places = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r.batch_id, r.src_offset)):
        offsets[r.src_partition].append(r.src_offset)
        places[bytes(r.msg_key)].add(r.src_partition)
    assert set(offsets) == set(range(5)) and len({r.batch_id for r in rows}) >= 3
    assert all(own == list(range(len(own))) for own in offsets.values())
    assert all(len(p) == 1 for p in places.values())
    assert len({(r.batch_id, bytes(r.msg_key)) for r in rows}) == len(rows)
    rejected = spark.read.parquet(f"{base}/messages").where("outcome = 'rejected'").collect()
    assert {(r.src_partition, r.src_offset) for r in rejected} == bad and len(rejected) == len(bad)
    undecoded = {(r.src_partition, r.src_offset): r.reason for r in wire_decode_rejects(spark, sf0001).collect()}
    assert all(r.reason == undecoded.get((r.src_partition, r.src_offset), "bad_amount") for r in rejected)
