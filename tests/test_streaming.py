"""Streams equal their batch forms over several micro-batches and across restarts."""

import os
import sys

import pytest
from pyspark.sql import functions as F

from tally.operators import balances as B
from tally.operators import conform as CF
from tally.operators import log_audit as L
from tally.plans import streams
from tally.sources.streams import read_stream_folder
from tally.streaming import balances as SB
from tally.streaming.runner import drain, once_per_position
from tally.streaming.running import running_balances


def arrivals(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files that arrive in order of a position bucket."""
    df = df.withColumn("_part", F.pmod(F.col("src_offset"), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def arrivals_in_offset_order(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive offset ranges, arriving in offset order."""
    top = df.agg(F.max("src_offset")).first()[0] + 1
    df = df.withColumn("_part", F.floor(F.col("src_offset") * parts / F.lit(top)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def log(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "tx_log.parquet"))


def stream_of(spark, folder):
    return read_stream_folder(spark, folder, "tx_log", max_files_per_trigger=1)


def test_stream_balance_equals_batch_across_batches_and_restart(spark, log, tmp_path):
    folder = str(tmp_path / "in")
    arrivals(spark, log.where(F.col("src_partition") < 3), folder, 3)
    base = str(tmp_path / "job")
    first = SB.resumable_balances(spark, folder, base, max_files_per_trigger=1)
    expect_first = B.account_balance(CF.valid_non_fraud(spark.read.parquet(folder)))
    assert sorted(first.collect()) == sorted(expect_first.collect())
    assert len(os.listdir(os.path.join(base, "changelog"))) >= 3
    arrivals(spark, log.where(F.col("src_partition") >= 3), folder, 2)
    second = SB.resumable_balances(spark, folder, base, max_files_per_trigger=1)
    expect = sorted(B.account_balance(CF.valid_non_fraud(log)).collect())
    assert sorted(second.collect()) == expect
    third = SB.resumable_balances(spark, folder, base, max_files_per_trigger=1)
    assert sorted(third.collect()) == expect


def test_replay_in_later_batch_counts_once(spark, log, tmp_path):
    folder = str(tmp_path / "in")
    arrivals(spark, log, folder, 2)
    log.limit(200).coalesce(1).write.mode("append").parquet(folder)   # replayed deliveries
    got = SB.resumable_balances(spark, folder, str(tmp_path / "job"), max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(B.account_balance(CF.valid_non_fraud(log)).collect())


def test_stream_net_balance_equals_join(spark, log, tmp_path):
    folder = arrivals(spark, log, str(tmp_path / "in"), 4)
    counted = SB.counted_stream(stream_of(spark, folder))
    SB.write_changelog(SB.net_balance_updates(counted), str(tmp_path / "log"), str(tmp_path / "cp"))
    got = SB.latest_from_changelog(spark, str(tmp_path / "log"), "customer_id", ["balance"],
                                   "customer_id string, balance double")
    assert sorted(got.collect()) == sorted(B.net_balance_join(CF.valid_non_fraud(log)).collect())
    net_rows = spark.read.parquet(str(tmp_path / "log"))
    assert net_rows.where(F.col("balance").isNull()).count() == 0


def test_stream_repair_equals_batch(spark, log, tmp_path):
    folder = arrivals_in_offset_order(spark, log, str(tmp_path / "in"), 3)
    positions = once_per_position(stream_of(spark, folder).select(*CF.POSITION, "transaction_time"))
    out = str(tmp_path / "out")
    SB.repair_event_times(spark, positions, out, str(tmp_path / "carry"), str(tmp_path / "cp"), 9000)
    assert len(os.listdir(out)) >= 3
    got = sorted(spark.read.parquet(out).drop("batch_id").collect())
    assert got == sorted(L.repair_event_time(log, 9000).collect())


def test_stream_repair_carries_across_batches_and_restarts(spark, tmp_path):
    from tests.builders import tx_rows
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    args = (out, str(tmp_path / "carry"), str(tmp_path / "cp"), 9000)
    first = [(0, 0, "OPENING", "c", 1.0, False, -1), (0, 1, "OPENING", "c", 1.0, False, 500),
             (1, 0, "OPENING", "c", 1.0, False, 70)]
    tx_rows(spark, first).coalesce(1).write.mode("append").parquet(folder)
    def positions():
        return once_per_position(
            stream_of(spark, folder).select(*CF.POSITION, "transaction_time"))
    SB.repair_event_times(spark, positions(), *args)
    second = [(0, 2, "OPENING", "c", 1.0, False, -5), (1, 1, "OPENING", "c", 1.0, False, None),
              (2, 0, "OPENING", "c", 1.0, False, -1)]
    tx_rows(spark, second).coalesce(1).write.mode("append").parquet(folder)
    SB.repair_event_times(spark, positions(), *args)
    got = {(r.src_partition, r.src_offset): r.event_ms for r in spark.read.parquet(out).collect()}
    assert got == {(0, 0): 9000, (0, 1): 500, (1, 0): 70, (0, 2): 500, (1, 1): 70, (2, 0): 9000}


# Limits at which even a small test table has customers that are split.
HOT = {"min_hot_rows": 20, "max_hot_keys": 1000, "chunk_rows": 10}


@pytest.mark.parametrize("hot", [{}, HOT])
def test_stream_running_balance_laws(spark, log, tmp_path, hot):
    folder = arrivals_in_offset_order(spark, log, str(tmp_path / "in"), 3)
    counted = SB.counted_stream(stream_of(spark, folder),
                                ["customer_id", "transaction_type", "amount", "transaction_time"])
    rows = running_balances(spark, counted, str(tmp_path / "job"), **hot).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append(r)
    final = {r.customer_id: r.amount for r in B.account_balance(CF.valid_non_fraud(log)).collect()}
    assert set(by_customer) == set(final)
    for cust, rs in by_customer.items():
        rs.sort(key=lambda r: r.seq_no)
        assert [r.seq_no for r in rs] == list(range(1, len(rs) + 1))
        assert float(rs[-1].balance_after) == final[cust]
        for p in {r.src_partition for r in rs}:
            offs = [r.src_offset for r in rs if r.src_partition == p]
            assert offs == sorted(offs)


@pytest.mark.parametrize("job", [streams.stream_latest_balance])
def test_changelog_streams_keep_the_newest_without_sorting_all_records(spark, sf0001, monkeypatch, job):
    plans = []

    def drained(writer, checkpoint):
        query = drain(writer, checkpoint)
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(sys.modules[job.__module__], "drain", drained)
    assert job(spark, sf0001).count() > 0
    assert plans and all("HashAggregate" in p and "SortAggregate" not in p for p in plans)
