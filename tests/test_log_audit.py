"""Event-time repair and offset gaps, including across offset buckets."""

import pytest

from tally.operators import log_audit as L
from tests.builders import tx_rows

# (partition, offset, payload time, expected event time) with fallback 9000.
REPAIR = [
    (0, 0, -1, 9000), (0, 1, -1, 9000), (0, 2, 5000, 5000), (0, 3, 3000, 3000),
    (0, 4, -7, 3000), (1, 0, 0, 0), (1, 1, -1, 0), (2, 0, -1, 9000),
]


@pytest.mark.parametrize("bucket", [1, 2, 1 << 20])
def test_repair_event_time(spark, bucket):
    df = tx_rows(spark, [(p, o, "OPENING", "c", 1.0, False, t) for p, o, t, _ in REPAIR])
    got = {(r.src_partition, r.src_offset): r.event_ms
           for r in L.repair_event_time(df, 9000, bucket=bucket).collect()}
    assert got == {(p, o): e for p, o, _, e in REPAIR}


def test_repair_null_time_carries_and_replays_count_once(spark):
    rows = [(0, 0, "OPENING", "c", 1.0, False, 100), (0, 1, "OPENING", "c", 1.0, False, None),
            (0, 1, "OPENING", "c", 1.0, False, None), (0, 5, "OPENING", "c", 1.0, False, -3)]
    got = sorted((r.src_offset, r.event_ms) for r in L.repair_event_time(tx_rows(spark, rows), 9000, 2).collect())
    assert got == [(0, 100), (1, 100), (5, 100)]


@pytest.mark.parametrize("bucket", [1, 3, 1 << 20])
def test_offset_gaps(spark, bucket):
    offsets = {0: [5, 6, 9, 10, 11, 15], 1: [0, 1, 2], 2: [4]}
    rows = [(p, o, "OPENING", "c", 1.0, False, 1) for p, os_ in offsets.items() for o in os_]
    rows.append(rows[0])
    got = sorted(tuple(r) for r in L.offset_gaps(tx_rows(spark, rows), bucket).collect())
    assert got == [(0, 7, 8, 2), (0, 12, 14, 3)]
