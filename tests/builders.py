"""Small hand-built inputs in the ledger's table schemas."""

from __future__ import annotations

import datetime as dt

from tally import schema as S

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def tx_rows(spark, rows):
    """tx_log rows from (partition, offset, type, customer, amount, is_fraud, time_ms) tuples.

    log_time is derived from the offset; record_key is null as producers send none.
    """
    full = [(p, o, EPOCH + dt.timedelta(seconds=o), None, t, c, a, f, ms)
            for (p, o, t, c, a, f, ms) in rows]
    return spark.createDataFrame(full, S.TX_LOG)


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
