"""Largest sliding-window totals against a plain search over every window."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tally.operators.peaks import peak_windows

START = dt.datetime(2026, 3, 1)
ROWS = "customer_id string, at timestamp, amount decimal(18,2), n int"


def plain_peaks(rows, hours):
    of = defaultdict(list)
    for customer, at, amount, _ in rows:
        if None not in (customer, at, amount):
            of[customer].append((at, amount))
    out = {}
    for customer, own in of.items():
        for at in sorted({t for t, _ in own}):
            window = [a for t, a in own if at - dt.timedelta(hours=hours) < t <= at]
            if customer not in out or sum(window) > out[customer][0]:
                out[customer] = (sum(window), at, len(window))
    return out


def random_rows(rng, n):
    # whole hours, so that rows tie in time and lie exactly a window apart
    return [(rng.choice("aaaaabc"), START + dt.timedelta(hours=rng.randrange(200)),
             Decimal(rng.randrange(-3000, 9000)) / 100, 0) for _ in range(n)]


@pytest.mark.parametrize("hot", [{}, {"min_hot_rows": 20, "max_hot_keys": 100, "chunk_rows": 10}])
def test_equals_a_plain_search(spark, hot):
    rows = random_rows(random.Random(len(hot)), 400)
    rows += [("only", START, Decimal("-5.00"), 0), (None, START, Decimal(1), 0), ("c", None, Decimal(900), 0),
             ("c", START, None, 0), ("late", dt.datetime(9999, 12, 31, 23), Decimal(2), 0)]
    got = peak_windows(spark.createDataFrame(rows, ROWS), "customer_id", "at", "amount", 24, **hot).collect()
    assert {r.customer_id: (r.peak_amount, r.peak_at, r.peak_rows) for r in got} == plain_peaks(rows, 24)


def test_no_rows(spark):
    assert peak_windows(spark.createDataFrame([], ROWS), "customer_id", "at", "amount").collect() == []


def test_windows_take_one_shuffle(spark):
    """Rows needn't be gathered by time before they are summed, which held them all in memory."""
    rows = spark.createDataFrame(random_rows(random.Random(5), 50), ROWS)
    plan = peak_windows(rows, "customer_id", "at", "amount")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan
