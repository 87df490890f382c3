"""Laws that tie the balance queries together, on the sample tables."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.plans import balances as PB
from tests.conftest import data_root

ROOTS = ["sf0.001", "odd"]


def folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("root", ROOTS)
def test_last_running_balance_is_the_account_balance(spark, root):
    path = folder(root)
    rb = PB.running_balance(spark, path)
    last = rb.groupBy("customer_id").agg(
        F.max_by("balance_after", F.struct("transaction_time", "src_partition", "src_offset")).alias("b"))
    got = {r.customer_id: float(r.b) for r in last.collect()}
    want = {r.customer_id: r.amount for r in PB.account_balance(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_net_balance_is_signed_balance_on_two_sided_customers(spark, root):
    path = folder(root)
    net = {r.customer_id: r.balance for r in PB.net_balance_join(spark, path).collect()}
    signed = {r.customer_id: r.amount for r in PB.account_balance(spark, path).collect()}
    one_sided = {r.customer_id for r in PB.one_sided_customers(spark, path).collect()}
    assert set(net) == set(signed) - one_sided
    assert all(net[c] == signed[c] for c in net)


@pytest.mark.parametrize("root", ROOTS)
def test_daily_statement_closes_at_the_balance(spark, root):
    path = folder(root)
    st_ = PB.daily_statement(spark, path)
    last = st_.groupBy("customer_id").agg(F.max_by("closing_balance", "day").alias("c"))
    got = {r.customer_id: float(r.c) for r in last.collect()}
    assert got == {r.customer_id: r.amount for r in PB.account_balance(spark, path).collect()}


def expected_cents(x: float):
    if x != x or abs(x) >= 1e16:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True),
                          st.decimals(min_value=-10**6, max_value=10**6, places=3).map(float)),
                min_size=1, max_size=40))
def test_money_rounds_half_away_from_zero_from_decimal_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    got = [r.m for r in df.select(C.money("amount").alias("m")).collect()]
    assert got == [expected_cents(v) for v in values]
