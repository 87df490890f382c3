"""Conformance: defaults, required fields, money in cents, reject reasons."""

import math
from decimal import Decimal

from tally.operators import conform as CF
from tests.builders import tx_rows

# A valid record made up for the test; each case below breaks one field.
GOOD = ("OPENING", "12", 10.0, False, 1_000)


def one(spark, type_=GOOD[0], cust=GOOD[1], amount=GOOD[2], fraud=GOOD[3], ms=GOOD[4]):
    return tx_rows(spark, [(0, 0, type_, cust, amount, fraud, ms)])


def conformed(df):
    rows = CF.conform(df).collect()
    return rows[0] if rows else None


def reason(df):
    rows = CF.rejects(df).collect()
    return rows[0].reject_reason if rows else None


def test_defaults(spark):
    assert conformed(one(spark, amount=None)).amount == Decimal("0.00")
    assert conformed(one(spark, fraud=None)).is_fraud is False


def test_rounding_half_away_from_zero_from_decimal_form(spark):
    assert conformed(one(spark, amount=0.125)).amount == Decimal("0.13")
    assert conformed(one(spark, amount=-2.675)).amount == Decimal("-2.68")
    assert conformed(one(spark, amount=1.005)).amount == Decimal("1.01")


def test_bad_amounts_rejected_not_zeroed(spark):
    for bad in (math.nan, math.inf, -math.inf, 1e30, 1e16, -1e16):
        df = one(spark, amount=bad)
        assert conformed(df) is None
        assert reason(df) == "bad_amount"
    assert conformed(one(spark, amount=9999999999999998.0)) is not None


def test_type_checked_exactly(spark):
    for bad in (None, "TRANSFER", "withdraw", " DEPOSIT "):
        df = one(spark, type_=bad)
        assert conformed(df) is None
        assert reason(df) == "bad_type"


def test_required_fields_and_reason_order(spark):
    assert reason(one(spark, cust=None)) == "null_customer"
    assert reason(one(spark, ms=None)) == "null_time"
    assert reason(one(spark, type_="x", cust=None, ms=None, amount=math.nan)) == "bad_type"
    assert reason(one(spark, cust=None, ms=None, amount=math.nan)) == "null_customer"
    assert reason(one(spark, ms=None, amount=math.nan)) == "null_time"


def test_kept_as_stored(spark):
    assert conformed(one(spark, cust="")).customer_id == ""
    assert conformed(one(spark, cust=" 12 ")).customer_id == " 12 "
    before_1970 = conformed(one(spark, ms=-86_400_000))
    assert before_1970.transaction_time.year == 1969


def test_outputs_partition_the_positions(spark):
    rows = [(0, i, t, "c", a, None, 5) for i, (t, a) in enumerate(
        [("OPENING", 1.0), ("bad", 1.0), ("DEPOSIT", math.nan), ("WITHDRAW", None)])]
    rows.append(rows[0])                       # replayed delivery
    df = tx_rows(spark, rows)
    kept = {(r.src_partition, r.src_offset) for r in CF.conform(df).collect()}
    rejected = {(r.src_partition, r.src_offset) for r in CF.rejects(df).collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == {(0, i) for i in range(4)}
    assert CF.conform(df).count() == 2


def test_outcome_folders_hold_valid_rows_and_quarantine(spark, tmp_path):
    rows = [(0, i, t, "c", a, None, 5) for i, (t, a) in enumerate(
        [("OPENING", 1.0), ("bad", 1.0), ("DEPOSIT", math.nan), ("WITHDRAW", None)])]
    rows.append(rows[0])
    df = tx_rows(spark, rows)
    path = str(tmp_path / "outcomes")
    CF.write_outcomes(df, path)
    assert sorted(CF.read_valid_outcomes(spark, path).collect()) == sorted(CF.conform(df).collect())
    got = sorted((r.src_offset, r.reject_reason) for r in CF.read_rejected_outcomes(spark, path).collect())
    assert got == [(1, "bad_type"), (2, "bad_amount")]


def test_times_that_no_timestamp_holds_are_set_aside(spark):
    limit = 9_223_372_036_854_775
    for ms in (limit + 1, -limit - 1, 2**63 - 1, -2**63):
        df = one(spark, ms=ms)
        assert conformed(df) is None
        assert reason(df) == "bad_time"
    assert CF.conform(one(spark, ms=limit)).count() == 1
