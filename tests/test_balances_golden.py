"""Balance rules on small hand-built ledgers with known answers."""

from decimal import Decimal

import pytest

from tally.operators import balances as B
from tally.operators import conform as CF
from tests.builders import collect_map, tx_rows

# Balance edge cases: customer -> rows (type, amount, is_fraud).
EDGE = {
    "a": [("OPENING", 100.0, False), ("WITHDRAW", 30.0, False), ("DEPOSIT", 5.0, False)],
    "b": [("OPENING", 50.0, False)],
    "c": [("WITHDRAW", 20.0, False)],
    "d": [("WITHDRAW", 99.0, True)],
    "e": [("OPENING", 10.0, False), ("WITHDRAW", 99.0, True)],
    "f": [("OPENING", 5.0, False), ("WITHDRAW", 2.5, False), ("WITHDRAW", 2.5, False)],
    "g": [("OPENING", 100.0, False), ("OPENING", 100.0, False), ("WITHDRAW", 0.0, False)],
    "h": [("DEPOSIT", 10.0, False), ("WITHDRAW", -4.0, False), ("DEPOSIT", 500.0, True)],
}


@pytest.fixture(scope="module")
def edge_log(spark):
    rows, offset = [], 0
    for cust, txs in EDGE.items():
        for t, amount, fraud in txs:
            rows.append((offset % 3, offset, t, cust, amount, fraud, 1_000 + offset))
            offset += 1
    return tx_rows(spark, rows)


def counted(edge_log):
    return CF.valid_non_fraud(edge_log, ["customer_id", "transaction_type", "amount"])


def test_signed_sum_balance(edge_log):
    got = collect_map(B.account_balance(counted(edge_log)), "customer_id", "amount")
    assert got == {"a": 75.0, "b": 50.0, "c": -20.0, "e": 10.0, "f": 0.0, "g": 200.0, "h": 14.0}


def test_debit_and_credit_totals(edge_log):
    debits = collect_map(B.debit_totals(counted(edge_log)), "customer_id", "amount")
    credits = collect_map(B.credit_totals(counted(edge_log)), "customer_id", "amount")
    assert debits == {"a": 30.0, "c": 20.0, "f": 5.0, "g": 0.0, "h": -4.0}
    assert credits == {"a": 105.0, "b": 50.0, "e": 10.0, "f": 5.0, "g": 200.0, "h": 10.0}


def test_joined_net_balance_needs_both_sides(edge_log):
    got = collect_map(B.net_balance_join(counted(edge_log)), "customer_id", "balance")
    assert got == {"a": 75.0, "f": 0.0, "g": 200.0, "h": 14.0}


def test_fused_net_balance_equals_join(edge_log):
    c = counted(edge_log)
    assert sorted(B.net_balance_fused(c).collect()) == sorted(B.net_balance_by_join(c).collect())


def test_empty_input_gives_empty_output(spark):
    empty = tx_rows(spark, [])
    assert B.account_balance(counted(empty)).count() == 0
    assert B.net_balance_join(counted(empty)).count() == 0


def test_row_order_does_not_change_balances(edge_log):
    shuffled = edge_log.orderBy("customer_id", "src_offset", ascending=False).repartition(5)
    a = sorted(B.account_balance(counted(edge_log)).collect())
    b = sorted(B.account_balance(counted(shuffled)).collect())
    assert a == b


def test_replayed_position_counts_once_identical_payloads_all_count(spark):
    rows = [
        (0, 0, "OPENING", "x", 100.0, False, 10),
        (0, 0, "OPENING", "x", 100.0, False, 10),    # replay of position (0, 0)
        (0, 1, "WITHDRAW", "x", 2.5, False, 11),
        (1, 7, "WITHDRAW", "x", 2.5, False, 11),     # same payload, another position
    ]
    got = collect_map(B.account_balance(counted(tx_rows(spark, rows))), "customer_id", "amount")
    assert got == {"x": 95.0}


def test_exact_cents(spark):
    rows = [(0, i, "DEPOSIT", "x", 0.1, False, i) for i in range(10)]
    rows.append((0, 10, "WITHDRAW", "x", 0.3, False, 10))
    exact = B.account_balance_exact(counted(tx_rows(spark, rows))).first()
    assert exact.balance == Decimal("0.70")
