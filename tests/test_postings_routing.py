"""The standard posting schedule, its expansion, and valid/fraud routing."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally import schema as S
from tally.operators import balances as B
from tally.operators import conform as CF
from tally.operators import postings as P
from tally.operators import routing as RT
from tally.functions import columns as C

# The standard 20-posting template: (seq, type, amount, is_fraud); the three
# flagged withdrawals are one repeated posting stamped at offset 0.
STANDARD = [
    (1, "OPENING", 100.0, False), (2, "WITHDRAW", 2.5, False), (3, "WITHDRAW", 2.5, False),
    (4, "WITHDRAW", 2.5, False), (5, "WITHDRAW", 99.0, True), (6, "WITHDRAW", 2.5, False),
    (7, "WITHDRAW", 2.5, False), (8, "DEPOSIT", 10.0, False), (9, "WITHDRAW", 2.5, False),
    (10, "WITHDRAW", 2.5, False), (11, "WITHDRAW", 2.5, False), (12, "WITHDRAW", 99.0, True),
    (13, "WITHDRAW", 2.5, False), (14, "WITHDRAW", 2.5, False), (15, "WITHDRAW", 2.5, False),
    (16, "DEPOSIT", 5.0, False), (17, "WITHDRAW", 2.5, False), (18, "WITHDRAW", 2.5, False),
    (19, "WITHDRAW", 2.5, False), (20, "WITHDRAW", 99.0, True),
]
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def templates(spark):
    rows = [(7, seq, t, a, f, 0 if f else seq) for seq, t, a, f in STANDARD]
    return spark.createDataFrame(rows, S.POSTING_TEMPLATES)


def draws(spark, customers, template=7):
    rows = [(1, i, c, template, START) for i, c in enumerate(customers)]
    return spark.createDataFrame(rows, S.ACCOUNT_DRAWS)


def as_log(postings):
    """Expanded postings as tx_log rows, one position each."""
    w = F.row_number().over(Window.orderBy("run_id", "draw_seq", "seq"))
    return postings.select(
        F.lit(0).alias("src_partition"), (w - 1).cast("long").alias("src_offset"),
        F.col("transaction_time").alias("log_time"), F.lit(None).cast("string").alias("record_key"),
        "transaction_type", "customer_id", "amount", "is_fraud",
        C.timestamp_to_millis("transaction_time").alias("transaction_time"))


def test_every_account_ends_at_80(spark, templates):
    expanded = P.expand_postings(draws(spark, ["1", "2", "3"]), templates)
    assert expanded.count() == 60
    counted = CF.valid_non_fraud(as_log(expanded))
    got = {r.customer_id: r.amount for r in B.account_balance(counted).collect()}
    assert got == {"1": 80.0, "2": 80.0, "3": 80.0}
    net = {r.customer_id: r.balance for r in B.net_balance_join(counted).collect()}
    assert net == got


def test_account_drawn_twice_ends_at_160(spark, templates):
    d = draws(spark, ["9", "9"])
    check = P.schedule_balance_check(d, P.expand_postings(d, templates)).collect()
    assert [(r.customer_id, r.draws, r.postings, float(r.balance)) for r in check] == [("9", 2, 40, 160.0)]
    assert P.draw_repeats(d).collect()[0].draws == 2


def test_flagged_postings_share_a_time_before_the_opening(spark, templates):
    rows = P.expand_postings(draws(spark, ["1"]), templates).orderBy("seq").collect()
    flagged = [r.transaction_time for r in rows if r.is_fraud]
    assert len(set(flagged)) == 1 and flagged[0] < rows[0].transaction_time


def test_missing_template_gives_no_postings(spark, templates):
    assert P.expand_postings(draws(spark, ["1"], template=99), templates).count() == 0


def test_routing_default_and_inverted(spark, templates):
    log = as_log(P.expand_postings(draws(spark, ["1"]), templates))
    default = {r.route: r["count"] for r in RT.route(log).groupBy("route").count().collect()}
    inverted = {r.route: r["count"] for r in RT.route(log, inverted=True).groupBy("route").count().collect()}
    assert default == {"valid": 17, "fraud": 3}
    assert inverted == {"valid": 3, "fraud": 17}


def test_null_flag_routes_valid_and_branches_nowhere(spark):
    df = spark.createDataFrame([(1, None), (2, True), (3, False)], "id int, is_fraud boolean")
    routes = {r.id: r.route for r in RT.route(df).collect()}
    assert routes == {1: "valid", 2: "fraud", 3: "valid"}
    branches = {r.id: r.branch for r in RT.branch(df, RT.fraud_branches()).collect()}
    assert branches == {2: "fraud", 3: "valid"}


def test_audit_lines(spark):
    df = spark.createDataFrame([("fraud", "7"), ("valid", None)], "route string, customer_id string")
    lines = [r.audit for r in RT.with_audit(df).orderBy("route").collect()]
    assert lines == ["!! Fraud !!: 7", "Valid: null"]
