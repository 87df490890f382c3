"""The newest record of each key of a changelog."""

import pytest

from tally import schema as S
from tally.operators.changelog import latest_balance, latest_per_key
from tests.builders import EPOCH

ROWS = [  # partition, offset, customer, amount
    (0, 5, "a", 1.0), (1, 5, "a", 2.0), (1, 5, "a", 2.0), (3, 4, "a", 3.0),
    (0, 2**40, "b", 4.0), (4, 2**40 - 1, "b", 5.0), (2, 0, "c", None)]


@pytest.fixture(scope="module")
def changelog(spark):
    return spark.createDataFrame([("t", p, o, EPOCH, c, c, a) for p, o, c, a in ROWS], S.TABLES["balance_changelog"])


def test_highest_offset_wins_then_highest_partition(changelog):
    got = latest_per_key(changelog, ["customer_id"], ["amount"]).collect()
    assert {tuple(r) for r in got} == {("a", 1, 5, 2.0), ("b", 0, 2**40, 4.0), ("c", 2, 0, None)}


def test_newest_balances_are_found_without_sorting_all_records(changelog):
    plan = latest_balance(changelog)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
