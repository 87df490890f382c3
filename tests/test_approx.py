"""Approximate reports stay within their stated error on the sample tables."""

import math
import os

import pytest

from tally.operators import balances as B
from tally.operators import conform as CF
from tally.plans import balances as PB
from tests.conftest import data_root

ROOTS = ["sf0.001", "odd"]


def folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("root", ROOTS)
def test_quantiles_rank_condition(spark, root):
    path = folder(root)
    balances = sorted(float(r.balance) for r in B.account_balance_exact(
        CF.valid_non_fraud(spark.read.parquet(f"{path}/tx_log.parquet"))).collect())
    n = len(balances)
    for r in PB.approx_balance_quantiles(spark, path).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, b in enumerate(balances) if b == r.value]
        assert ranks and any(abs(k - target) <= 0.01 * n for k in ranks)
