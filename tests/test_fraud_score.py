"""Fraud scores: right order on later rows, and no influence of the flags of scored rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tally.operators import conform as CF
from tally.operators import fraud_score as FS
from tests.builders import tx_rows


def made_up(spark, seed, n=1500):
    """Flagged withdrawals are large and often sent twice; made up for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        bad = rng.random() < 0.1
        row = (rng.choice(["WITHDRAW", "DEPOSIT"]), str(i), rng.lognormvariate(6 if bad else 4, 1), bad, i)
        rows += [row] * (2 if bad and rng.random() < 0.5 else 1)
    return CF.conform(tx_rows(spark, [(0, i, *row) for i, row in enumerate(rows)]))


def test_scores_order_later_rows_and_survive_saving(spark, tmp_path):
    model = FS.train(made_up(spark, 1))
    model.write().save(str(tmp_path / "model"))
    later = made_up(spark, 2)
    scored = FS.score(later, FS.PipelineModel.load(str(tmp_path / "model")))
    assert scored.columns == [*later.columns, "score"] and scored.count() == later.count()
    assert scored.where("score is null or isnan(score) or score < 0 or score > 1").count() == 0
    rows = scored.collect()
    flagged, others = ([r.score for r in rows if r.is_fraud == f] for f in (True, False))
    share = sum((a > b) + (a == b) / 2 for a in flagged for b in others) / len(flagged) / len(others)
    assert share > 0.85
    assert FS.rightly_ordered(scored) == pytest.approx(share)
    turned = FS.score(later.withColumn("is_fraud", ~F.col("is_fraud")), model)
    assert {r.src_offset: r.score for r in turned.collect()} == {r.src_offset: r.score for r in rows}


def test_no_history_and_history_of_one_kind(spark):
    later = made_up(spark, 3, 20)
    assert {r.score for r in FS.score(later, FS.train(later.where("false"))).collect()} == {0.5}
    clean = FS.train(later.where("not is_fraud"))
    assert all(0 <= r.score <= 1 for r in FS.score(later, clean).collect())


def test_history_is_prepared_once(spark):
    evaluated = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        evaluated.add(1)
        return True

    history = made_up(spark, 4, 200).localCheckpoint()
    n = history.count()
    assert FS.train(history.where(counted("src_offset"))) is not None
    assert n <= evaluated.value <= 2 * n  # by the rows themselves, and to count copies
