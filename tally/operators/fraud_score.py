"""How likely a transaction is fraud, learnt from flagged history.

A logistic regression on what the record itself shows: its type, its amount, which
may count differently for each type, and how often its very payload was sent.
Nothing is taken from the flags of the rows that are scored.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally import schema as S
from tally.session import work_dir

log = logging.getLogger(__name__)

PAYLOAD = ["customer_id", "transaction_type", "amount", "transaction_time"]


def with_copies(tx: DataFrame) -> DataFrame:
    """Add ``copies``: at how many other positions of ``tx`` the same payload stands, 2 for more."""
    repeated = tx.groupBy(*[F.col(c).alias(f"_{c}") for c in PAYLOAD]).agg(
        (F.count(F.lit(1)) - 1).alias("copies")).where("copies > 0")
    # null-safe, so that both sides read tx through the same filters and Spark shuffles it once
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAYLOAD]
    return tx.join(repeated, same, "left").select(
        *tx.columns, F.least(F.coalesce("copies", F.lit(0)), F.lit(2)).cast("double").alias("copies"))


def features() -> dict[str, Column]:
    """Columns of one row in the regression, by name."""
    size = F.log1p(F.abs("amount").cast("double"))
    out = {"x_copies": F.col("copies"), "x_negative": (F.col("amount") < 0).cast("double")}
    for kind in S.TRANSACTION_TYPES:
        own = (F.col("transaction_type") == kind).cast("double")
        out |= {f"x_{kind}": own, f"x_{kind}_size": own * size, f"x_{kind}_size2": own * size * size}
    return out


def train(history: DataFrame) -> PipelineModel | None:
    """Fit on conformed transactions with their flags; None without any.

    The model can be saved with ``model.write().save(path)`` and loaded with
    ``PipelineModel.load(path)`` to score later rows.  What the regression needs of
    each row is saved first, since fitting reads the rows several times.
    """
    spark, path = history.sparkSession, work_dir(history.sparkSession, "fraud-history")
    with_copies(history).select("transaction_type", "amount", "copies", "is_fraud").write.parquet(path)
    history = spark.read.parquet(path)
    if history.isEmpty():
        return None
    columns = features()
    rows = history.select(*[c.alias(name) for name, c in columns.items()], F.col("is_fraud").cast("double").alias("label"))
    steps = [VectorAssembler(inputCols=list(columns), outputCol="features"), LogisticRegression(maxIter=50, regParam=1e-5)]
    return Pipeline(stages=steps).fit(rows)


def score(tx: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` to conformed transactions: 0 to 1, higher for likelier fraud, and 0.5 for all without a model."""
    if model is None:
        return tx.withColumn("score", F.lit(0.5))
    found = model.transform(with_copies(tx).withColumns(features()))
    return found.select(*tx.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def rightly_ordered(scored: DataFrame) -> float:
    """Share of pairs of a flagged and an unflagged row in which the flagged one scores higher; ties count half."""
    rows = scored.select(F.col("is_fraud").cast("double").alias("label"), F.col("score").alias("rawPrediction"))
    share = BinaryClassificationEvaluator(numBins=0).evaluate(rows)
    log.info("rightly ordered pairs: %.4f", share)
    return share
