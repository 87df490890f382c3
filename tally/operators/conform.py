"""Record identity and schema conformance of raw transaction records.

A record's identity is its log position (src_partition, src_offset).  The log
may store a position more than once (a replayed delivery, always with the same
values); every consumer counts it once.  Identical payloads at different
positions are separate, real records and are never merged.

Conformance applies the record schema's defaults (a missing amount is 0, a
missing fraud flag is false), requires the other fields and a known type, and
fixes money to cents.  Failing records are never dropped silently: they leave
with the first failing check as ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally import schema as S
from tally.functions import columns as C

POSITION = ["src_partition", "src_offset"]

# Reject reasons, in the order the checks apply.
BAD_TYPE = "bad_type"
NULL_CUSTOMER = "null_customer"
NULL_TIME = "null_time"
BAD_TIME = "bad_time"
BAD_AMOUNT = "bad_amount"

TRANSACTION_COLUMNS = ["src_partition", "src_offset", "log_time", "transaction_type",
                       "customer_id", "amount", "is_fraud", "transaction_time"]


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per log position.

    Copies of a position are identical in every column, so de-duplicating
    whole rows keeps exactly one per position.  Project the columns you need
    first: the de-duplication is a hash aggregate keyed by those columns that
    combines repeated deliveries on the map side before its one shuffle, and
    every extra column is shuffled too.
    """
    return df.distinct()


def reject_reason() -> Column:
    """The first failing conformance check of a raw record, or null if it passes."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return (
        F.when(~C.known_type("transaction_type"), F.lit(BAD_TYPE))
        .when(F.col("customer_id").isNull(), F.lit(NULL_CUSTOMER))
        .when(F.col("transaction_time").isNull(), F.lit(NULL_TIME))
        .when(~C.fits_timestamp("transaction_time"), F.lit(BAD_TIME))
        .when(C.money(amount).isNull(), F.lit(BAD_AMOUNT))
    )


def is_valid() -> Column:
    """True exactly when :func:`reject_reason` is null, as a conjunction of
    simple predicates: the type and not-null tests reach the Parquet scan as
    pushed filters, and Catalyst knows the passing rows' keys are not null."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return (F.col("transaction_type").isin(*S.TRANSACTION_TYPES)
            & F.col("customer_id").isNotNull()
            & C.fits_timestamp("transaction_time")
            & C.money(amount).isNotNull())


def with_reject_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reject_reason", reject_reason())


def conformed_columns(keep: list[str] | None = None) -> list[Column]:
    """Projection of a raw record that passed onto the transaction schema.

    ``keep`` limits the payload columns; the position is always kept.
    """
    exprs = {
        "log_time": F.col("log_time"),
        "transaction_type": F.col("transaction_type"),
        "customer_id": F.col("customer_id"),
        "amount": C.money(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"),
        "is_fraud": F.coalesce(F.col("is_fraud"), F.lit(False)).alias("is_fraud"),
        "transaction_time": C.millis_to_timestamp("transaction_time").alias("transaction_time"),
    }
    names = [n for n in TRANSACTION_COLUMNS if n not in POSITION and (keep is None or n in keep)]
    return [F.col("src_partition"), F.col("src_offset")] + [exprs[n] for n in names]


def conform(raw: DataFrame, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Valid records in the transaction schema, one per distinct position."""
    valid = raw.where(is_valid()).select(*conformed_columns(keep))
    return distinct_positions(valid) if dedupe else valid


def rejects(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that fail conformance, with raw values and the first reason."""
    out = with_reject_reason(raw).where(F.col("reject_reason").isNotNull()).select(
        "src_partition", "src_offset", "reject_reason", "transaction_type",
        "customer_id", "amount", "is_fraud", "transaction_time",
    )
    return distinct_positions(out) if dedupe else out


def classify(raw: DataFrame) -> DataFrame:
    """Every distinct position with ``status``: 'valid' or its reject reason."""
    return distinct_positions(
        raw.select(*POSITION, F.coalesce(reject_reason(), F.lit("valid")).alias("status"))
    )


def valid_non_fraud(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conformed records that count towards balances (fraud flag false).

    The flag is tested before the de-duplication shuffle, so flagged rows are
    never shuffled.
    """
    passing = raw.where(is_valid() & ~F.coalesce(F.col("is_fraud"), F.lit(False)))
    return distinct_positions(passing.select(*conformed_columns(keep)))


RAW_COLUMNS = ["src_partition", "src_offset", "log_time", "transaction_type", "customer_id",
               "amount", "is_fraud", "transaction_time"]


def write_outcomes(raw: DataFrame, path: str) -> None:
    """Write every distinct position once, with its reject reason, into
    ``outcome=valid`` and ``outcome=rejected`` folders under ``path``.

    One scan and one de-duplication serve both outputs; the rejected folder is
    the quarantine, holding the raw values unchanged with the first reason.
    """
    classified = distinct_positions(raw.select(*RAW_COLUMNS, reject_reason().alias("reject_reason")))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    classified.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_valid_outcomes(spark, path: str) -> DataFrame:
    """The valid positions written by :func:`write_outcomes`, conformed."""
    return spark.read.parquet(f"{path}/outcome=valid").select(*conformed_columns())


def read_rejected_outcomes(spark, path: str) -> DataFrame:
    """The quarantine written by :func:`write_outcomes`."""
    return spark.read.parquet(f"{path}/outcome=rejected").select(
        "src_partition", "src_offset", "reject_reason", "transaction_type",
        "customer_id", "amount", "is_fraud", "transaction_time")
