"""Scalar Column expressions of the ledger.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates and hours are computed from epoch microseconds, which
makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally import schema as S

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Largest magnitude that fits decimal(18,2): amounts at or above it are rejected.
MONEY_LIMIT = 1e16
# Largest magnitude of epoch milliseconds that a timestamp, a long of microseconds, holds.
MILLIS_LIMIT = 9_223_372_036_854_775


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, before 1970 included."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def fits_timestamp(ms: str | Column) -> Column:
    """Whether a timestamp can hold these epoch milliseconds; null where they are null."""
    return col(ms).between(-MILLIS_LIMIT, MILLIS_LIMIT)


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant (negative values before 1970).

    Milliseconds that no timestamp holds give null.
    """
    return F.when(fits_timestamp(ms), F.timestamp_millis(col(ms)))


def timestamp_to_millis(ts: str | Column) -> Column:
    """A timestamp instant to epoch milliseconds."""
    return F.unix_millis(col(ts))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    return F.unix_millis(col(later)) - F.unix_millis(col(earlier))


def is_debit(transaction_type: str | Column = "transaction_type") -> Column:
    return col(transaction_type) == F.lit(S.DEBIT_TYPE)


def is_credit(transaction_type: str | Column = "transaction_type") -> Column:
    return col(transaction_type).isin(*S.CREDIT_TYPES)


def signed_amount(amount: str | Column = "amount",
                  transaction_type: str | Column = "transaction_type") -> Column:
    """The effect of a posting on the balance: withdrawals subtract, the rest add.

    An opening adds like a deposit and never resets the balance.
    """
    a = col(amount)
    return F.when(is_debit(transaction_type), -a).otherwise(a)


def known_type(transaction_type: str | Column = "transaction_type") -> Column:
    """True only for the enum's symbols exactly as written; null is unknown."""
    t = col(transaction_type)
    return F.coalesce(t.isin(*S.TRANSACTION_TYPES), F.lit(False))


def money(amount: str | Column) -> Column:
    """A double amount as cents, rounded half away from zero from its decimal form.

    Null, NaN, infinite and oversized values give null.
    """
    a = col(amount)
    ok = ~F.isnan(a) & (F.abs(a) < F.lit(MONEY_LIMIT))
    return F.when(ok, a.try_cast(S.MONEY))


def money_to_double(m: str | Column) -> Column:
    return col(m).cast("double")


def sum_money(m: str | Column) -> Column:
    """An exact sum of cent amounts."""
    return F.sum(col(m)).cast(S.MONEY_SUM)


def route_label(is_fraud: str | Column = "is_fraud", inverted: bool = False) -> Column:
    """'fraud' for flagged rows and 'valid' for the rest (null counts as not flagged).

    ``inverted`` swaps the two labels, as a router that tests the flag for
    validity does.
    """
    flagged = F.coalesce(col(is_fraud), F.lit(False))
    fraud, valid = (F.lit("valid"), F.lit("fraud")) if inverted else (F.lit("fraud"), F.lit("valid"))
    return F.when(flagged, fraud).otherwise(valid)


# Audit line prefixes written for each routed record.
AUDIT_VALID_PREFIX = "Valid: "
AUDIT_FRAUD_PREFIX = "!! Fraud !!: "


def audit_line(route: str | Column = "route", customer_id: str | Column = "customer_id") -> Column:
    prefix = F.when(col(route) == "fraud", F.lit(AUDIT_FRAUD_PREFIX)).otherwise(F.lit(AUDIT_VALID_PREFIX))
    return F.concat(prefix, F.coalesce(col(customer_id), F.lit("null")))
