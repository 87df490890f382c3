"""The largest total of any sliding time window, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators import running as RUN
from tally.session import work_dir


def peak_windows(df: DataFrame, key: str, time_col: str, value: str, hours: int = 24, **hot: int) -> DataFrame:
    """Per ``key`` the largest total of ``value`` within any ``hours`` hours: peak_amount, peak_at, peak_rows.

    Each row ends a window: it holds the key's rows later than ``hours`` before
    it and not later than itself; all rows at the same time belong together.
    ``peak_at`` is the earliest time that reaches the peak, and ``peak_rows``
    counts the rows of that window.  Rows without a key, time or value don't count.

    A row enters at its own time and leaves ``hours`` later, so a window's total is
    a plain running sum over entries and departures.  Its cost doesn't depend on
    how many rows a window holds, and a hot key is split like any running sum
    (``hot`` takes the limits of :func:`tally.operators.running.running_sums`).
    """
    path = work_dir(df.sparkSession, "window-rows")  # read twice: to find hot keys, and to sum up
    df.dropna(subset=[key, time_col, value]).select(key, time_col, value).write.parquet(path)
    at = F.unix_micros(time_col)
    one = F.lit(1).cast("long")
    enter = F.struct(at.alias("at"), F.col(value).alias("amount"), one.alias("n"), F.lit(True).alias("real"))
    # a departure beyond the last possible time can't be told, and never matters
    leave = F.struct(F.try_add(at, F.lit(hours * 3_600_000_000)).alias("at"), (-F.col(value)).alias("amount"),
                     (-one).alias("n"), F.lit(False).alias("real"))
    steps = df.sparkSession.read.parquet(path).select(key, F.inline(F.array(enter, leave))).dropna(subset=["at"])
    steps = steps.withColumn("at", F.timestamp_micros("at"))
    totals = RUN.running_sums(steps, key, ["at"], {"total": ("amount", "decimal(38,2)"), "rows": ("n", "long")}, "at",
                              ties=True, **hot)
    first = F.max_by(F.struct("total", "at", "rows"), F.struct("total", -F.unix_micros("at")))
    return totals.where("real").groupBy(key).agg(first.alias("peak")).select(
        key, F.col("peak.total").alias("peak_amount"), F.col("peak.at").alias("peak_at"), F.col("peak.rows").alias("peak_rows"))
