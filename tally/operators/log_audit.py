"""Audits of the raw transaction log: positions, replays, gaps and odd values.

These read the log as delivered (unconformed), so they see exactly what
producers and brokers wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import columns as C
from tally.operators.conform import POSITION, distinct_positions

# Offsets per bucket when a partition is cut into ordered pieces for
# parallel scans (gap search, carried event times).
OFFSET_BUCKET = 1 << 20

# Customer id problems, in the order they are tested.
CLEAN_CUSTOMER_ID = r"^[0-9]{1,64}\z"
MAX_CUSTOMER_ID_LENGTH = 64


def partition_hourly_volume(raw: DataFrame) -> DataFrame:
    pos = distinct_positions(raw.select(*POSITION, C.utc_hour("log_time").alias("hour")))
    return pos.groupBy("src_partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
    )


def replayed_deliveries(raw: DataFrame) -> DataFrame:
    """Positions stored more than once; copies are identical, so customer_id is shared."""
    return raw.groupBy("src_partition", "src_offset", "customer_id").agg(
        F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2).select("src_partition", "src_offset", "customer_id", "copies")


PAYLOAD = ["transaction_type", "customer_id", "amount", "is_fraud", "transaction_time"]


def repeated_payloads(raw: DataFrame) -> DataFrame:
    """Identical payloads held by two or more distinct positions."""
    pos = distinct_positions(raw.select(*POSITION, *PAYLOAD))
    grouped = pos.groupBy(*PAYLOAD).agg(
        F.count(F.lit(1)).alias("positions"),
        F.min(F.struct("src_partition", "src_offset")).alias("_first"),
    ).where(F.col("positions") >= 2)
    return grouped.select(
        F.col("_first.src_partition").alias("first_partition"),
        F.col("_first.src_offset").alias("first_offset"),
        *PAYLOAD, "positions")


def type_domain_report(raw: DataFrame) -> DataFrame:
    pos = distinct_positions(raw.select(*POSITION, "transaction_type"))
    return pos.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("records")).select(
        "transaction_type", "records", C.known_type("transaction_type").alias("in_domain"))


def customer_id_problem(c: str = "customer_id"):
    """The first problem of a customer id that is not 1 to 64 ASCII digits."""
    v = F.col(c)
    return (
        F.when(F.length(v) == 0, F.lit("empty"))
        .when(v.rlike(r"^\s|\s\z"), F.lit("padded"))
        .when(v.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii"))
        .when(F.length(v) > MAX_CUSTOMER_ID_LENGTH, F.lit("too_long"))
        .otherwise(F.lit("non_digit"))
    )


def customer_id_anomalies(raw: DataFrame) -> DataFrame:
    odd = raw.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").rlike(CLEAN_CUSTOMER_ID))
    pos = distinct_positions(odd.select(*POSITION, "customer_id"))
    return pos.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records")).select(
        "customer_id", customer_id_problem().alias("problem"), "records")


def offset_gaps(raw: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last.

    Offsets are cut into fixed buckets so one partition is searched by many
    tasks: gaps inside a bucket come from neighbours in offset order, gaps
    across buckets from a small per-bucket summary of first and last offset.
    """
    d = distinct_positions(raw.select(*POSITION)).withColumn(
        "_b", F.floor(F.col("src_offset") / F.lit(bucket)))
    w = Window.partitionBy("src_partition", "_b").orderBy("src_offset")
    inner = d.withColumn("_prev", F.lag("src_offset").over(w)).where(
        F.col("src_offset") - F.col("_prev") > 1).select(
        "src_partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("src_offset") - 1).alias("gap_end"))
    summary = d.groupBy("src_partition", "_b").agg(
        F.min("src_offset").alias("_lo"), F.max("src_offset").alias("_hi"))
    wb = Window.partitionBy("src_partition").orderBy("_b")
    across = summary.withColumn("_prev_hi", F.lag("_hi").over(wb)).where(
        F.col("_lo") - F.col("_prev_hi") > 1).select(
        "src_partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def repair_event_time(raw: DataFrame, fallback_ms, bucket: int = OFFSET_BUCKET,
                      carry_in: DataFrame | None = None) -> DataFrame:
    """Event time per position: the payload time when 0 or more, else the last
    valid time earlier in the same partition, else ``fallback_ms``.

    Each partition is cut into offset buckets; the last valid time within a
    bucket comes from an ordered window over that bucket, and the time
    carried into a bucket from a small summary of the buckets before it.
    ``carry_in`` (src_partition, last_valid) supplies times from records
    before this input, as a stream's earlier micro-batches do.
    """
    d = distinct_positions(raw.select(*POSITION, "transaction_time")).withColumn(
        "_b", F.floor(F.col("src_offset") / F.lit(bucket)))
    valid = F.when(F.col("transaction_time") >= 0, F.col("transaction_time"))
    w = (Window.partitionBy("src_partition", "_b").orderBy("src_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    local = d.withColumn("_last", F.last(valid, ignorenulls=True).over(w))
    # Per bucket, the time of its last valid record (null when it has none);
    # the carry into a bucket is the last non-null one among earlier buckets.
    summary = bucket_last_valid(d)
    wb = Window.partitionBy("src_partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("src_partition", "_b",
                           F.last("_bucket_last", ignorenulls=True).over(wb).alias("_carry"))
    out = local.join(carry, ["src_partition", "_b"], "left")
    earlier = [F.col("_carry")]
    if carry_in is not None:
        out = out.join(carry_in.select("src_partition", F.col("last_valid").alias("_carry_in")),
                       "src_partition", "left")
        earlier.append(F.col("_carry_in"))
    event_ms = F.coalesce(valid, F.col("_last"), *earlier, F.lit(fallback_ms).cast("long"))
    return out.select("src_partition", "src_offset", "transaction_time", event_ms.alias("event_ms"))


def bucket_last_valid(d: DataFrame) -> DataFrame:
    """Per (partition, offset bucket), the payload time of the last valid record."""
    return d.groupBy("src_partition", "_b").agg(
        F.max_by("transaction_time", F.when(F.col("transaction_time") >= 0, F.col("src_offset")))
        .alias("_bucket_last"))


def last_valid_times(positions: DataFrame, carry_in: DataFrame | None = None) -> DataFrame:
    """Per partition, the payload time of its last valid record, falling back to ``carry_in``."""
    last = positions.groupBy("src_partition").agg(
        F.max_by("transaction_time", F.when(F.col("transaction_time") >= 0, F.col("src_offset")))
        .alias("last_valid"))
    if carry_in is None:
        return last.where(F.col("last_valid").isNotNull())
    both = last.join(carry_in.withColumnRenamed("last_valid", "_before"), "src_partition", "full_outer")
    return both.select("src_partition", F.coalesce("last_valid", "_before").alias("last_valid")).where(
        F.col("last_valid").isNotNull())


def epoch_millis_time(raw: DataFrame) -> DataFrame:
    pos = distinct_positions(raw.where(F.col("transaction_time").isNotNull()).select(
        *POSITION, "transaction_time"))
    ts = C.millis_to_timestamp("transaction_time")
    return pos.select(*POSITION, "transaction_time", ts.alias("event_ts"),
                      C.timestamp_to_millis(ts).alias("back_ms"))
