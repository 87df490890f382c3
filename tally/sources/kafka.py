"""Kafka topics as the engine's log tables.

Spark's Kafka source yields (key, value, topic, partition, offset, timestamp,
timestampType); the engine's framed-message table is (src_partition,
src_offset, log_time, msg_key, msg_value).  These helpers map one onto the
other, so every transform here runs unchanged on a live topic, and map keyed
changelog rows back onto the Kafka sink's (key, value) columns.

They need the spark-sql-kafka package on the classpath, which this
environment lacks; only the column mappings are exercised in its tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A topic as a stream of framed messages, from the earliest offset when no
    checkpoint exists (a checkpoint's saved offsets win over this setting)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return as_wire_records(reader.load())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A bounded read of a whole topic, from its beginning, as framed messages."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return as_wire_records(reader.load())


def as_wire_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source columns renamed onto the framed-message table."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("long").alias("src_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"))


def as_kafka_records(df: DataFrame, key: str | None, value: str = "msg_value") -> DataFrame:
    """Rows for the Kafka sink: ``key`` as UTF-8 bytes (null when no key) and the framed value."""
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).alias("value"))


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Send framed messages (msg_key, msg_value as bytes) to a topic; the broker gives partition and offset.

    A batch sent again after a failure arrives twice, which does no harm where
    messages carry absolute values.
    """
    writer = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).options(**options).save()
