"""File sinks: published logs, changelog batches and key-bucketed folders.

Every writer here is idempotent: a retried task or a replayed micro-batch
rewrites the same files in the same place, so no row lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.routing import bucket_of
from tally.operators.running import number_within

COMPRESSION = "zstd"


def write_log(df: DataFrame, path: str, partitions: int, order: list[str],
              compression: str = COMPRESSION) -> None:
    """Publish rows as a partitioned log with consecutive offsets per partition.

    Each row's partition comes from a hash of its ``order`` columns and its
    offset from a parallel numbering in that order, so the assignment is a
    pure function of the input: a retried write puts every row at the same
    position, and overwriting the folder never doubles a row.
    """
    placed = df.withColumn("src_partition", F.pmod(F.xxhash64(*order), F.lit(partitions)).cast("int"))
    numbered = number_within(placed, "src_partition", order, "src_offset")
    (numbered.write.mode("overwrite").option("compression", compression)
     .partitionBy("src_partition").parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Lay rows out in ``buckets`` folders by a hash of ``key``.

    All rows of a key share one bucket folder.  Tasks write their own rows
    into the bucket folders directly, without a shuffle by key, so a key
    holding much of the data does not funnel through one task.
    """
    (df.withColumn("bucket", bucket_of(key, buckets)).write.mode("overwrite")
     .partitionBy("bucket").parquet(path))


def write_batch(df: DataFrame, path: str, batch_id: int, compression: str = COMPRESSION) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").option("compression", compression).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All written micro-batches with their ``batch_id``; empty when none was written."""
    try:
        df = spark.read.parquet(path)
    except Exception as e:  # the folder does not exist until the first non-empty batch
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], f"{schema_ddl}, batch_id bigint")
        raise
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


# Spark's Avro file source; the short name needs the spark-avro module
# registered, the class name works wherever the class is on the classpath.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def write_avro_archive(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Archive rows as Avro files (schema embedded in each file)."""
    last_error = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.mode("overwrite").format(fmt).option("compression", compression).save(path)
            return
        except Exception as e:  # the short name is missing without spark-avro
            last_error = e
    raise last_error


def read_avro_archive(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read an Avro archive back, with a declared schema when given."""
    last_error = None
    for fmt in AVRO_FORMATS:
        try:
            reader = spark.read.format(fmt)
            if schema is not None:
                reader = reader.schema(schema)
            return reader.load(path)
        except Exception as e:
            last_error = e
    raise last_error
