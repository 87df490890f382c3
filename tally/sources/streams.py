"""Streaming reads of the ledger's logs.

A log is read as a file stream with its declared schema.  With no checkpoint
the stream starts from the earliest file (the file source's default); with an
existing checkpoint it resumes after the last committed batch.  On a cluster
with a Kafka connector the same transforms apply to ``format("kafka")`` input
once the value is decoded (see :mod:`tally.sources.wire`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally import schema as S
from tally.sources.tables import table_path

# Files a micro-batch takes at most.  Bounding the batch bounds everything
# held per batch: the rows of one key in a stateful group, and the size of
# each state update, however large the log behind the stream is.
FILES_PER_BATCH = 64


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has a folder at ``path``, whatever store that is in."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(context._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream table ``name`` under ``root``.

    ``root`` may hold the table as one file ``<name>.parquet`` or as a folder
    of that name holding many files; each file is one unit of arrival, and
    ``max_files_per_trigger`` bounds how many a micro-batch takes.
    """
    path = table_path(root, name)
    if is_folder(spark, path):
        return read_stream_folder(spark, path, name, max_files_per_trigger)
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_stream_folder(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream every Parquet file of a folder that holds one table's arrivals."""
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
