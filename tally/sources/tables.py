"""Batch reads of the ledger tables with their declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a root
folder.  Reads never infer a schema; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers just select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    declared = S.TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(root, name))
