"""Steps that several corpus operators share: saved tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import work_dir


def small_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """From now on pass at most so many MB of texts at a time between Spark and Python.

    Each task holds a few batches on both sides; with Spark's own limit of 64 MB
    these take more memory than the work itself.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the files and not the work that
    made them, and a lost executor costs no more than a new read.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (id, component) per node.

    ``component`` is the smallest id of the component.  Each pass links every
    neighbour of a node to the smallest id around it, first for larger
    neighbours and then for smaller ones, until all edges form stars.  The
    smallest id comes from a partially aggregated minimum, and Spark splits the
    skewed side of the join, so one node may touch a large share of the edges.
    Edges with a null end are left out; self-loops keep a node in the result.
    """
    edges = saved(edges.select("a", "b").dropna().distinct(), "component-edges")
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b"))
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        around = both.groupBy("node").agg(F.min("other").alias("m"))
        around = around.select("node", F.least("node", "m").alias("m"))
        # larger neighbours move to the smallest id around the node
        up = (both.where("other > node").join(around, "node")
              .select(F.col("other").alias("high"), F.col("m").alias("low")))
        up = up.where("high <> low").distinct()
        # then smaller neighbours and the node itself do
        least = up.groupBy("high").agg(F.min("low").alias("m"))
        down = up.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = saved(down.union(least.toDF("high", "low")).where("high <> low").distinct(),
                      "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("low"))
    return (nodes.distinct().join(roots, "id", "left")
            .select("id", F.coalesce("low", "id").alias("component")))
