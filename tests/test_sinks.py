"""Serving-table upserts, published logs and key buckets."""

import os

from pyspark.sql import functions as F

from tally.sinks.files import write_buckets, write_log

# Changelog batches applied in order, and the table expected after each.
STEPS = [
    (0, [("a", 100.0), ("b", 50.0)], {"a": 100.0, "b": 50.0}),
    (1, [("a", 70.0), ("c", -20.0)], {"a": 70.0, "b": 50.0, "c": -20.0}),
    (1, [("a", 70.0), ("c", -20.0)], {"a": 70.0, "b": 50.0, "c": -20.0}),
    (2, [], {"a": 70.0, "b": 50.0, "c": -20.0}),
    (3, [("a", 75.0)], {"a": 75.0, "b": 50.0, "c": -20.0}),
]


def test_published_log_positions(spark, tmp_path):
    df = spark.range(5000).select(F.col("id").alias("origin"), (F.col("id") % 7).alias("v"))
    path = str(tmp_path / "log")
    write_log(df, path, 5, ["origin"])
    first = spark.read.parquet(path)
    rows = first.collect()
    assert len(rows) == 5000
    for p in range(5):
        offs = sorted(r.src_offset for r in rows if r.src_partition == p)
        assert offs == list(range(len(offs)))
    write_log(df.repartition(3), path, 5, ["origin"])       # a retried write
    again = {(r.origin, r.src_partition, r.src_offset) for r in spark.read.parquet(path).collect()}
    assert again == {(r.origin, r.src_partition, r.src_offset) for r in rows}
    assert any(f.endswith(".zstd.parquet") for _, _, fs in os.walk(path) for f in fs)


def test_key_buckets_keep_a_key_together(spark, tmp_path):
    df = spark.range(3000).select((F.col("id") % 97).cast("string").alias("customer_id"), "id")
    path = str(tmp_path / "buckets")
    write_buckets(df, path, "customer_id", 5)
    back = spark.read.parquet(path)
    assert back.count() == 3000
    assert back.groupBy("customer_id").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0
    assert sorted(r.bucket for r in back.select("bucket").distinct().collect()) == [0, 1, 2, 3, 4]


def test_avro_archive_round_trip(spark, tmp_path):
    import os

    from tally.operators import conform as CF
    from tally.sinks.files import read_avro_archive, write_avro_archive
    from tests.conftest import data_root
    tx = CF.conform(spark.read.parquet(os.path.join(data_root(), "sf0.001", "tx_log.parquet")))
    path = str(tmp_path / "archive")
    write_avro_archive(tx, path)
    back = read_avro_archive(spark, path, tx.schema)
    assert sorted(back.collect()) == sorted(tx.collect())
