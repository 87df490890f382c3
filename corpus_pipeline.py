"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then those without a clear language; of each group of near
duplicates one document stays; passages that occur again are cut out; and what is
left is packed into sequences.  Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import language_id, near_duplicates, packing, repeated_passages, toxicity
from tally.llm.queries import tokenizer_file
from tally.llm.shared import saved, small_batches
from tally.session import ship_package
from tally.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; those without text stay."""
    small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.score(F.col("text"), model).getField("score") < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without a letter go."""
    small_batches(spark)
    known = language_id.train(docs)
    return docs.where(language_id.predict(F.col("text"), known).getField("accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that share an id one stays; rows without an id all stay.
    """
    small_batches(spark)
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur again; others keep their text as it is."""
    small_batches(spark)
    left = repeated_passages.remove_repeats(docs)
    text = F.when(F.col("left.n_removed") > 0, F.col("left.text")).otherwise(F.col("text"))
    cut = left.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("left.n_removed") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, each with its place in a sequence of at most 2048 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    ship_package(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
