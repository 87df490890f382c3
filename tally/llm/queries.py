"""Corpus queries over the tables of a folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    bpe,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_shards,
    top_k,
    toxicity,
    url_filter,
    whitening,
)
from tally.session import ship_package, work_dir
from tally.sources import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    known = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predict(F.col("text"), known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))


def word_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text decoded from them."""
    ship_package(spark)
    path = tokenizer_file("word_bpe_49k.json")
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("decoded"))
    return both.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out of training."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.where(~held_out), labels)
    found = docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.score(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.score").alias("score"),
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        F.col("found.spans").alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of training.

    ``predicted`` is 1 from a score of 0.3 on, so that a document goes only if it is likely poor.
    """
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.where(~held_out), labels)
    found = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whole_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors in whole steps of 1/64: id, vector.  Those with a missing or non-finite part are left out."""
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    odd = F.exists("e", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("e").isNotNull() & ~odd).select(
        F.col("vec_id").alias("id"), F.transform("e", lambda x: F.floor(x * 64)).alias("vector"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth vector, in steps of 1/64."""
    ship_package(spark)
    best = top_k.top_k(whole_vectors(spark, root), "id % 20 = 0", 20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every vector, in steps of 1/64 from an origin of a million.

    A deviation beyond the range of a bigint is null; the operator itself returns it as a decimal.
    """
    ship_package(spark)
    rows = whole_vectors(spark, root).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    return whitening.whiten(rows, 16).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened", "explained", "identity_error")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as shards, and return each document's ids as read back."""
    ship_package(spark)
    path = work_dir(spark, "token-shards")
    token_shards.write_shards(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_shards.read_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    ship_package(spark)
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs, 35).select(
        "doc_id", "left.n_words", "left.n_removed", F.sha2(F.col("left.text").cast("binary"), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, similarity of 0.85 or more."""
    ship_package(spark)
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), 3, 85)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by the rules for its aliases."""
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = fingerprints.lexicon(docs)
    both = fingerprints.with_next(
        docs, lambda df: fingerprints.with_fingerprint(df, F.col("text"), known, "own"), ["text", "own"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    both = both.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    both = fingerprints.with_fingerprint(both, F.col("edited"), known, "changed")
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.printed("own").alias("fingerprint"), fingerprints.printed("changed").alias("edited_fingerprint"),
        fingerprints.likeness("own", "changed").alias("near_edited"),
        fingerprints.likeness("own", "next_own").alias("near_next"))
