"""A bounded sample of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, letters: int) -> tuple[list[Row], dict[int, int]]:
    """Whole texts (text, label) for the driver, and how many documents have each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1; other rows
    don't count).  At most ``per_label`` texts of each label come, in the order of a
    hash of their ids, and at most ``letters`` bytes of each label: texts that would
    exceed them are passed over.  Only ids are shuffled, and the texts of the few that
    are chosen are read.  Of rows that share an id one text is taken.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = ["label", F.xxhash64("doc_id"), "doc_id"]
    some = [known.where(F.col("label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    some = F.broadcast(some[0].union(some[1]))
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(some, "doc_id")
    sizes = sizes.where("size is not null").groupBy("doc_id", "label").agg(F.max("size").alias("size"))
    left, chosen = {0: letters, 1: letters}, []
    for r in sizes.orderBy(*order).collect():
        if r["size"] <= left[r["label"]]:
            left[r["label"]] -= r["size"]
            chosen.append((r["doc_id"], r["label"]))
    picked = docs.sparkSession.createDataFrame(chosen, known.schema)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts.orderBy(*order).select("text", "label").collect(), counts
