"""Exact top-k search by inner product, with distributed histograms.

Queries and candidates are laid out in blocks, and every pair of blocks is
scored in one matrix product.  A global histogram of each query's scores says in
which bin its kth best score lies; narrower histograms of that bin follow until
the score is known exactly.  Then one more pass keeps what reaches it, and ties
go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.shared import saved

BINS = 64
BLOCK = 2048


def matrix(rows: pa.Array) -> np.ndarray:
    """Vectors of a block, one a row; shorter ones end in zeros."""
    vectors = [np.asarray(v.values) for v in rows.field("vector")]
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point where that is exact."""
    width = min(queries.shape[1], candidates.shape[1])
    q, c = queries[:, :width], candidates[:, :width]
    bound = width * float(abs(q).max(initial=0)) * float(abs(c).max(initial=0))
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    return (q.astype(kind) @ c.astype(kind).T).astype(np.int64)


def blocks_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of queries and of candidates and their scores, for each pair of blocks."""
    for i in range(batch.num_rows):
        q, c = (batch.column(name)[i].values for name in ("queries", "candidates"))
        own = np.asarray(q.field("row"))[:, None] == np.asarray(c.field("row"))
        yield q, c, products(matrix(q), matrix(c)), own


def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histogram of each query's scores from ``low`` on, in bins of ``width``."""
    for batch in batches:
        for q, _, scores, own in blocks_of(batch):
            low, width = np.asarray(q.field("low")), np.asarray(q.field("width"))
            at = (scores - low[:, None]) // width[:, None]
            inside = (at >= 0) & (at < BINS) & ~own
            flat = (at + np.arange(len(at))[:, None] * BINS)[inside]
            n = np.bincount(flat, minlength=len(at) * BINS)
            full = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(q.field("row"))[full // BINS]), pa.array(full % BINS), pa.array(n[full])],
                names=["row", "bin", "n"])


def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores above each query's kth best, and as many ties as it still needs."""
    for batch in batches:
        for q, c, scores, own in blocks_of(batch):
            low, need = np.asarray(q.field("low")), np.asarray(q.field("need"))
            row, ids, rows = np.asarray(q.field("row")), np.asarray(c.field("id")), np.asarray(c.field("row"))
            order = np.lexsort((rows, ids))
            scores = np.where(own, np.iinfo(np.int64).min, scores)[:, order]
            tie = scores == low[:, None]
            tie &= np.cumsum(tie, axis=1) <= need[:, None]
            i, j = np.nonzero((scores > low[:, None]) | tie)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[i]), pa.array(ids[order[j]]), pa.array(rows[order[j]]), pa.array(scores[i, j])],
                names=["row", "id", "other", "score"])


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best candidates of each query by inner product.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); ``is_query`` is
    a condition on ``id``.  Every other row is a candidate, rows that repeat an
    id included.  Returns query_id, rank (from 1), id and score; fewer than k
    rows where there are fewer candidates.  Rows without an id or a vector, or
    with a null component, take no part.
    """
    rows = vectors.select("id", "vector").dropna().where(~F.exists("vector", lambda x: x.isNull()))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "top-k-vectors")
    largest = F.coalesce(F.array_max(F.transform("vector", lambda x: F.abs(x))), F.lit(0))
    n, queries_n, top, long = rows.agg(
        F.count("*"), F.count_if(F.expr(is_query)), F.max(largest), F.max(F.size("vector"))).first()
    block = lambda df, count: df.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(-(-max(count, 1) // BLOCK))))
    candidates = (block(rows, n).groupBy("block")
                  .agg(F.collect_list(F.struct("row", "id", "vector")).alias("candidates")))
    tiles = -(-max(n, 1) // BLOCK)
    bound = (top or 0) ** 2 * (long or 0)
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    queries = rows.where(is_query)
    state = queries.select("row", F.lit(-bound).alias("low"), F.lit(k).cast("long").alias("need"))

    def paired(width: int) -> DataFrame:
        """Each block of queries, with what is known of them, beside each block of candidates."""
        known = queries.join(state, "row").withColumn("width", F.lit(width).cast("long"))
        known = (block(known, queries_n).groupBy(F.col("block").alias("q"))
                 .agg(F.collect_list(F.struct("row", "vector", "low", "need", "width")).alias("queries")))
        known = known.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
        return known.join(candidates, "block").select("queries", "candidates")

    while True:
        counts = paired(width).mapInArrow(count_scores, "row long, bin long, n long")
        counts = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("bin"))) - F.col("n")
        found = (counts.withColumn("above", above).join(state, "row").where("above < need")
                 .groupBy("row").agg(F.min_by(F.struct("bin", "above"), "bin").alias("at")))
        # with too few candidates this is the lowest full bin, which keeps them all
        state = saved(state.join(found, "row").select(
            "row", (F.col("low") + F.col("at.bin") * width).alias("low"),
            (F.col("need") - F.col("at.above")).alias("need")), "top-k-state")
        if width == 1:
            break
        width //= BINS
    best = paired(1).mapInArrow(keep_best, "row long, id long, other long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id", "other")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (best.join(queries.select("row", F.col("id").alias("query_id")), "row")
            .select("query_id", "rank", "id", "score"))
