"""Groups of near-duplicate texts by b-bit MinHash.

A text is the set of its word shingles.  Minima of many hash functions are put
into bands, and texts that share a band may be alike.  Of each minimum only the
low bits are kept and packed, so that the similarity of two texts follows from
counting equal bits, less those that agree by chance.  Pairs that come near the
threshold are confirmed on their full sets.

Texts with equal sets count as one.  What shares bands forms neighbourhoods; a
large one is cut into blocks, and each pair of blocks is compared in a task of
its own.  A block yields links enough to join what belongs together, not all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.shared import components, saved
from tally.llm.words import mixed, runs, words_of

# At a similarity of 0.8, two texts miss each other in all bands once in 20,000 pairs,
# and at 0.85 once in 4 million.
BANDS, ROWS = 32, 6
# Bits kept of each minimum, and the estimate under which a pair is not looked at:
# nine standard deviations below a threshold of 0.8.
BITS, SLACK = 2, 0.3
BLOCK = 64
SEEDS = np.random.default_rng(11).integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` neighbouring words in lower case (A-Z), sorted.

    A text with fewer words has one shingle, all of it; without words it has none.
    """
    words = words_of((text or "").encode().lower())[2]
    return np.unique(runs(words, min(width, len(words)))) if len(words) else words


def minima(values: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set, 32 bits each."""
    out = np.full(len(SEEDS), (1 << 32) - 1, np.uint32)
    for at in range(0, len(values), 4096):
        part = values[at:at + 4096, None] * SEEDS
        np.minimum(out, (part >> np.uint64(32)).astype(np.uint32).min(axis=0), out=out)
    return out


def low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of minima, packed: one row of 64-bit integers for each bit kept."""
    return np.stack([np.packbits((least >> b & 1).astype(bool)).view(np.uint64) for b in range(BITS)])


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for bits equal by chance."""
    differ = np.bitwise_or.reduce(one ^ others, axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / len(SEEDS)
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and bands of each text's set."""
    band = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py(), width)
            sizes.append(len(found))
            # two sums over the set, so that equal sets have equal digests
            digests.append(mixed(found).sum().tobytes() + mixed(found ^ np.uint64(1 << 40)).sum().tobytes())
            rows = minima(found).reshape(BANDS, ROWS).astype(np.uint64)
            key = band
            for i in range(ROWS):
                key = mixed(key + rows[:, i])
            bands.append(key.view(np.int64) if len(found) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])


def links_in(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that join all texts of a block which chains of similar pairs connect."""
    ids = np.asarray(table["doc_id"])
    sets = [shingles(t.as_py(), width) for t in table["text"]]
    size = np.array([len(s) for s in sets])
    packed = np.stack([low_bits(minima(s)) for s in sets])
    every = np.concatenate(sets)
    begin = np.cumsum(size) - size
    waiting = np.ones(len(ids), bool)
    out: list[tuple[int, int]] = []
    for start in range(len(ids)):
        queue = [start] if waiting[start] else []
        waiting[start] = False
        while queue:
            i = queue.pop()
            near = np.flatnonzero(waiting)
            # sets of very different size cannot be alike
            near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
            near = near[estimates(packed[i], packed[near]) >= percent / 100 - SLACK]
            for j in near.tolist():
                other = every[begin[j]:begin[j] + size[j]]
                at = np.minimum(np.searchsorted(sets[i], other), size[i] - 1)
                common = int((sets[i][at] == other).sum())
                if 100 * common >= percent * (size[i] + size[j] - common):
                    out.append((int(ids[i]), int(ids[j])))
                    waiting[j] = False
                    queue.append(j)
    return pa.table([pa.array([a for a, _ in out], pa.int64()), pa.array([b for _, b in out], pa.int64())],
                    names=["a", "b"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` or more of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that a chain of
    similar texts reaches) and kept (the document is that one).  Texts without
    words stand alone.  A document without an id stands alone too, with a null
    component, and is kept.  Rows that share an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = saved(docs.mapInArrow(lambda b: describe(b, width),
                                  "doc_id long, n_shingles long, digest binary, bands array<long>"),
                  "shingle-sets")
    full = found.where("n_shingles > 0 and doc_id is not null")
    # one document stands for all with the same set
    sets = saved(full.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    twins = full.select("doc_id", "digest").join(sets, "digest").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    twins = saved(twins.where("a <> b"), "equal-sets")
    alone = full.join(twins.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_anti")
    keys = alone.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    hoods = components(keys.join(shared.select("band", "a"), "band").where("a <> doc_id")
                       .select("a", F.col("doc_id").alias("b")))
    hoods = saved(hoods, "neighbourhoods")
    # each block meets every other block of its neighbourhood
    cuts = hoods.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    own = F.pmod(F.xxhash64("id"), F.col("cuts"))
    met = hoods.join(cuts, "component").select("id", "component", "cuts", own.alias("own"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    met = met.where("cuts = 1 or own <> other").select(
        F.col("id").alias("doc_id"), "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    # met grows with the documents: sorting both sides works alike at every size
    blocks = docs.join(met.hint("merge"), "doc_id").groupBy("component", "one", "two")
    links = blocks.applyInArrow(lambda t: links_in(t, width, percent), "a long, b long")
    groups = components(links.union(twins)).select(F.col("id").alias("doc_id"), "component")
    out = found.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
