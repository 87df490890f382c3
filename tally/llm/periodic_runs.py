"""Periodic runs: stretches of a text in which the same few words come again and again.

The search works by octaves of periods.  For periods from P to 2P - 1 a text is
laid out in overlapping tiles, one around every 2P-th word.  Each tile is solved
on its own: Z-values at its boundary word say, for every period of the octave,
how far the words ahead and behind equal those one period later.  A tile sees
only a piece of a long run, so the pieces are dealt out by document and period
and stitched together there.

The hashes of words and of stretches of words have 64 bits, so two different
stretches count as equal about once in 10^19 comparisons.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tally.llm.shared import saved
from tally.llm.words import BASE, mixed, powers, words_of

# A run repeats its period at least so often and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
# Bytes of texts that are searched together.
TOGETHER = 4 << 20
# Pieces of one period that meet within so many tiles are joined where they are found.
STRIP = 1024
PIECE = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
PIECES = "array<struct<period: bigint, start: bigint, length: bigint>>"
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


@functools.lru_cache(maxsize=24)
def least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of each number below ``n``."""
    out = np.arange(n)
    for p in range(2, int(n ** 0.5) + 1):
        if out[p] == p:
            out[p * p::p] = np.minimum(out[p * p::p], p)
    return out


def same(sums: np.ndarray, at: np.ndarray, shift: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Whether ``length`` words from ``at`` on equal those ``shift`` words later."""
    here, later = sums[at + length] - sums[at], sums[at + shift + length] - sums[at + shift]
    return here * powers(BASE, int(shift.max(initial=0)) + 1)[shift] == later


def z_values(sums: np.ndarray, at: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on equal those ``shift`` later, at most ``most``.

    With ``step`` -1 the words before ``at`` are counted instead, backwards.
    """
    found = np.zeros(len(at), np.int64)
    size = 1 << int(most.max(initial=0)).bit_length()
    while size:
        longer = found + size
        ok = np.flatnonzero(longer <= most)
        start = at[ok] + (found[ok] if step > 0 else -longer[ok])
        ok = ok[same(sums, start, shift[ok], size)]
        found[ok] += size
        size >>= 1
    return found


def pieces_in(sums: np.ndarray, p: int) -> np.ndarray:
    """Pieces of runs with a smallest period of p to 2p - 1: rows of period, first word, equal words.

    ``sums`` are the running sums of the word hashes.  A piece counts the words
    that equal the one a period later.  Every run is covered by its pieces, and
    pieces of one run overlap.
    """
    tiles = (len(sums) - 1) // (2 * p) - 1
    ahead = (sums[p:] - sums[:-p])[:max(0, tiles) * 2 * p].reshape(-1, 2 * p)
    tile, period = np.nonzero(ahead[:, :1] * powers(BASE, 2 * p)[p:] == ahead[:, p:])
    at, period = tile * 2 * p, period + p
    after = z_values(sums, at, period, np.minimum(6 * p, len(sums) - 1 - at - period), 1)
    before = z_values(sums, at, period, np.minimum(2 * p, at), -1)
    long = np.flatnonzero(after + before >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period)
    tile, period, start, end = tile[long], period[long], (at - before)[long], (at + after)[long]
    # a stretch whose period is made of equal parts has a smaller period
    left, own = period.copy(), np.ones(len(period), bool)
    while (some := np.flatnonzero(left > 1)).size:
        factor = least_factors(2 * p)[left[some]]
        part = period[some] // factor
        own[some] &= ~same(sums, start[some], part, period[some])
        left[some] //= factor
    tile, period, start, end = tile[own], period[own], start[own], end[own]
    order = np.lexsort((start, tile // STRIP, period))
    tile, period, start, end = tile[order], period[order], start[order], end[order]
    first = np.ones(len(order), bool)
    first[1:] = ((period[1:] != period[:-1]) | (tile[1:] // STRIP != tile[:-1] // STRIP) | (start[1:] > end[:-1]))
    at = np.flatnonzero(first)
    end = np.maximum.reduceat(end, at) if len(at) else end
    return np.stack([period[at], start[at], end - start[at]], axis=1)


def pieces_of(texts: list[bytes]) -> list[list[dict]]:
    """Pieces of the runs of each text, by period."""
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    start, _, words = words_of(b" ".join(texts))
    row = np.searchsorted(begins, start, "right") - 1
    counts = np.bincount(row, minlength=len(texts))
    longest = int(counts.max(initial=0))
    # a mark that occurs nowhere else parts the texts, and more of them follow the last one
    line = mixed(np.arange(len(words) + len(texts) + longest + 4, dtype=np.uint64) ^ np.uint64(BASE))
    line[np.arange(len(words)) + row] = words
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(mixed(line) * powers(BASE, len(line)), out=sums[1:])
    firsts = np.cumsum(counts + 1) - counts - 1
    out: list[list[dict]] = [[] for _ in texts]
    p = 1
    while LEAST_REPEATS * p <= longest:
        for period, at, length in pieces_in(sums, p).tolist():
            k = int(np.searchsorted(firsts, at, "right")) - 1
            out[k].append({"period": period, "start": at - int(firsts[k]), "length": length})
        p *= 2
    return out


def find_pieces(texts: pa.Array) -> pa.Array:
    found, some, size = [], [], 0
    for text in texts.cast(pa.binary()):
        some.append(text.as_py() or b"")
        size += len(some[-1])
        if size >= TOGETHER:
            found += pieces_of(some)
            some, size = [], 0
    return pa.array(found + (pieces_of(some) if some else []), pa.list_(PIECE))


def without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.cast(pa.binary()), runs, strict=True):
        words = (text.as_py() or b"").split()
        if len(found):
            keep = np.ones(len(words), bool)
            for run in found.as_py():
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        out.append(b" ".join(words))
    return pa.array(out, pa.binary()).cast(pa.string())


def stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs of each ``row`` from its pieces (row, period, start, length): row, runs."""
    along = Window.partitionBy("row", "period").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    reached = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("fresh", F.when(F.col("start") <= reached, 0).otherwise(1))
    marked = marked.withColumn("run", F.sum("fresh").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    whole = marked.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max(end).alias("end"))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
    return whole.groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, which has a column ``text``.

    Words are parted by ASCII white space and numbered from 0.  A run is a stretch
    of words with smallest period p that repeats at least 4 times and has at least
    6 words, and that no neighbouring word extends.  ``runs`` lists start, period
    and length, in order of start and period.  ``collapsed`` is the text with only
    the first p words of each run, joined by single spaces.

    Every row is kept, equal ones and those without an id too.  A null or empty text
    has no runs and collapses to an empty one.  Other columns stay as they are; two
    named runs or collapsed are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    found = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              arrow_udf(find_pieces, PIECES)("text").alias("pieces")), "runs-by-tile")
    pieces = found.select("row", F.inline("pieces"))
    plain = found.where("size(pieces) = 0").select("doc", F.array().cast(RUNS).alias("runs"))
    both = found.where("size(pieces) > 0").join(stitched(pieces), "row").select("doc", "runs").union(plain)
    collapsed = arrow_udf(without_repeats, "string")("doc.text", "runs")
    return both.select("doc.*", "runs", collapsed.alias("collapsed"))
