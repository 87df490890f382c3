"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Windows that follow each other
and share their smallest word run (the minimiser) are kept together as one
packed string of words.  Equal windows have equal minimisers, so the string goes
to the bucket of its minimiser, where sorting finds the windows that occur again.

Some minimisers are very frequent: they stand in copied texts or stock phrases.
Their windows are counted one by one instead, with partial sums before the
shuffle, so no bucket grows with the largest group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tally.llm.shared import saved
from tally.llm.words import mixed, runs, smallest, words_of

# Words of a minimiser.
RUN = 4
# Packed strings that a bucket should hold, and how often a minimiser may occur in buckets.
BUCKET = 50_000
FREQUENT = 2_000
PACKED = "bucket long, strings int, data binary"
PLACE = np.dtype([("doc_id", "<i8"), ("check", "<u4"), ("start", "<i4"), ("windows", "<i4")])


def strings_of(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each packed string of a text."""
    least = smallest(runs(words, RUN), window - RUN + 1) if len(words) >= window else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    return least[first], first, np.diff(first, append=len(least))


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    for doc_id, check, text in zip(batch["doc_id"].to_pylist(), batch["check"].to_pylist(), batch["text"], strict=True):
        yield doc_id, check, (text.as_py() or "").encode()


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are among ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def numbers(array: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array(array.astype(kind.to_pandas_dtype(), copy=False), kind)


def minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How often each minimiser begins a packed string, batch by batch."""
    for batch in batches:
        found = [strings_of(words_of(text)[2], window)[0] for _, _, text in texts_of(batch)]
        value, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], names=["minimiser", "n"])


def packed(batches: Iterator[pa.RecordBatch], window: int, frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed strings of each batch, put together by bucket and compressed."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        places, keys, strings = [], [], []
        for doc_id, check, text in texts_of(batch):
            begin, end, words = words_of(text)
            key, first, n = strings_of(words, window)
            rare = ~member(key, frequent)
            key, first, n = key[rare], first[rare], n[rare]
            place = np.zeros(len(key), PLACE)
            place["doc_id"], place["check"], place["start"], place["windows"] = doc_id, check, first, n
            places.append(place)
            keys.append(key)
            strings += [text[a:b] for a, b in zip(begin[first].tolist(), end[first + n + window - 2].tolist(), strict=True)]
        if not strings:
            continue
        bucket = (mixed(np.concatenate(keys)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place, bucket = np.concatenate(places)[order], bucket[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            words = b" ".join([strings[i] for i in order[a:b].tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket[a]]), pa.array([b - a], pa.int32()),
                 pa.array([squeeze(place[a:b].tobytes() + words)], pa.binary())],
                names=["bucket", "strings", "data"])


def repeats_in(table: pa.Table, window: int) -> pa.Table:
    """Stretches of words that repeated windows of one bucket cover."""
    expand = zstandard.ZstdDecompressor().decompress
    places, texts = [], []
    for n, data in zip(table["strings"].to_pylist(), table["data"], strict=True):
        raw = expand(data.as_py())
        places.append(np.frombuffer(raw, PLACE, n))
        texts.append(words_of(raw[n * PLACE.itemsize:])[2])
    place, words = np.concatenate(places), np.concatenate(texts)
    count = place["windows"].astype(np.int64)
    string = np.repeat(np.arange(len(place)), count)
    inside = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
    at = np.arange(len(string)) + string * (window - 1)
    value = runs(words, window)[at]
    order = np.argsort(value, kind="stable")
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    a, b = at[order[same]], at[order[same + 1]]
    for k in range(window):  # equal hashes are no proof: compare the words
        alike = words[a + k] == words[b + k]
        same, a, b = same[alike], a[alike], b[alike]
    again = np.zeros(len(string), bool)
    again[order[same]] = again[order[same + 1]] = True
    hit = np.flatnonzero(again)
    joined = (np.diff(hit, prepend=-2) == 1) & (np.diff(string[hit], prepend=-1) == 0)
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(hit))[:len(first)] - 1
    row = place[string[hit[first]]]
    start = row["start"] + inside[hit[first]]
    end = row["start"] + inside[hit[last]] + window
    return pa.table([numbers(row["doc_id"], pa.int64()), numbers(row["check"], pa.int64()),
                     numbers(start, pa.int32()), numbers(end, pa.int32())], names=["doc_id", "check", "start", "end"])


def frequent_strings(batches: Iterator[pa.RecordBatch], window: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every string whose minimiser is frequent, as two hashes of each of its windows."""
    kind = pa.list_(pa.int64())
    for batch in batches:
        rows = []
        for doc_id, check, text in texts_of(batch):
            words = words_of(text)[2]
            key, first, n = strings_of(words, window)
            hot = member(key, frequent)
            if hot.any():
                one, two = (runs(words ^ np.uint64(salt), window).view(np.int64) for salt in (0, 1 << 40))
                rows += [(doc_id, check, a, one[a:a + k], two[a:a + k])
                         for a, k in zip(first[hot].tolist(), n[hot].tolist(), strict=True)]
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), kind, kind), strict=True)],
                names=["doc_id", "check", "start", "ones", "twos"])


def repeats_among(strings: DataFrame, window: int) -> DataFrame:
    """Stretches of words that repeated windows of frequent strings cover.

    Equal strings are counted first and looked at once, so copies cost no more
    than one row each, and windows are counted over different strings.
    """
    strings = saved(strings.withColumns({"one": F.xxhash64("ones"), "two": F.xxhash64("twos")}), "frequent-strings")
    kinds = strings.groupBy("one", "two").agg(
        F.count("*").alias("n"), F.first("ones").alias("ones"), F.first("twos").alias("twos"))
    each = saved(kinds.select("one", "two", "n", F.posexplode(F.arrays_zip("ones", "twos")).alias("at", "w")),
                 "frequent-windows")
    again = each.groupBy("w").agg(F.sum("n").alias("n")).where("n > 1").select("w")
    places = each.join(again, "w").groupBy("one", "two").agg(F.collect_list("at").alias("places"))
    return strings.select("doc_id", "check", "start", "one", "two").join(places, ["one", "two"]).select(
        "doc_id", "check", F.transform("places", lambda at: F.struct(
            (F.col("start") + at).alias("start"), (F.col("start") + at + window).alias("end"))).alias("stretches"))


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Stretches [start, end) of words that repeated windows cover, for (doc_id, check, text):
    rows of doc_id, check and an array of stretches."""
    spark = docs.sparkSession
    counts = docs.mapInArrow(lambda b: minimisers(b, window), "minimiser long, n long")
    counts = saved(counts.groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1"), "minimiser-counts")
    total, most = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    # so at most a million minimisers are frequent, however large the corpus is
    bound = max(FREQUENT, total // 1_000_000)
    frequent = np.array([r[0] for r in counts.where(F.col("n") > bound).select("minimiser").collect()]
                        if most > bound else [], np.int64).view(np.uint64)
    frequent.sort()
    known = spark.sparkContext.broadcast(frequent)
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET + 1)
    cold = (docs.mapInArrow(lambda b: packed(b, window, known.value, buckets), PACKED)
            .groupBy("bucket").applyInArrow(lambda t: repeats_in(t, window),
                                            "doc_id long, check long, start int, end int"))
    cold = cold.select("doc_id", "check", F.array(F.struct("start", "end")).alias("stretches"))
    if not len(frequent):
        return cold
    hot = docs.mapInArrow(lambda b: frequent_strings(b, window, known.value),
                          "doc_id long, check long, start int, ones array<long>, twos array<long>")
    return cold.union(repeats_among(hot, window))


def without(text: Column, stretches: Column) -> Column:
    """What is left of a text without stretches of its words: a struct of n_words,
    n_removed and text, the words left joined by one space."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    @arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def kept(texts: pa.Array, covers: pa.Array) -> pa.Array:
        out = []
        for text, cover in zip(texts, covers, strict=True):
            words = (text.as_py() or "").encode().split()
            left, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in cover.as_py() or ()):
                left += words[at:start]
                at = max(at, end)
            left += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(left), "text": b" ".join(left).decode()})
        return pa.array(out, kind)

    return kept(text, stretches)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``left`` (n_words, n_removed, text) to ``docs``, which has doc_id and text.

    Every word goes that is covered by a window of ``window`` words which also
    starts elsewhere, in the same text or another.  All copies go, the first
    included.  A null text has no words.  Rows may share an id; a row that is
    there twice repeats itself.  Further columns stay; one named ``left`` is replaced.
    """
    check = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    key = F.coalesce("doc_id", F.lit(-1)).cast("long")
    found = repeated_stretches(docs.select(key.alias("doc_id"), check.alias("check"), "text"), window)
    found = found.groupBy(F.col("doc_id").alias("_doc"), F.col("check").alias("_check")).agg(
        F.flatten(F.collect_list("stretches")).alias("_stretches"))
    both = docs.drop("left").join(found, (key == F.col("_doc")) & (check == F.col("_check")), "left")
    return both.withColumn("left", without(F.col("text"), F.col("_stretches"))).drop("_doc", "_check", "_stretches")
