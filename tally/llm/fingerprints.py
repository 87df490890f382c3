"""Document fingerprints by I-Match, with randomised lexicons.

The lexicon holds the terms that are neither common nor rare: those whose
inverse document frequency lies in a band.  A document keeps its distinct lexicon
terms in order, and each of several random subsets of the lexicon yields a hash
of the terms it shares with the document.  Subsets come in several sizes, so that
short and long documents both meet some with a few terms.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Terms are numbered by hash.  As all documents share these numbers, the mean
# document frequency of a number is at most a document's terms over their count,
# far below the band at any size of the corpus.
TERMS = 1 << 22
WORDS_OF_BITS = TERMS // 64
SUBSETS = 20
# A subset keeps the terms whose hash has none of its bits: one term in 2, 8, 32, 128 or 512.
BITS = (1, 3, 5, 7, 9)
CHOSEN = [random.Random(seed).sample(range(64), max(BITS)) for seed in range(SUBSETS)]
# A document with fewer lexicon terms uses all its terms.
FEWEST = 3
EMPTY = 42


def terms(text: Column) -> Column:
    """Distinct hashes of a text's terms: runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", common: float = 0.02, rare: float = 0.0002) -> Column:
    """The terms found in more than a share ``rare`` and at most a share ``common``
    of ``docs``, and in two of them at least: a constant array of bits, half a
    megabyte for any corpus."""
    n = docs.count()
    numbers = F.array_distinct(F.transform(terms(F.col(text)), lambda t: t.bitwiseAND(TERMS - 1).cast("int")))
    counts = docs.select(F.explode(numbers).alias("term")).groupBy("term").count()
    inside = counts.where((F.col("count") >= max(2, rare * n)) & (F.col("count") <= max(2, common * n)))
    place = F.lit(1).cast("long")
    bits = inside.groupBy(F.shiftright("term", 6).cast("long").alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", place, F.col("term").bitwiseAND(63))).alias("bits"))
    rows = docs.sparkSession.range(WORDS_OF_BITS).join(bits, "id", "left").select(
        F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("row"))
    bits = F.transform(F.array_sort(F.collect_list("row")), lambda r: r.bits.cast("string"))
    return F.split(F.lit(rows.agg(F.array_join(bits, ",")).first()[0]), ",").cast("array<bigint>")


def masks(bits: int) -> Column:
    """The first ``bits`` chosen bits of each subset, as an array of 64-bit integers."""
    found = [sum(1 << b for b in chosen[:bits]) for chosen in CHOSEN]
    return F.array(*(F.lit(m - (m >> 63 << 64)).cast("long") for m in found))


def without(found: Column, mask: Column) -> Column:
    """Terms of an array whose hash has no bit of ``mask``."""
    return F.filter(found, lambda t: t.bitwiseAND(mask) == 0)


def with_fingerprint(df: DataFrame, text: Column, known: Column, name: str) -> DataFrame:
    """Add column ``name``: the hash of a text's terms in each subset of the lexicon, as integers."""
    def listed(term: Column) -> Column:
        word = F.get(known, F.shiftright(term.bitwiseAND(TERMS - 1), 6).cast("int"))
        return F.call_function("shiftright", word, term.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1

    df = df.withColumn("_all", terms(F.coalesce(text, F.lit(""))))
    df = df.withColumn("_some", F.filter("_all", listed))
    df = df.withColumn("_some", F.sort_array(F.when(F.size("_some") >= FEWEST, F.col("_some")).otherwise(F.col("_all"))))
    df = df.withColumn("_left", F.transform(masks(BITS[0]), lambda mask: without(F.col("_some"), mask)))
    hashes = []
    for i, bits in enumerate(BITS):
        if i:
            df = df.withColumn("_left", F.zip_with("_left", masks(bits), without))
        df = df.withColumn(f"_hash{i}", F.transform("_left", lambda found: F.hash(found)))
        hashes.append(f"_hash{i}")
    return df.withColumn(name, F.concat(*hashes)).drop("_all", "_some", "_left", *hashes)


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among those of subsets that hold a term of either text.

    It is 1 for equal fingerprints, also for those of texts without any term.
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x == y) & (x != EMPTY)), lambda z: z))
    full = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != EMPTY) | (y != EMPTY)), lambda z: z))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(same / F.greatest(full, F.lit(1)))


def printed(fingerprint: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, add: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) the ``columns`` of the next, by descending doc_id.

    They come in ``next_`` columns; after the last row comes the first.  Equal ids
    follow each other in order of a hash of their text, and null ids come last.
    ``add`` computes columns once rows lie in order.  Rows are dealt into ranges of
    ids, and the first row of each range also stands at the end of the one before.
    """
    spark = docs.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn("_h", F.xxhash64("text")).withColumn(
        "_at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    cuts = rows.where("doc_id is not null").approxQuantile("_at", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(rows).drop("_at")
    # windows over a double would shuffle the rows again
    rows = rows.withColumn("_range", F.col("_range").cast("int"))
    names = ["doc_id", "_h", "text"]
    heads = rows.groupBy("_range").agg(F.max(F.struct("doc_id", "_h")).alias("head"))
    # one row for each range, so these fit in one task
    order = Window.orderBy("_range")
    below = F.coalesce(F.lead("_range").over(order), F.first("_range").over(Window.partitionBy()))
    # the first row of a range ends the range of higher ids; that of the highest ends the lowest
    found = heads.select(F.col("head.doc_id").alias("_id"), F.col("head._h").alias("_hash"), below.alias("_to"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash"))
    # there are no more guests than ranges, so they can be sent to all tasks
    guests = (rows.join(F.broadcast(found), same).select(*names, F.col("_to").alias("_range"))
              .dropDuplicates(["_range"]).withColumn("_guest", F.lit(1)))
    whole = rows.withColumn("_guest", F.lit(0)).unionByName(guests.select(*names, "_range", "_guest"), True)
    placed = add(whole.repartition("_range"))
    after = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), F.desc("_h"))
    return (placed.withColumns({f"next_{c}": F.lead(c).over(after) for c in columns})
            .where("_guest = 0").drop("_guest", "_range", "_h"))
