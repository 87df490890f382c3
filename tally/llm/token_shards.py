"""Token-id files compressed by a grammar of pairs, with random access.

Documents are laid out in order of their id and cut into shards.  In each shard,
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again.  A shard stores its rules, how many ids each rule expands to, and the
remaining symbols; so any stretch of ids is found by adding up lengths and
expanding only what covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.tokens import END, text_encoder

SHARD_IDS = 1 << 20
# Symbols fit in 16 bits; the last one parts documents and is never in a pair.
PART = (1 << 16) - 1
LEAST_COUNT = 8
SHARD = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("first_rule", pa.int32()),
    ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])
SHARD_DDL = ("part int, shard int, doc_ids array<bigint>, lengths array<bigint>, first_rule int, "
             "rules binary, rule_lengths binary, symbols binary")


def places(pairs: np.ndarray) -> np.ndarray:
    """Where a pair stands in tables of 2^20 places; a few pairs share one."""
    return (pairs * np.uint32(0x9E3779B1) >> np.uint32(12)).astype(np.intp)


def leftmost(hit: np.ndarray) -> np.ndarray:
    """Which of the ascending positions stay if, from the left, one goes that directly follows another that stays."""
    stays = np.ones(len(hit), bool)
    close = np.flatnonzero(hit[1:] - hit[:-1] == 1)
    starts = np.flatnonzero(np.diff(close, prepend=-2) != 1)
    steps = close - np.repeat(close[starts], np.diff(starts, append=len(close)))
    stays[close[steps % 2 == 0] + 1] = False
    return stays


def compress(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs of 16-bit symbols; returns the symbols left and the rules (n, 2).

    Rule i makes symbol ``first_rule + i``.  Where chosen pairs overlap, the
    leftmost of them is replaced.  Passes go on until no pair is frequent or no
    symbol is free.  Only pairs with a symbol of the pass before can have become
    frequent, so later passes count those, and frequent ones that had to wait.
    """
    rules = [np.zeros((0, 2), np.uint16)]
    free, newest = first_rule, 0
    waiting = np.zeros(1 << 20, bool)
    while free < PART:
        pairs = symbols[:-1].astype(np.uint32) << 16 | symbols[1:]
        place = places(pairs)
        new = symbols >= newest
        at = np.flatnonzero(waiting[place] | new[:-1] | new[1:])
        pairs, place = pairs[at], place[at]
        some = np.flatnonzero((np.bincount(place, minlength=1 << 20) >= LEAST_COUNT)[place])
        some = some[(pairs[some] < PART << 16) & (pairs[some] & PART != PART)]
        at, pairs, place = at[some], pairs[some], place[some]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.diff(ordered, prepend=PART, append=PART))  # no pair here is 0 and the last symbol
        count = np.diff(edges)
        often = np.flatnonzero(count >= LEAST_COUNT)
        kind = ordered[edges[often[np.argsort(-count[often], kind="stable")]]]
        if len(kind) == 0:
            break
        # part of the free symbols are left for pairs of new symbols
        chosen = kind[:-(-(PART - free) * 5 // 8)]
        waiting[:] = False
        waiting[places(kind[len(chosen):])] = True
        # of chosen pairs that share a place one is replaced now, the others wait
        slot = np.zeros(1 << 20, np.int32)
        slot[places(chosen)] = np.arange(len(chosen))
        owner = slot[places(chosen)] == np.arange(len(chosen))
        waiting[places(chosen[~owner])] = True
        chosen = chosen[owner]
        slot[places(chosen)] = np.arange(len(chosen))
        rule = slot[place]
        fits = np.flatnonzero(chosen[rule] == pairs)
        hit, rule = at[fits], rule[fits]
        stays = leftmost(hit)
        symbols = symbols.copy()
        symbols[hit[stays]] = free + rule[stays]
        kept = np.ones(len(symbols), bool)
        kept[hit[stays] + 1] = False
        symbols = symbols[kept]
        rules.append(np.stack([chosen >> 16, chosen & PART], axis=1).astype(np.uint16))
        newest, free = free, free + len(chosen)
    return symbols, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to."""
    size = [1] * first_rule
    for a, b in rules.tolist():
        size.append(size[a] + size[b])
    return np.array(size[first_rule:], "<u4")


class Shard:
    """Random access to the ids of one stored shard."""

    def __init__(self, row: dict):
        first = row["first_rule"]
        rules = np.frombuffer(row["rules"], "<u2").reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], "<u2")
        self.symbols = self.symbols[self.symbols != PART]
        size = np.ones(PART, np.int64)
        size[first:first + len(rules)] = np.frombuffer(row["rule_lengths"], "<u4")
        expanded = [np.arange(first, dtype="<u4")]
        known: list[bytes] = [x.tobytes() for x in np.arange(first, dtype="<u4")]
        for a, b in rules.tolist():
            known.append(known[a] + known[b])
        expanded.append(np.frombuffer(b"".join(known[first:]), "<u4"))
        self.pool = np.concatenate(expanded)
        self.begin, self.size = np.cumsum(size) - size, size
        self.ends = np.cumsum(size[self.symbols])

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start`` of the shard."""
        a = int(np.searchsorted(self.ends, start, "right"))
        b = int(np.searchsorted(self.ends, start + length, "left")) + 1
        symbols = self.symbols[a:b]
        size = self.size[symbols]
        ends = np.cumsum(size)
        places = np.repeat(self.begin[symbols] - (ends - size), size) + np.arange(size.sum())
        skip = start - (int(self.ends[a - 1]) if a else 0)
        return self.pool[places[skip:skip + length]]


def shards_of(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Encode ordered documents and close a shard whenever it has enough ids."""
    coder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
    first_rule = 1 + max(coder.any.tokenizer.get_vocab().values())
    if first_rule > PART:
        raise ValueError(f"token ids up to {first_rule - 1} don't fit the 16 bits of a symbol")
    number, filled = 0, 0
    ids: list[int | None] = []
    parts: list[bytes] = []

    def close() -> pa.RecordBatch:
        gap = np.array([PART], "<u2")
        flat = np.concatenate([x for p in parts for x in (np.frombuffer(p, "<u4").astype("<u2"), gap)])
        symbols, rules = compress(flat, first_rule)
        row = {"part": part, "shard": number, "doc_ids": ids, "lengths": [len(p) // 4 for p in parts],
               "first_rule": first_rule, "rules": rules.astype("<u2").tobytes(),
               "rule_lengths": rule_lengths(rules, first_rule).tobytes(),
               "symbols": symbols.astype("<u2").tobytes()}
        return pa.RecordBatch.from_pylist([row], SHARD)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            parts.append(coder.encode(text.as_py() or "") + END)
            filled += len(parts[-1]) // 4
            if filled >= SHARD_IDS:
                yield close()
                number, filled, ids, parts = number + 1, 0, [], []
    if parts:
        yield close()


def write_shards(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``, in ascending order of doc_id.

    Each document ends with id 0; a null text is empty.  Rows that share an id
    stand together, in order of a hash of their text, and null ids come first.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("h"))
    rows = rows.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h")
    (rows.select("doc_id", "text").mapInArrow(lambda b: shards_of(b, tokenizer_file), SHARD_DDL)
     .write.parquet(path))


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard, at = Shard(row), np.cumsum([0, *row["lengths"]])
            ids = shard.read(0, int(at[-1])).tobytes()
            cut = [ids[4 * a:4 * b] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(at[:-1] + row["start"]), pa.array(cut, pa.binary())],
                names=["doc_id", "start", "ids"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shards at ``path``: doc_id, start (ids of all documents before it), ids."""
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    n = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = shards.select("part", "shard", n.alias("n"))
    # one row for each writing task, so this order fits in one task
    parts = sizes.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n")
    starts = (sizes.withColumn("inside", inside).join(parts, "part")
              .select("part", "shard", (F.col("before") + F.col("inside")).alias("start")))
    return shards.join(starts, ["part", "shard"]).mapInArrow(
        documents_of, "doc_id long, start long, ids binary")
