"""Best-fit packing of documents into training sequences under several limits.

A sequence has room for so many tokens, documents and units of attention cost
(the squares of the documents' lengths).  The longest piece goes first, each to
the open sequence that suits it best among those where it keeps every limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.shared import saved
from tally.llm.tokens import END, text_encoder

GROUP = 8192
# Texts or pieces that pass between Python and Spark at a time.
TEXTS = 256


@dataclass(frozen=True)
class Room:
    """Limits of one sequence.  ``weights`` are those of the three limits in the choice.

    By default documents and attention cost never bind before the tokens do.
    With ``rule`` "norm" a piece goes where the least room is left behind it; with
    "dot" it goes where its needs and the room point the same way.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A piece that breaks a limit on its own gets a sequence of its own.
    """
    full = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights)
    left = np.empty((len(lengths), 3))
    live = np.empty(0, np.int64)
    bins, offsets, used = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[live] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            if room.rule == "dot":
                worth = (left[live[fits]] / full * (need / full)) @ weights
                k = fits[np.argmax(worth)]
            else:
                k = fits[np.argmin((rest[fits] / full) ** 2 @ weights)]
            at = live[k]
            offsets[i] = room.tokens - left[at, 0]
            left[at] = rest[k]
        else:
            at, used = used, used + 1
            left[at] = full - need
            live = np.append(live, at)
            k = len(live) - 1
        bins[i] = at
        if (left[at] < 1).any():
            live = np.delete(live, k)
    return bins, offsets


def pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, longest: int) -> Iterator[pa.RecordBatch]:
    """Token ids of texts with id 0 at the end, in pieces of ``longest`` ids.

    Only the first piece of a text may be shorter.  A null text has id 0 alone.
    """
    coder = text_encoder(tokenizer_file)
    for batch in batches:
        # a few texts at a time, so that their ids never fill the memory together
        for part in (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)):
            rows, numbers, starts, lengths, cut = [], [], [], [], []
            for row, t in enumerate(part["text"]):
                ids = coder.encode(t.as_py() or "") + END
                first = len(ids) % (4 * longest)
                for k, a in enumerate([*([0] if first else []), *range(first, len(ids), 4 * longest)]):
                    piece = ids[a:a + 4 * longest] if a or not first else ids[:first]
                    rows.append(row)
                    numbers.append(k)
                    starts.append(a // 4)
                    lengths.append(len(piece) // 4)
                    cut.append(piece)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(cut, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])


def pack(items: DataFrame, room: Room = Room()) -> DataFrame:
    """Add sequence_id and offset to ``items``, which has an integer column ``length``.

    Items are dealt into groups of about 8192, and each group fills sequences of
    its own.  A null or negative length counts as 0.  Columns named sequence_id,
    offset or packing_group are replaced.
    """
    items = items.drop("sequence_id", "offset").withColumn("packing_group", F.monotonically_increasing_id())
    items = saved(items, "packing-items", "zstd")  # fixes the numbers, which deal out equal rows too
    groups = -(-max(items.count(), 1) // GROUP)
    key = F.pmod(F.xxhash64("packing_group"), F.lit(groups))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        lengths = np.array([max(0, n or 0) for n in table["length"].to_pylist()], np.int64)
        bins, offsets = best_fit(lengths, room)
        group = np.asarray(table["packing_group"])
        out = table.drop_columns("packing_group").append_column("sequence_id", pa.array(group * (1 << 32) + bins))
        yield from out.append_column("offset", pa.array(offsets)).to_batches(max_chunksize=TEXTS)

    fields = ", ".join(f"`{n}` {t}" for n, t in items.dtypes if n != "packing_group")
    return (items.withColumn("packing_group", key).groupBy("packing_group")
            .applyInArrow(fill, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, room: Room = Room()) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row a piece, with its token ids and its place.

    Returns doc_id, piece (from 0), start (ids of the document before it), length,
    ids (little-endian, 32 bits each), sequence_id and offset.  The pieces of a
    sequence in order of their offsets are its tokens.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return pack(docs.select("doc_id", "text").mapInArrow(
        lambda b: pieces(b, tokenizer_file, room.tokens),
        f"doc_id {kind}, piece int, start long, length long, ids binary"), room)
