"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The tree's leaves hold the merge rank of each pair of neighbours and its inner
nodes the smallest rank below them, the leftmost of equals.  So the root names
the next merge, and a merge updates three leaves in logarithmic time.  Words
that come again are taken from a bounded cache, so the tree works once for each
of them, and a text without any space is only one long word.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tally.llm.tokens import SIGNS, byte_letters

# Words, and runs of letters in them, whose ids a worker keeps.
KEPT = 400_000
NO_PAIR = 1 << 62
# Bytes of the longest word that is merged together with others.
WIDEST = 64


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours by rank, leftmost first, until no pair has a rank.

    ``ranks`` maps a pair to its rank and the symbol that replaces it.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    tree = [NO_PAIR] * (2 * size)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(i: int) -> int:
        found = ranks.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return found[0] * n + i if found else NO_PAIR

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            i >>= 1
            value = min(tree[2 * i], tree[2 * i + 1])
            if tree[i] == value:
                return
            tree[i] = value

    for i in range(n - 1):
        tree[size + i] = leaf(i)
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    while tree[1] < NO_PAIR:
        i = tree[1] % n
        j = after[i]
        symbols[i] = ranks[symbols[i], symbols[j]][1]
        symbols[j] = -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        if j < n - 1:
            put(j, NO_PAIR)
        if i < n - 1:
            put(i, leaf(i))
        if before[i] >= 0:
            put(before[i], leaf(before[i]))
    return [s for s in symbols if s >= 0]


def merge_many(symbols: np.ndarray, keys: np.ndarray, ranks: np.ndarray, made: np.ndarray) -> np.ndarray:
    """Merge each row of ``symbols`` as :func:`merge_pairs` does, one tree a row, all rows at once.

    Rows end in -1 where words are shorter.  ``keys`` are the pairs that merge, in
    order and as one number each, with their ``ranks``; rank r makes ``made[r]``.
    Merged places hold -1 in the result.
    """
    n, width = symbols.shape
    size = 1 << max(0, width - 2).bit_length()
    # one more place at the end of each row stands for "no neighbour"
    flat = np.full((n, width + 1), -1, np.int64)
    flat[:, :width] = symbols
    flat = flat.ravel()
    after = np.tile(np.minimum(np.arange(1, width + 2), width), n)
    before = np.tile(np.append(np.arange(-1, width - 1), width), n)

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[at] == pair) & (left >= 0) & (right >= 0), ranks[at] * width + place, NO_PAIR)

    tree = np.full((n, 2 * size), NO_PAIR)
    grid = flat.reshape(n, width + 1)
    tree[:, size:size + width - 1] = leaf(grid[:, :width - 1], grid[:, 1:width], np.arange(width - 1))
    for i in range(size - 1, 0, -1):
        tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
    tree = tree.ravel()
    rows = np.arange(n)
    while True:
        root = tree[rows * 2 * size + 1]
        rows, root = rows[root < NO_PAIR], root[root < NO_PAIR]
        if not len(rows):
            return grid[:, :width]
        base, top = rows * (width + 1), rows * 2 * size
        i = root % width
        j = after[base + i]
        k, h = after[base + j], before[base + i]
        flat[base + i], flat[base + j] = made[root // width], -1
        after[base + i] = k
        before[base + k] = i
        first = h < 0
        nodes = np.stack([j, i, np.where(first, i, h)])
        own = leaf(flat[base + i], flat[base + k], i)
        values = np.stack([np.full(len(rows), NO_PAIR), own,
                           np.where(first, own, leaf(flat[base + h], flat[base + i], h))])
        # the last symbol of a full row has no leaf
        nodes = np.where(nodes < width - 1, nodes, i) + size
        values[0] = np.where(j < width - 1, NO_PAIR, own)
        tree[top + nodes] = values
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[top + nodes] = np.minimum(tree[top + 2 * nodes], tree[top + 2 * nodes + 1])


class Encoder(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers.

    Reads the vocabulary, merges, normaliser and pre-tokeniser of a tokenizer
    file.  It suits files with byte letters whose pre-tokeniser drops white space
    and keeps runs of letters whole: a text's ids are those of its words one
    after another.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, tokenizer = spec["model"], Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(f"({re.escape(t)})" for t in self.added) or r"(?!)")
        self.ranks = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[a], self.vocabulary[b]] = rank, self.vocabulary[a + b]
        pairs = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        ranks, made = np.array(list(self.ranks.values()), np.int64).T
        order = np.argsort(pairs)
        self.tables = pairs[order], ranks[order], np.zeros(len(model["merges"]), np.int64)
        self.tables[2][ranks] = made
        letters = byte_letters()
        self.inner, self.last = (np.array([self.vocabulary[letters[b] + end] for b in range(256)])
                                 for end in ("", self.suffix))
        self.tokens = [""] * (max([*self.vocabulary.values(), *self.added.values()]) + 1)
        for token, i in (self.vocabulary | self.added).items():
            self.tokens[i] = token
        self.pieces: dict[str, list[int]] = {}
        self.fresh: dict[str, bytes] = {}

    def learn(self, texts: list[str]) -> None:
        """Encode all new words of ``texts`` that are runs of letters, many at a time."""
        words: set[str] = set()
        for text in texts:
            words.update(text.replace("\n", " ").split(" "))
        words = {w.rstrip(SIGNS) for w in words if w not in self}
        known = [w for w in words if w.isalpha() and w not in self]
        plain = self.normalize(" ".join(known)).split(" ")
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word, letters in zip(known, plain, strict=True) if known else ():
            if letters.isalpha() and len(raw := letters.encode()) <= WIDEST:
                by_width.setdefault(max(4, -(-len(raw) // 4) * 4), []).append((word, raw))
        self.fresh = {}
        for width, group in by_width.items():
            sizes = np.array([len(raw) for _, raw in group])
            raw = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in group), np.uint8).reshape(-1, width)
            symbols = np.where(np.arange(width) < sizes[:, None], self.inner[raw], -1)
            rows = np.arange(len(group))
            symbols[rows, sizes - 1] = self.last[raw[rows, sizes - 1]]
            merged = merge_many(symbols, *self.tables)
            ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
            ids = merged[merged >= 0].astype("<u4").tobytes()
            self.fresh.update((word, ids[a:b]) for (word, _), a, b in zip(group, [0, *ends[:-1]], ends, strict=True))
        if len(self) < KEPT:  # words seen first are the frequent ones
            self.update(self.fresh)

    def piece(self, letters: str) -> list[int]:
        found = self.pieces.get(letters)
        if found is None:
            symbols = [*letters[:-1], letters[-1] + self.suffix]
            found = merge_pairs([self.vocabulary[s] for s in symbols], self.ranks)
            if len(self.pieces) < KEPT:
                self.pieces[letters] = found
        return found

    def pieces_of(self, word: str) -> bytes:
        ids: list[int] = []
        for part in filter(None, self.special.split(word)):
            if part in self.added:
                ids.append(self.added[part])
            else:
                for letters, _ in self.split(self.normalize(part)):
                    ids += self.piece(letters)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        value = self.fresh.get(word)
        if value is None:
            core = word.rstrip(SIGNS)
            # some letters become a letter and a mark, which joins the signs after it
            if core != word and core.isalpha() and (core.isascii() or self.normalize(core).isalpha()):
                value = self[core] + self[word[len(core):]]
            else:
                value = self.pieces_of(word)
            if len(self) < KEPT:
                self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text column: binary, four little-endian bytes for each id.

    A null text gives an empty value.  ``tokenizer_file`` must be readable on
    every executor.
    """
    @arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        coder, values = encoder(tokenizer_file), [t or "" for t in texts.to_pylist()]
        coder.learn(values)
        return pa.array([coder.encode(t) for t in values], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Text of a column of token ids: their tokens, joined by spaces. Null gives an empty text."""
    @arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        coder = encoder(tokenizer_file)
        return pa.array([coder.decode(v.as_py() or b"") for v in values], pa.string())

    return texts(ids)
