"""Words of whole texts as arrays of 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import functools
import re

import numpy as np

# An odd factor, so that it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = re.compile(rb"[\t-\r ]")
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Bytes of a text that are worked on at once; a longer word is taken whole.
PART = 1 << 20


@functools.lru_cache(maxsize=64)
def table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from tables of a few sizes."""
    return table(base, 1 << max(10, (n - 1).bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that their order is as good as random."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on where so many follow."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed(words) * powers(BASE, len(words)), out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * powers(INVERSE, n))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:len(values) - step], values[step:])
        span += step
    return values


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a text; words are parted by ASCII white space."""
    if len(text) > PART and (gap := SPACE.search(text, PART)):
        at, found = 0, []
        while at < len(text):
            gap = SPACE.search(text, at + PART)
            end = gap.end() if gap else len(text)
            start, stop, value = words_in(text[at:end])
            found.append((start + at, stop + at, value))
            at = end
        return tuple(map(np.concatenate, zip(*found, strict=True)))
    return words_in(text)


def words_in(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[letters], prepend=True, append=True))
    start, end = edges[0::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(LETTERS[letters] * powers(BASE, len(letters)), out=sums[1:])
    return start, end, mixed((sums[end] - sums[start]) * powers(INVERSE, len(letters) + 1)[start])
