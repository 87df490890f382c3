"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to rows of a
table of learned vectors.  A document is the average of the vectors of all that it
holds, and a softmax over a linear layer gives its label.  Vectors and layer are
trained together by stochastic gradient descent.

An average goes through a linear layer term by term.  So a trained model keeps one
number for each row of the table, its share in the log-odds, and scoring a text is
a mean of numbers that are looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tally.llm.samples import labelled_texts
from tally.llm.words import BASE, IS_SPACE, LETTERS, words_of

ROWS_BITS, SIZE = 17, 16
# Lengths, in bytes, of the character n-grams. They may begin or end with the space around a word.
GRAMS = (2, 3, 4)
# A word that follows itself counts as this instead of as the pair, so that repetition of any word looks alike.
AGAIN = np.uint64(0x5851F42D4C957F2D)
PART = 1 << 20


@dataclass(frozen=True)
class Model:
    """``shares``: for each row of the table its share in the log-odds of label 1; ``bias`` is added to their mean."""

    shares: np.ndarray
    bias: float


def rows_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(BASE) >> np.uint64(64 - ROWS_BITS)).astype(np.int32)


def features(text: bytes) -> Iterator[np.ndarray]:
    """Rows of the table for all words, pairs of words and character n-grams of ``text``, a part at a time."""
    _, _, words = words_of(text)
    yield rows_of(words)
    yield rows_of(np.where(words[1:] == words[:-1], AGAIN, words[:-1] * np.uint64(3) + words[1:]))
    letters = np.frombuffer(b" " + text + b" ", np.uint8) if len(words) else np.zeros(0, np.uint8)
    for at in range(0, len(letters), PART):
        part = letters[at:at + PART + GRAMS[-1] - 1]
        space = IS_SPACE[part]
        values, spaces = np.where(space, LETTERS[32], LETTERS[part]), np.cumsum(space)
        code = values
        for n in range(2, min(GRAMS[-1], len(part)) + 1):
            code = code[:-1] * np.uint64(BASE) + values[n - 1:]
            if n in GRAMS:
                inner = spaces[n - 2:-1] == spaces[:1 - n]  # no space but at the ends
                inner[PART:] = False  # those begin in the next part
                yield rows_of(code[inner])


def fit(texts: list[bytes], labels: list[int], steps: int = 12_000, rate: float = 2.0, seed: int = 5) -> np.ndarray:
    """Train vectors and layer in ``steps`` steps, each on a text of the other label than the last one's.

    Returns each table row's share in the log-odds of label 1, where both labels are equally likely.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (1 << ROWS_BITS, SIZE)).astype(np.float32)
    layer = np.zeros((SIZE, 2), np.float32)
    seen = []
    for text in texts:
        counts = sum(np.bincount(rows, minlength=1 << ROWS_BITS) for rows in features(text))
        rows = np.flatnonzero(counts)
        seen.append((rows, (counts[rows] / max(1, counts.sum())).astype(np.float32)))
    of = [np.flatnonzero(np.array(labels) == label) for label in (0, 1)]
    for step in range(steps):
        label = step % 2
        rows, part = seen[rng.choice(of[label])]
        own = vectors[rows]
        mean = part @ own
        odds = np.exp(mean @ layer - (mean @ layer).max())
        slope = (np.arange(2) == label) - odds / odds.sum()
        slope = (rate * (1 - step / steps) * slope).astype(np.float32)
        vectors[rows] = own + np.outer(part, layer @ slope)
        layer += np.outer(mean, slope)
    return vectors @ (layer[:, 1] - layer[:, 0])


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1000, letters: int = 4 << 20) -> Model:
    """Fit on a sample of the documents (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    The driver gets at most ``texts_per_label`` whole texts and ``letters`` bytes of each label.
    """
    found, counts = labelled_texts(docs, labels, texts_per_label, letters)
    marks = [r["label"] for r in found]
    if len(set(marks)) < 2:  # nothing to tell apart
        return Model(np.zeros(1 << ROWS_BITS), 3.0 * (2 * sum(marks) - len(marks)) / max(1, len(marks)))
    return Model(fit([r["text"].encode() for r in found], marks), math.log(counts[1] / counts[0]))


def log_odds(text: bytes, model: Model) -> float:
    total = n = 0
    for rows in features(text):
        total, n = total + float(model.shares[rows].sum()), n + len(rows)
    return total / max(1, n) + model.bias


def score(text: Column, model: Model) -> Column:
    """Probability of label 1 of a text column, from 0 to 1.

    Null and empty texts, and those of white space alone, get the share of label 1 among all labelled documents.
    """
    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        odds = np.array([log_odds(t.as_py() or b"", model) for t in texts.cast(pa.binary())])
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return scored(text)
