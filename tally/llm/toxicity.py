"""Toxic spans and document scores from a linear-chain conditional random field.

The model tags each word as clean or toxic.  Its features are the words that
stand out in toxic documents, one shared feature for all other words, and the
tag before.  Forward and backward sums give each word's probability of being
toxic; these make up the document's score and the offsets of its toxic spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tally.llm.samples import labelled_texts

SPAN = "array<struct<start: int, end: int>>"
RESULT = f"struct<score: double, spans: {SPAN}>"
# ASCII bytes other than letters part words.
TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
WORD = re.compile(r"[A-Za-z\u0080-\U0010ffff]+")
WINDOW = 32


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(TO_SPACE).split()


@dataclass(frozen=True)
class Model:
    """``words``: log-odds of a toxic tag by word; ``other``: of all other words.

    ``move[a][b]`` is the weight of tag b after tag a.  The log-odds of a toxic
    document are ``bias`` plus ``slope`` times the logarithm of one more than the
    expected number of toxic words.
    """

    words: dict[bytes, float]
    other: float
    move: tuple[tuple[float, float], tuple[float, float]]
    bias: float = 0.0
    slope: float = 0.0


def marginals(weights: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the toxic tag, and of each pair of tags, for rows of equal length.

    ``weights`` (rows, length) holds the log-odds of the toxic tag.
    """
    rows, n = weights.shape
    local = np.stack([np.ones_like(weights), np.exp(weights)], axis=2)
    step = np.exp(move)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        x = ahead[:, t - 1] @ step * local[:, t]
        ahead[:, t] = x / x.sum(1, keepdims=True)
    for t in range(n - 2, -1, -1):
        x = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = x / x.sum(1, keepdims=True)
    one = ahead * back
    one /= one.sum(2, keepdims=True)
    pair = ahead[:, :-1, :, None] * step * (local[:, 1:] * back[:, 1:])[:, :, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return one[:, :, 1], pair


def telling_words(texts: list[tuple[list[bytes], int]], least: float = 12.0) -> list[bytes]:
    """Words that stand out in toxic texts by a log-likelihood ratio of ``least`` or more.

    A word counts once for each text and once for each pair of neighbours, so
    copies of a text prove nothing.
    """
    seen: dict[bytes, set] = defaultdict(set)
    for words, toxic in texts:
        first = {w: i for i, w in reversed(list(enumerate(words)))}
        for w, i in first.items():
            seen[w].add((toxic, *words[max(0, i - 1):i], *words[i + 1:i + 2]))
    rate = sum(toxic for _, toxic in texts) / max(1, len(texts))
    out = []
    for w, places in seen.items():
        bad, n = sum(p[0] for p in places), len(places)
        if 0 < rate < 1 and bad > n * rate:
            ratio = 2 * bad * math.log(bad / n / rate)
            if bad < n:
                ratio += 2 * (n - bad) * math.log((n - bad) / n / (1 - rate))
            if ratio >= least and bad > 0.8 * n:
                out.append((-ratio, w))
    return [w for _, w in sorted(out)]


def fit(texts: list[tuple[list[bytes], int]], steps: int = 60, decay: float = 0.01) -> Model:
    """Fit the field on labelled texts: (words, toxic 0 or 1).

    A word that stands out carries the label of its text; all other words are clean.
    """
    known = telling_words(texts)
    index = {w: i + 1 for i, w in enumerate(known)}
    windows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)  # by length
    for words, toxic in texts:
        ids = np.fromiter((index.get(w, 0) for w in words), np.int64, len(words))
        for start in range(0, len(ids), WINDOW):
            part = ids[start:start + WINDOW]
            if part.any() or start == 0:
                windows[len(part)].append((part, (part > 0) * toxic))
    weight, move = np.zeros(len(known) + 1), np.zeros((2, 2))
    if windows:
        inputs = [np.array([x for x, _ in same]) for same in windows.values()]
        tags = [np.array([y for _, y in same]) for same in windows.values()]
        true_word = sum(np.bincount(x.ravel(), y.ravel(), len(weight)) for x, y in zip(inputs, tags, strict=True))
        true_move = np.array([[sum(np.sum((y[:, :-1] == a) & (y[:, 1:] == b)) for y in tags) for b in (0, 1)]
                              for a in (0, 1)])
        mean = [np.zeros_like(weight), np.zeros_like(move)]
        size = [np.zeros_like(weight), np.zeros_like(move)]
        for step in range(1, steps + 1):  # Adam's method on the penalised log-likelihood
            slopes = (true_word - decay * weight, true_move - decay * move)
            for x in inputs:
                one, pair = marginals(weight[x], move)
                slopes[0][:] -= np.bincount(x.ravel(), one.ravel(), len(weight))
                slopes[1][:] -= pair.sum((0, 1))
            for k, (values, slope) in enumerate(zip((weight, move), slopes, strict=True)):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope ** 2
                values += 0.3 * mean[k] / (1 - 0.9 ** step) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(known, weight[1:].tolist(), strict=True)), float(weight[0]),
                 tuple(map(tuple, move.tolist())))


def link(amounts: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic regression on one amount, by Newton's method."""
    x = np.stack([np.ones_like(amounts), amounts], axis=1)
    at = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - 0.1 * at
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1500, letters: int = 8 << 20) -> Model:
    """Fit on a sample of the documents (doc_id, text) that ``labels`` (doc_id, label) marks toxic, 1, or clean, 0.

    The driver gets at most ``texts_per_label`` whole texts and ``letters`` bytes of each label.
    """
    found, counts = labelled_texts(docs, labels, texts_per_label, letters)
    texts = sorted((words_of(r["text"]), r["label"]) for r in found)
    taken = Counter(toxic for _, toxic in texts)
    # each half's documents are scored by the field of the other half, so the link sees new texts
    halves = [texts[0::2], texts[1::2]]
    fields = [fit(half) for half in reversed(halves)]
    amounts = np.array([amount(words, field)[0] for half, field in zip(halves, fields, strict=True)
                        for words, _ in half])
    toxic = np.array([label for half in halves for _, label in half], float)
    weights = np.array([counts[int(t)] / taken[int(t)] for t in toxic])
    bias, slope = link(amounts, toxic, weights / max(weights.mean(), 1) if len(weights) else weights)
    return replace(fit(texts), bias=bias, slope=slope)


def tag_odds(words: list[float], move: tuple[tuple[float, float], tuple[float, float]]) -> list[float]:
    """Odds of the toxic tag for each word of one text, from its own odds and the weights of moves.

    The sums of :func:`marginals` as ratios of toxic to clean: with two tags, one
    number a word and direction is enough.
    """
    (stay, enter), (leave, go_on) = ((math.exp(x) for x in row) for row in move)
    ahead, ratio = [], 0.0
    for i, odds in enumerate(words):
        ratio = odds * (enter + ratio * go_on) / (stay + ratio * leave) if i else odds
        ahead.append(ratio)
    back = 1.0
    for i in range(len(words) - 1, -1, -1):
        ahead[i] *= back
        back *= words[i]
        back = (leave + go_on * back) / (stay + enter * back)
    return ahead


def amount(words: list[bytes], model: Model) -> tuple[float, np.ndarray]:
    """Logarithm of one more than the expected number of toxic words, and each word's probability."""
    if model.words.keys().isdisjoint(words):
        return 0.0, np.zeros(0)
    known, other = model.words, math.exp(model.other)
    odds = np.array(tag_odds([math.exp(known[w]) if w in known else other for w in words], model.move))
    toxic = odds / (1 + odds)
    return math.log1p(toxic[[w in known for w in words]].sum()), toxic


def tag(text: str | None, model: Model) -> dict:
    """Score of one text and the offsets, in code points, of its toxic spans."""
    total, toxic = amount(words_of(text or ""), model)
    places = [m.span() for m in WORD.finditer(text)] if len(toxic) else []
    spans: list[dict] = []
    last = -2
    for i in np.flatnonzero(toxic >= 0.5).tolist():
        if i == last + 1:
            spans[-1]["end"] = places[i][1]
        else:
            spans.append({"start": places[i][0], "end": places[i][1]})
        last = i
    return {"score": 1 / (1 + math.exp(-model.bias - model.slope * total)), "spans": spans}


def score(text: Column, model: Model) -> Column:
    """Toxicity of a text column: a struct of ``score`` (0 to 1) and ``spans`` (start, end).

    The score is the probability of a toxic document, by its expected number of
    toxic words.  Null and empty texts score as texts without any.
    """
    @arrow_udf(RESULT)
    def tagged(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])
        return pa.array([tag(t.as_py(), model) for t in texts], kind)

    return tagged(text)
