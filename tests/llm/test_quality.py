"""Quality classifier on held-out texts. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import quality, samples
from tally.llm.words import BASE, LETTERS, words_of

DOC, LABEL = "doc_id long, text string", "doc_id long, label int"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "ti", "ro", "ne", "lu", "so"]) for _ in range(rng.randrange(1, 5)))
                    for _ in range(n))


def document(rng, good):
    text = prose(rng, rng.randrange(20, 200))
    if good:
        return text
    kind = rng.randrange(3)
    if kind == 0:
        return text.replace(" ", "%% ")
    return text.upper() + "!!" if kind == 1 else f"{text.split()[0]} " * 60


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, document(rng, i % 4), int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, f"{DOC}, label int")
    return quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "label"))


def test_tells_held_out_texts_apart(spark, model):
    rng = random.Random(2)
    rows = [(i, document(rng, i % 2)) for i in range(300)]
    got = spark.createDataFrame(rows, DOC).select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()
    right = sum((r.s >= 0.3) == (r.doc_id % 2 == 1) for r in got)
    assert right >= 0.97 * len(rows)


def test_odd_texts(spark, model):
    texts = ["", None, " \n\t", "a", "é", "x" * 3_000_000, "ba ti " * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC).withColumn("score", F.lit("mine"))
    got = {r.doc_id: r.s for r in docs.select("*", quality.score(F.col("text"), model).alias("s")).collect()}
    assert got[0] == got[1] == got[2] == pytest.approx(0.75)
    assert all(0 <= s <= 1 for s in got.values())


def test_features_are_those_of_a_plain_count(monkeypatch):
    monkeypatch.setattr(quality, "PART", 7)  # parts must lose and repeat nothing
    text = "Ab  cde\tcde fé cde cde".encode()
    line = b" " + text.replace(b"\t", b" ") + b" "
    want = Counter()
    mask = (1 << 64) - 1
    for n in quality.GRAMS:
        for at in range(len(line) - n + 1):
            if b" " not in line[at + 1:at + n - 1]:
                code = 0
                for c in line[at:at + n]:
                    code = (code * BASE + int(LETTERS[c])) & mask
                want[(code * BASE & mask) >> 64 - quality.ROWS_BITS] += 1
    words = [int(w) for w in words_of(text)[2]]
    pairs = [int(quality.AGAIN) if a == b else (3 * a + b) & mask for a, b in zip(words, words[1:])]
    want.update((w * BASE & mask) >> 64 - quality.ROWS_BITS for w in words + pairs)
    assert Counter(np.concatenate(list(quality.features(text))).tolist()) == want


def test_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOC)
    for labels, low, high in (([], 0.4, 0.6), ([(1, 1)], 0.9, 1), ([(1, 0), (2, 0), (3, 1), (1, None)], 0, 0.1)):
        model = quality.train(docs, spark.createDataFrame(labels, LABEL))
        scores = [r.s for r in docs.select(quality.score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 2 and all(low <= s <= high for s in scores)
    assert docs.where("false").select(quality.score(F.col("text"), model)).collect() == []


def test_the_sample_keeps_its_bounds(spark):
    docs = spark.createDataFrame([(i, "x" * (1 + i % 7)) for i in range(200)] + [(5, "x"), (900, "x" * 99), (None, "x")], DOC)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(900, 1), (901, 1), (7, 1), (8, 5), (None, 1)], LABEL)
    found, counts = samples.labelled_texts(docs, labels, 30, 60)
    assert counts == {0: 75, 1: 76}
    taken = Counter(r.label for r in found)
    assert 0 < taken[0] <= 30 and 0 < taken[1] <= 30
    assert all(sum(len(r.text) for r in found if r.label == k) <= 60 for k in (0, 1))
    again, _ = samples.labelled_texts(docs.repartition(7), labels.repartition(3), 30, 60)
    assert again == found
