"""Periodic runs against a search that tries every period at every word.

All texts are made up for the tests.
"""

import random

import pytest

from tally.llm import periodic_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n for s, _, n in found)
            if end > start and length >= max(6, 4 * period) and not inside:
                found.append((start, period, length))
            start = max(end, start + 1)
    return sorted(found)


def collapse(words, runs):
    drop = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(8)):
        root = [rng.choice("abc") for _ in range(rng.randrange(1, 25))]
        again = root * rng.randrange(1, 8)
        words += again[:len(again) - rng.randrange(len(root))]
    return words


@pytest.mark.parametrize("strip", [1, 3, 1024])
def test_runs_equal_a_plain_search(spark, monkeypatch, strip):
    # short strips leave more pieces to stitch
    monkeypatch.setattr(periodic_runs, "STRIP", strip)
    rng = random.Random(strip)
    texts = [repetitive(rng) for _ in range(400)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        runs = plain_runs(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapse(texts[row.doc_id], runs)


def test_odd_rows_keep_their_place(spark):
    rows = [(1, None, "x", 1), (2, "", "x", 2), (3, " \n", "x", 3), (3, " \n", "x", 3), (None, "a " * 6, "y", 4),
            (5, "a\tb\x0ba b\na b a b", None, 5), (6, "one two", "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row int")
    got = periodic_runs.find_runs(docs)
    assert got.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    found = sorted((r.row or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect())
    assert found == [(0, [], "one two"), (1, [], ""), (2, [], ""), (3, [], ""), (3, [], ""),
                     (4, [(0, 1, 6)], "a"), (5, [(0, 2, 8)], "a b")]


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_text_of_several_megabytes(spark):
    line = " ".join(f"w{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, f"{line} " * 100 + "x " * 200_000)], "doc_id long, text string")
    row = periodic_runs.find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 5000, 500_000), (500_000, 1, 200_000)]
    assert row.collapsed == f"{line} x"
