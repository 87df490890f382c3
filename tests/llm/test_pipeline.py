"""The five stages of the corpus pipeline, each on rows made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline as P

DOC = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH, OTHER = "the and of with house river stone light".split(), "xir yom zed qua wop gur fen lod".split()


def prose(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ing", "a"]) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", t and len(t)) for i, t, lang in rows], DOC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus with toxic documents ("blorg" stands in for insults), two languages, a copy and a shared passage."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(240):
        lang, words = (("en", ENGLISH), ("xx", OTHER))[i % 2]
        text = prose(rng, words, 80)
        if i % 5 == 0:
            text = text.replace(" ", " blorg ", 3)
        rows.append((i, text, lang))
        labels.append((i, 1, int(i % 5 == 0)))
    passage = prose(rng, ENGLISH, 60)
    rows += [(300, rows[1][1], "xx"), (301, f"{prose(rng, ENGLISH, 70)} {passage}", "en"),
             (302, f"{passage} {prose(rng, ENGLISH, 90)}", "en"), (303, None, None), (304, "12 34", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = P.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == [i for i in ids(docs) if i >= 240 or i % 5]


def test_documents_without_a_clear_language_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rng = random.Random(8)
    half = documents(spark, [(400, f"{prose(rng, ENGLISH, 60)} {prose(rng, OTHER, 60)}", None)])
    left = P.keep_known_languages(spark, docs.union(half), folder)
    assert left.columns == docs.columns
    assert ids(left) == [i for i in ids(docs) if i < 303]


def test_one_of_each_group_stays(spark, folder):
    rng = random.Random(9)
    a, b = prose(rng, ENGLISH, 100), prose(rng, ENGLISH, 100)
    rows = [(5, a, "en"), (3, a, "en"), (4, f"{a} more", "en"), (9, b, "en"), (9, b, "en"), (None, a, "en"), (None, "x", "en"), (7, None, "en")]
    left = P.keep_one_of_each_group(spark, documents(spark, rows), folder).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 3, 7, 9]


def test_shared_passages_go_and_other_texts_stay_as_they_are(spark, folder):
    rng = random.Random(10)
    passage, own = prose(rng, ENGLISH, 60), [prose(rng, ENGLISH, 70) for _ in range(3)]
    rows = [(1, f"{own[0]}\n{passage}", "en"), (2, f"{passage} {own[1]}", "en"), (3, f"{own[2]}\n  spaced ", "en")]
    left = {r.doc_id: r for r in P.cut_repeats(spark, documents(spark, rows), folder).collect()}
    assert {i: r.text for i, r in left.items()} == {1: own[0], 2: own[1], 3: rows[2][1]}
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_all_stages_together(spark, folder):
    packed = P.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept == {i for i in range(240) if i % 5} | {301, 302}
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(np.frombuffer(r.ids, "<u4")) == r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    total = sum(filled.values())
    assert len(filled) <= -(-total // 2048) + 1


def test_empty_documents(spark, folder, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert P.run(spark, str(tmp_path)).collect() == []
