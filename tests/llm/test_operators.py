"""Corpus operators against brute force, exact round trips and known answers.

All texts are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import (
    bpe,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    repeated_passages,
    token_shards,
    top_k,
    toxicity,
    url_filter,
)
from tally.llm.shared import components
from tally.llm.tokens import text_encoder

DOC = "doc_id long, text string"
ODD = ["", None, " ", "one", "one", "x" * 5000, "a b\n\nc \t d", "é ß 中文 　 9%", "<|endoftext|> tail"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Odd texts, copies, near copies, a shared passage, a repeated row and a null id."""
    base, shared = prose(1, 300), prose(2, 60)
    near = base.replace(" w7 ", " changed ", 1)
    texts = [*ODD, base, base, near, base.upper(), f"{prose(3, 80)} {shared}", f"{shared}\n{prose(4, 90)}", prose(5, 200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, " "), (14, texts[14]), (None, base), (None, None)]
    return rows, spark.createDataFrame(rows, DOC)


def empty(spark):
    return spark.createDataFrame([], DOC)


def test_every_letter_before_a_sign_is_encoded_as_by_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), bpe.encoder(path)
    library.no_truncation()
    words = [f"{chr(c)}! a{chr(c)}." for c in range(0x110000) if chr(c).isalpha()]
    coder.learn(words)
    want = library.encode_batch(words, add_special_tokens=False)
    assert [w for w, w_ids in zip(words, want, strict=True)
            if np.frombuffer(coder.encode(w), "<u4").tolist() != w_ids.ids] == []


def test_components_find_chains_stars_and_loops(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7), (None, 1)] + [(100, i) for i in range(101, 140)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20, 7: 7} | {i: 100 for i in range(100, 140)}
    assert got == want


def test_segment_tree_merges_like_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        ranks = {(a, b): (r, 10 + r) for r, (a, b) in enumerate(rng.sample([(a, b) for a in range(14) for b in range(14)], 12))}
        symbols = [rng.randrange(5) for _ in range(rng.randrange(1, 30))]
        plain = list(symbols)
        while found := [(ranks[p][0], i) for i, p in enumerate(zip(plain, plain[1:], strict=False)) if p in ranks]:
            i = min(found)[1]
            plain[i:i + 2] = [ranks[plain[i], plain[i + 1]][1]]
        assert bpe.merge_pairs(list(symbols), ranks) == plain


@pytest.mark.parametrize("width", [4, 5, 8, 12, 64])
def test_trees_side_by_side_merge_like_one_tree(width):
    rng = random.Random(width)
    pairs = [(a, b) for a in range(12) for b in range(12)]
    rng.shuffle(pairs)
    ranks = {pair: (rank, rng.randrange(12)) for rank, pair in enumerate(pairs[:60])}
    words = [[rng.randrange(12) for _ in range(rng.randint(1, width))] for _ in range(200)]
    symbols = np.array([w + [-1] * (width - len(w)) for w in words])
    keys = np.array([a << 32 | b for a, b in ranks])
    order = np.argsort(keys)
    made = np.array([new for _, new in ranks.values()])
    merged = bpe.merge_many(symbols, keys[order], order, made)
    assert [row[row >= 0].tolist() for row in merged] == [bpe.merge_pairs(list(w), ranks) for w in words]


def test_word_tokens_and_text_equal_the_library(spark, corpus):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = corpus[1].select("text", bpe.encode(F.col("text"), path).alias("ids"))
    for r in ids.select("text", "ids", bpe.decode(F.col("ids"), path).alias("back")).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == library.decode(want, skip_special_tokens=False)


def test_cached_encoder_equals_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(0)
    parts = ["a", "the", "'s", "!", "%%", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "́", "12", "<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(text_encoder(path).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_shards_give_back_every_document_in_order(spark, corpus, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_shards.write_shards(corpus[1], path, str(tmp_path / "shards"))
    got = sorted(token_shards.read_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.start)
    coder = text_encoder(path)
    want = Counter((i, coder.encode(t or "") + bytes(4)) for i, t in corpus[0])
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got[:-1])]).tolist()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)


def test_compressed_shard_reads_any_stretch():
    ids = np.random.default_rng(1).zipf(1.5, 20_000).clip(max=900).astype("<u2")
    symbols, rules = token_shards.compress(ids, 1000)
    shard = token_shards.Shard({
        "first_rule": 1000, "rules": rules.astype("<u2").tobytes(), "symbols": symbols.astype("<u2").tobytes(),
        "rule_lengths": token_shards.rule_lengths(rules, 1000).tobytes()})
    assert len(symbols) < 0.6 * len(ids)
    for start, n in ((0, 20_000), (0, 1), (777, 5000), (19_999, 1), (123, 0)):
        assert shard.read(start, n).tolist() == ids[start:start + n].tolist()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_limit(rule):
    room = packing.Room(tokens=100, documents=4, attention=5000, rule=rule)
    lengths = np.random.default_rng(2).integers(0, 70, 500)
    bins, offsets = packing.best_fit(lengths, room)
    for b in set(bins.tolist()):
        inside = lengths[bins == b][np.argsort(offsets[bins == b], kind="stable")]
        assert inside.sum() <= 100 and len(inside) <= 4 and (inside ** 2).sum() <= 5000
        assert sorted(offsets[bins == b])[-1] <= 100


def test_packed_pieces_make_up_the_documents(spark, corpus):
    path, room = tokenizer_path("byte_bpe_50k.json"), packing.Room(tokens=64)
    got = packing.pack_documents(corpus[1], path, room).collect()
    want = Counter()
    for i, t in corpus[0]:
        ids = text_encoder(path).encode(t or "") + bytes(4)
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want.update((i, k, a // 4, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got) == want
    assert all(r.length == len(r.ids) // 4 for r in got)
    filled = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64


def test_languages_of_held_out_texts(spark):
    words = {"aa": "ka lo mi nu per sol tav".split(), "bb": "xir yom zed qua wop gur fen".split()}
    rng = random.Random(4)
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(30))
    known = language_id.train(spark.createDataFrame([(text(k), k) for k in words for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    rows = [(text(k), k) for k in words for _ in range(10)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    got = spark.createDataFrame(rows, "text string, want string").select("want", language_id.predict(F.col("text"), known).alias("p")).collect()
    assert [r.p.lang for r in got] == [r.want for r in got]
    assert all(0 <= r.p.score <= 1 and r.p.accepted == (r.want != "und") for r in got)
    assert language_id.train(spark.createDataFrame([], "text string, lang string")) == {}


def test_only_texts_in_one_known_language_are_accepted(spark):
    words = {"aa": "ka lo mi nu per sol tav", "bb": "xir yom zed qua wop gur fen", "cc": "hib duf jek vos rax cun tyl"}
    rng = random.Random(5)
    text = lambda lang, n: " ".join("".join(rng.choices(words[lang].split(), k=2)) for _ in range(n))
    known = language_id.train(spark.createDataFrame([(text(k, 30), k) for k in ("aa", "bb") for _ in range(40)], "text string, lang string"))
    clean = [text(k, n) for k in ("aa", "bb") for n in (10, 30, 200) for _ in range(5)]
    mixed = [f"{text(a, n)} {text(b, n)}" for a, b in (("aa", "bb"), ("bb", "aa")) for n in (15, 100) for _ in range(5)]
    unknown = [text("cc", n) for n in (30, 200) for _ in range(5)]
    for texts, want in ((clean, 1), (mixed, 0), (unknown, 0)):
        got = spark.createDataFrame([(t,) for t in texts], "text string").select(language_id.predict(F.col("text"), known).alias("p")).collect()
        assert [int(r.p.accepted) for r in got] == [want] * len(texts)


def toxicity_model(spark, texts):
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], f"{DOC}, label int")
    return toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "label"))


def test_toxic_spans_and_scores(spark):
    texts, letters = [], str.maketrans("0123456789", "abcdefghij")
    for i in range(120):
        words = prose(i, 60).translate(letters).split()
        if i % 4 == 0:
            words[10], words[30] = "blorg", "Snarf!"  # stand in for insults
        texts.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity_model(spark, [*texts, (None, 1), ("x", None)])
    rows = spark.createDataFrame([("wa blorg wb, SNARF wc",), ("wa wb wc",), ("",), (None,)], "text string")
    bad, *clean = [r.t for r in rows.select(toxicity.score(F.col("text"), model).alias("t")).collect()]
    assert bad.score > 0.5 and [(s.start, s.end) for s in bad.spans] == [(3, 8), (13, 18)]
    assert all(r.score < 0.5 and r.spans == [] for r in clean)
    assert toxicity_model(spark, []).words == {}


def test_tag_odds_are_sums_over_all_taggings():
    rng = np.random.default_rng(2)
    for n in (1, 2, 6):
        weights, move = rng.normal(0, 2, n), rng.normal(0, 1, (2, 2))
        total, toxic = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            own = np.exp(weights @ tags + sum(move[a, b] for a, b in itertools.pairwise(tags)))
            total += own
            toxic += own * np.array(tags)
        odds = np.array(toxicity.tag_odds(np.exp(weights).tolist(), tuple(map(tuple, move))))
        assert np.allclose(odds / (1 + odds), toxic / total)
        assert np.allclose(toxicity.marginals(weights[None], move)[0][0], toxic / total)


def test_toxic_words_are_learned_from_short_texts(spark):
    texts, letters = [], str.maketrans("0123456789", "abcdefghij")
    for i in range(160):
        words = prose(i, 3 + i % 25).translate(letters).split()
        if i % 4 == 0:
            words[i % len(words)] = "blorg"  # stands in for an insult
        texts.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity_model(spark, texts)
    bad, clean = toxicity.tag("wa blorg wb", model), toxicity.tag("wa wb wc", model)
    assert bad["score"] > 0.5 > clean["score"]
    assert bad["spans"] == [{"start": 3, "end": 8}] and clean["spans"] == []


def test_near_duplicates_equal_brute_force(spark, corpus):
    rows, docs = corpus
    sets = [(i, near_duplicates.shingles(t, 5)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets:
            for j, b in sets:
                common = len(np.intersect1d(a, b))
                if None not in (i, j) and common and 100 * common >= 80 * (len(a) + len(b) - common):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicates(docs.withColumn("component", F.lit(1))).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((i, group[i]) for i, _ in rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("frequent", [0, 2000])
def test_repeated_passages_equal_brute_force(spark, corpus, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rows, docs = corpus
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + 20]) for w in texts for i in range(len(w) - 19))
    want = Counter()
    for (i, _), w in zip(rows, texts, strict=True):
        gone = {k for a in range(len(w) - 19) if seen[tuple(w[a:a + 20])] > 1 for k in range(a, a + 20)}
        want[i, len(w), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    got = repeated_passages.remove_repeats(docs.withColumn("start", F.lit(1)), 20).collect()
    assert Counter((r.doc_id, r.left.n_words, r.left.text) for r in got) == want
    assert repeated_passages.remove_repeats(empty(spark), 20).count() == 0


def test_top_k_equals_a_full_sort(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v) for i, v in enumerate(rng.integers(-3, 4, (90, 5)).tolist())] + [(10, [1] * 5), (91, None), (92, [1, None]), (None, [1])]
    good = [(i, v) for i, v in rows if i is not None and v and None not in v]
    want = []
    for n, (i, v) in enumerate(good):
        if i % 10 == 0:
            scores = sorted((-int(np.dot(v, w)), j) for m, (j, w) in enumerate(good) if m != n)
            want += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:7])]
    got = top_k.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), "id % 10 = 0", 7).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_fingerprints_tell_edited_texts_from_others(spark):
    docs = spark.createDataFrame([(i, prose(i // 2 * 2, 150, 3000)) for i in range(60)] + [(60, ""), (61, "")], DOC)
    known = fingerprints.lexicon(docs, common=0.2)
    got = {r.doc_id: r.f for r in fingerprints.with_fingerprint(docs, F.col("text"), known, "f").collect()}
    assert all(got[i] == got[i + 1] for i in range(0, 62, 2)) and got[0] != got[2]
    cut = docs.withColumn("cut", F.left("text", F.length("text") - 60))
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(cut, F.col("text"), known, "a"), F.col("cut"), known, "b")
    assert all(r.x > 0.1 for r in both.select(fingerprints.likeness("a", "b").alias("x")).collect())


def test_targets_are_resolved_as_in_a_browser(spark):
    page = "http://Site.example/a/b.html?x=1#top"
    cases = {"//bad.example/x": "http://bad.example/x", "/c": "http://site.example/c", "q": "http://site.example/a/q",
             "../q?y#z": "http://site.example/q?y", "./": "http://site.example/a/", "../../../q/..": "http://site.example/",
             "?y=2": "http://site.example/a/b.html?y=2", "HTTPS://Bad.Example": "https://bad.example/",
             "#here": None, "": None, "mailto:someone": None}
    df = spark.createDataFrame([(t, page) for t in cases], "t string, url string")
    got = {r.t: r.b for r in df.select("t", url_filter.address(url_filter.resolved(F.col("t"), F.col("url"))).alias("b")).collect()}
    assert got == cases


def test_only_shown_links_make_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://one.example/a", link("//bad.example/x")), (2, "http://two.example", link("q")),
            (3, "http://three.example/p", ""), (4, "http://three.example/p.html", ""), (5, "HTTP://ONE.example/a#b", "")]
    links = spark.createDataFrame([("http://two.example/q", "http://bad.example/"),
                                   ("http://three.example/p", "http://bad.example/")], "a string, b string")
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, [("bad.example", "/", "block")], links).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block"}
    assert url_filter.judge(pages.where("false"), []).collect() == []


def test_equal_rows_are_packed_in_several_groups(spark):
    items = spark.range(20_000).selectExpr("7 length", "'x' packing_group")
    got = packing.pack(items, packing.Room(tokens=70)).groupBy("sequence_id").count().collect()
    assert len({r.sequence_id >> 32 for r in got}) == 3
    assert sum(r["count"] for r in got) == 20_000 and len(got) <= 2_003


def test_url_verdicts_pass_to_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://Bad.example/x", ""), (2, "http://other.example/1", link("https://bad.example/x")),
            (3, "https://bad.example/x", None), (4, "http://good.example/2", link("https://bad.example/x")),
            (5, "http://bad.example/y?utm_source=a", ""), (6, "http://third.example/", link("http://bad.example/y")),
            (7, None, "x"), (8, "no address", ""), (8, "no address", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("host", F.lit("clash"))
    rules = [("bad.example", "/", "block"), ("good.example", "/", "allow")]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got[1] == ("bad.example", "bad.example/", "block")
    # an explicit allow among the aliases of bad.example/x passes on before a block
    assert got[2] == ("other.example", None, "allow") and got[4][2] == "allow"
    assert got[6] == ("third.example", None, "block")
    assert got[7] == ("", None, "allow") and got[8] == ("", None, "allow")
