"""Search, packing, shards, URL trust, quality and licences."""

import os
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from haulkit.llm import licence_scan
from haulkit.llm.licence_scan import TEMPLATES, Scanner, scan_licences
from haulkit.llm.neighbours import nearest
from haulkit.llm.packing import pack_documents, sequences
from haulkit.llm.quality import score_quality, train
from haulkit.llm.shards import shard_documents
from haulkit.llm.tokens import WordTokenizer
from haulkit.llm.url_trust import judge_urls
from haulkit.llm.words import blocks_of_texts

#: Scripts, ligatures, contractions and white space that tokenisers treat in odd ways; none is real text.
ODD_TEXTS = ["", "  ", "It's we'll O'Reilly don'T", "ΣΑΣ ΌΣΟΣ", "İstanbul", "a<|endoftext|>b <|", "ß ẞ ŉ ﬁ", "中文 １２",
             "x y z", "a1b2 12 345", "\x00\x01 \x7f", "\u0085 x\x1cy", "q̣̇ À", None]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_are_those_of_the_tokenizer(tokenizer_path):
    import pyarrow as pa
    own = WordTokenizer(tokenizer_path)
    for _, _, data, offsets in blocks_of_texts(pa.array(ODD_TEXTS)):
        ids, at = own.encode(data, offsets)
        for i, text in enumerate(ODD_TEXTS):
            assert ids[at[i]:at[i + 1]].tolist() == own.whole.encode(text or "", add_special_tokens=False).ids, text


def test_packing_gives_every_token_back(docs_of, tokenizer_path):
    texts = [*ODD_TEXTS, *(f"word{i} " * (i % 70) for i in range(300)), "long text " * 200]
    packed = pack_documents(docs_of(list(enumerate(texts))), tokenizer_path, capacity=128).cache()
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    rebuilt = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(rebuilt.setdefault(r.doc_id, []))
        rebuilt[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length]
    plain = WordTokenizer(tokenizer_path).whole
    assert rebuilt == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    tokens = sum(map(len, rebuilt.values()))
    assert max(map(len, whole.values())) <= 128 and len(whole) <= 1.02 * tokens / 128 + 1
    assert pack_documents(docs_of([]), tokenizer_path).count() == 0


def test_pipeline_gives_whole_sequences(docs_of, spark, tokenizer_path):
    texts = ["one line of text", "", "many words " * 3000]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs_of(list(enumerate(texts))), "")
    plain = WordTokenizer(tokenizer_path).whole
    ids = [i for r in sequences(packed).collect() for i in r.ids]
    assert sorted(ids) == sorted(i for t in texts for i in [*plain.encode(t, add_special_tokens=False).ids, 1])


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 8))).astype(np.float32)
    x[100:160] = 4 * x[100]  # equal vectors, whose ties go by id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0]), (None, [1.0] * 8), (2004, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, table.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for q in range(0, 900, 20):
        scores = (x.astype(float) * x[q].astype(float)).sum(1)
        true = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        found += len(set(true) & set(got[q]))
    assert len(got) == 45 and found >= 0.9 * 450
    assert got[100] == list(range(101, 111))
    assert nearest(table.limit(0), table).count() == 0


def test_search_opens_enough_leaves_for_full_lists(spark):
    rng = np.random.default_rng(4)
    # One crowded spot, whose own neighbours set the visits, and many lone vectors far from it.
    x = np.vstack([rng.normal(0, 0.01, (900, 6)) + 5, rng.normal(0, 1, (30, 6)) * 20])
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<float>")
    lists = nearest(table, table.filter("vec_id >= 890"), k=20, recall=0.5).groupBy("query_id").count().collect()
    assert len(lists) == 40 and {r["count"] for r in lists} == {20}


def test_shards_are_even_and_keep_copies_together(docs_of):
    rows = [(i, f"copy {i % 40}" if i < 200 else f"own {i}") for i in range(500)] + [(None, None), (1, "copy 1")]
    shards = shard_documents(docs_of(rows), 8).toPandas()
    sizes = shards.groupby("shard").size()
    assert sizes.sum() == 502 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in shards.groupby("shard"))
    assert (shards.groupby("text_crc32").shard.nunique() > 1).sum() <= 7
    one_text = shard_documents(docs_of([(i, "same") for i in range(100)]), 8).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in one_text) == [12] * 4 + [13] * 4
    assert shard_documents(docs_of([])).count() == 0


def test_trust_and_distrust_follow_links(spark):
    pages = [(1, "http://good.org/fr/1", "see http://friend.com/"), (2, "http://friend.com/", ""), (3, "http://bad.net/", ""),
             (4, "http://fan.com/x?u=://", "we like bad.net"), (5, "HTTP://Sub.Example.NET/en/a#b", None), (6, None, None), (7, "plain", "")]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.org", "/fr/1", "org/fr/", "allow"), 2: ("friend.com", "/", None, "allow"), 3: ("bad.net", "/", "net/", "block"),
        4: ("fan.com", "/x", None, "block"), 5: ("sub.example.net", "/en/a", "example.net/en/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_trust_and_distrust_reach_hosts_without_rules(spark):
    # Pages name no host but their own, and the domains above them have no pages.
    pages = [(1, "http://www.one.example.com/de/1", "www.one.example.com"), (2, "http://m.two.example.com/en/", "m.two.example.com"),
             (3, "http://a.good.org/fr/", ""), (4, "http://b.good.org/en/", ""), (5, "http://fan.info/", "we like never-crawled.net"),
             (6, "http://shop.co.uk/", "never-crawled.net"), (7, "http://other.co.uk/", ""), (8, "http://10.0.0.1:80/", "")]
    rules = {"net/": "block", "example.com/de/": "block", "org/fr/": "allow"}
    got = {r.page_id: (r.verdict, r.trust > 0, r.distrust > 0) for r in
           judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    blocked, allowed, unknown = ("block", False, True), ("allow", True, False), ("allow", False, False)
    # A blocked path says nothing against other pages of the domain.
    assert got == {1: ("block", False, False), 2: unknown, 3: allowed, 4: allowed, 5: blocked, 6: blocked, 7: unknown, 8: unknown}


def test_trust_equals_plain_page_rank(spark):
    rng = np.random.default_rng(9)
    hosts = [f"h{i}.{'net' if i % 7 == 0 else 'org' if i % 5 == 0 else 'com'}" for i in range(40)]
    links = {i: sorted({*rng.integers(0, 40, rng.integers(0, 5)).tolist()} - {i}) for i in range(40)}
    # Links count, names in a text with links don't.
    pages = [(i, f"http://{hosts[i]}/fr/", "<p>ASP.NET style.css " + "".join(f'<a href="//{hosts[j]}/x">' for j in links[i]) + '<img src="a.png">') for i in range(40)]
    found = {r.host: r for r in judge_urls(spark.createDataFrame(pages + pages[:3], "page_id long, url string, html string"), {"net/": "block", "org/fr/": "allow"}).collect()}
    step = np.zeros((40, 40))
    for i, to in links.items():
        step[i, to] = 1 / max(1, len(to))
    back = (step > 0).T / np.maximum(1, (step > 0).sum(0))[:, None]

    def rank(step, seeds):
        start = now = seeds / seeds.sum()
        for _ in range(200):
            now = 0.85 * now @ step + 0.15 * start
        return now
    for name, way, end in (("trust", step, "org"), ("distrust", back, "net")):
        plain = rank(way, np.array([h.endswith(end) for h in hosts], float)) / rank(way, np.ones(40))
        assert np.allclose([found[h][name] for h in hosts], plain, atol=0.15)
    assert {r.verdict for h, r in found.items() if h.endswith("com")} == {"allow", "block"}


def test_empty_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), {"net/": "block"}).count() == 0


def test_quality_on_held_out_documents(docs_of, spark):
    # Invented prose; the bad half is shouted or full of symbols in its later part.
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(rng.choice(["the", "river", "runs", "past", "old", "mills", "and", "on."], n))
    rows = [(i, prose(80) + "\n" + (prose(60) if i % 2 else prose(60).upper().replace(" ", "!! "))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train(docs_of(rows), labels)
    scores = {r.doc_id: r.quality_score for r in score_quality(docs_of(rows), model).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 2 == 1) for i in range(200, 300)]) >= 0.95
    odd = score_quality(docs_of([(1, None), (2, ""), (None, "x" * 100_000)]), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)
    assert score_quality(docs_of([(1, "a")]), train(docs_of(rows), labels.limit(0))).first().quality_score == 0.5


def test_licence_wording(docs_of):
    text = "Intro\nReleased under the MIT License.\nLicensed under the Apache License, Version 1.1.\nCopyright of nobody"
    got = {r.line: (r.licence, r.exact, r.differences) for r in scan_licences(docs_of([(1, text), (2, None), (3, "")])).collect()}
    assert got == {1: ("MIT", True, ""), 2: ("Apache-2.0", False, "2.0 > 1.1"), 3: (None, False, "")}


def test_compression_decides_on_licences(monkeypatch):
    text = "Released under the MIT License.\n" + "other words " * 40 + "Licensed under CC BY-NC 4.0."
    names = lambda: [row[2] for row in Scanner(TEMPLATES).scan(text, marked=False)]
    assert names() == ["MIT", "CC-BY-NC-4.0"]
    monkeypatch.setattr(licence_scan, "compressed", lambda passage, template=None: 100)
    assert names() == []


def test_licence_notices_within_long_lines(docs_of):
    filler = [f"word{i}" for i in range(3000)]
    line = " ".join([*filler[:1000], "Released under the MIT License.", *filler[1000:], "Licensed under CC BY-NC 4.0.", *filler])
    got = [(r.doc_id, r.line, r.notice, r.licence, r.exact) for r in scan_licences(docs_of([(1, "first\n" + line)])).collect()]
    assert got == [(1, 1, "Released under the MIT License.", "MIT", True), (1, 1, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", True)]


def test_whole_licence_texts_headers_and_tags(docs_of):
    texts = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    # Headers wrapped as comments, as they stand in source files.
    rows = [(i, "Intro\n" + "\n".join("# " + part for part in textwrap.wrap(text, 60))) for i, (_, text) in enumerate(texts)]
    rows += [(100, "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode"),
             (101, "It is licensed under a Creative Commons Attribution 4.0 International License, as agreed."),
             (102, "Released under the Unknown License")]
    got = {}
    for r in scan_licences(docs_of(rows)).collect():
        got.setdefault(r.doc_id, []).append((r.line, r.licence))
    assert got == {i: [(1, name)] for i, (name, _) in enumerate(texts)} | {
        100: [(0, "MIT OR Apache-2.0")], 101: [(0, "CC-BY-4.0")], 102: [(0, None)]}
