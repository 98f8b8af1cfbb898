"""Sharding, near duplicates, top-k search and page texts against plain versions."""

from __future__ import annotations

import math
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotmarket.llm import batches, html_text, inner_products, sharding, shingle_join


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    sizes = [len(found) for found in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0


def test_another_shard_moves_few_rows(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k")
    both = sharding.assign(rows, 10, "k").join(sharding.assign(rows, 11, "k").select("k", F.col("shard").alias("after")), "k")
    assert both.filter("shard != after").count() < 5000 * 0.3


def _sets(rows):
    out = []
    for r in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) if w]
        out.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def _components(rows):
    sets, label = _sets(rows), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            label = [label[i] if x == label[j] else x for x in label]
    groups = {}
    for r, x in zip(rows, label, strict=True):
        groups.setdefault(x, []).append(r.doc_id)
    smallest = {x: min((i for i in ids if i is not None), default=None) for x, ids in groups.items()}
    return sorted(((r.doc_id, len(s), smallest[x]) for r, s, x in zip(rows, sets, label, strict=True)), key=str)


def test_near_duplicates_equal_all_pairs(docs, monkeypatch):
    want = _components(docs.collect())
    assert sorted((tuple(r) for r in shingle_join.near_duplicates(docs).collect()), key=str) == want
    monkeypatch.setattr(shingle_join, "CLASSES_PER_BLOCK", 1)
    assert sorted((tuple(r) for r in shingle_join.near_duplicates(docs).collect()), key=str) == want
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("classes", [512, 7])
def test_chains_of_edited_copies_are_linked(spark, monkeypatch, classes):
    monkeypatch.setattr(shingle_join, "CLASSES_PER_BLOCK", classes)
    rng, words = random.Random(2), [f"w{i}" for i in range(120)]
    rows = []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[rng.randrange(120)] = f"n{i}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in shingle_join.near_duplicates(docs).collect()), key=str) == _components(docs.collect())


def test_one_document_of_each_group_stays(docs):
    groups = _components(docs.collect())
    gone = {key for key, _, smallest in groups if key != smallest and key is not None}
    kept = shingle_join.drop_near_duplicates(docs.withColumn("_gone", F.lit(1)))
    assert kept.columns == [*docs.columns, "_gone"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(key) for key, _, _ in groups if key not in gone)


def test_top_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for i in range(400)]
    rows += [(400, rows[7][1]), (401, None), (402, [1.0, None] + [0.0] * 6), (450, [math.nan] * 8), (452, [math.inf] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = {i: np.floor(256 * np.array(v)) for i, v in rows if i is not None and i <= 400}
    want = []
    for q in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    for block in (65_536, 60):
        monkeypatch.setattr(inner_products, "VECTORS_PER_BLOCK", block)
        monkeypatch.setattr(inner_products, "QUERIES_PER_BLOCK", max(4, block // 10))
        assert sorted(tuple(r) for r in inner_products.top_products(table, F.col("key") % 50 == 0).collect()) == sorted(want)
    assert inner_products.top_products(table.limit(0), F.col("key") % 50 == 0).count() == 0


def _page(i, text, part="<div class='x1'><span>Read our magazine</span></div>"):
    """A made-up page whose template part doesn't name its purpose."""
    return f"<html><head><title>t</title></head><body><nav>menu</nav>{part}<p>{text}<script>'</p>'</script></p></body></html>"


def test_parts_that_recur_on_a_site_are_deleted(spark):
    rows = [(i, f"http://a.example/{i}", _page(i, f"Story &amp;  number {i}")) for i in range(8)]
    rows += [(20 + i, f"http://b.example/{i}", _page(i, f"Other {i}")) for i in range(2)]
    rows += [(40 + i, f"http://c.example/{i}", _page(i, "The same story")) for i in range(8)]
    rows += [(50 + i, f"http://d.example/{i}", f"<div>Bare text {i}<div class='x1'>Read our magazine</div>and more</div>") for i in range(6)]
    rows += [(60, None, None), (61, "", "plain a < b"), (None, "http://a.example/x", "<article><h1>T</h1><p>a<p>b<div class=comments>no</div></article>rest")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story & number 3"
    assert got[21] == "Read our magazine\nOther 1"
    assert got[41] == "Read our magazine\nThe same story"
    assert got[52] == "Bare text 2\nand more"
    assert (got[60], got[61], got[None]) == ("", "plain a < b", "T\na\nb")


def test_pages_are_shuffled_compressed_and_elements_counted_in_one_shuffle(spark):
    rows = [(i, f"http://a.example/{i}", _page(i, f"Story {i}")) for i in range(8)]
    plan = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))._jdf.queryExecution().executedPlan().toString()
    assert "pack(" in plan
    assert not re.search(r"Exchange hashpartitioning\(host#\d+, element#\d+L, article", plan)


def test_packed_texts_come_back_in_bounded_batches(docs):
    texts = [r.text for r in docs.collect()]
    small = batches.packed(docs, "text").toArrow().combine_chunks().to_batches()
    assert [text for batch in batches.unpacked(small, "text") for text in batch["text"].to_pylist()] == texts
    long = docs.sparkSession.range(6).selectExpr("id", "repeat('word ', 300000) AS text")
    found = list(batches.unpacked(batches.packed(long, "text").toArrow().combine_chunks().to_batches(), "text"))
    assert sum(batch.num_rows for batch in found) == 6 and max(batch.num_rows for batch in found) == 2


def test_articles_survive_names_around_them():
    """Made-up pages whose article, or an element around it, is named or tagged like an aside."""
    story = "<h1>Title</h1><p>Story text</p>"
    pages = [
        f'<body><div class="content-sidebar-wrap"><h2>Blog</h2><article>{story}</article><div class="sidebar">Links</div></div></body>',
        f'<body><article class="post category-social">{story}<div class="share">Share</div></article></body>',
        f'<body><form action="/"><nav>menu</nav><main>{story}</main></form></body>',
        f'<html><head><meta charset="utf-8"><title>t</title><body><article>{story}</article></body></html>',
        f"<html><head><title>t</title>{story}</html>",
        f'<body><form action="/"><nav>menu</nav><div class="with-sidebar with sidebar">{story}<div class="share">Share</div></div></form></body>',
        f'<body><main><div class="sidebar right">{story}</div></main><div>O</div></body>',
    ]
    assert [html_text.main_text(html_text.read_page(page)) for page in pages] == ["Title\nStory text"] * len(pages)
    assert html_text.main_text(html_text.read_page('<article></article><div class="ad">Buy this</div>')) == ""


def test_tables_that_some_articles_share_stay(spark):
    """Made-up articles of one site: a box in all of them is a template, a table in a few is not."""
    box, table = "<div class='x1'>Read our magazine</div>", "<table><tr><td>Shared figures</td></tr></table>"
    rows = [(i, f"http://a.example/{i}", f"<article><p>Story {i}</p>{table if i < 6 else ''}{box}</article>") for i in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3], got[12]) == ("Story 3\nShared figures", "Story 12")


def test_article_text_survives_its_own_names():
    """Made-up articles whose headings, paragraphs and sections are named by their own words."""
    kept = [
        '<h2 id="related-work">Related work</h2>',
        '<h2 id="search">Search</h2>',
        '<p class="alert">Mind the step</p>',
        '<section id="comments-on-method"><p>On the method</p></section>',
        '<div class="related-work"><p>Others</p></div>',
    ]
    gone = '<div class="related-posts">More</div><div class="share-buttons">Share</div><section id="comments"><p>First!</p></section>'
    text = "Related work\nSearch\nMind the step\nOn the method\nOthers"
    assert html_text.main_text(html_text.read_page(f"<article>{''.join(kept)}{gone}</article>")) == text
    assert html_text.main_text(html_text.read_page(f"<body>{''.join(kept[:2])}<section id='comments-on-method'>On the method</section></body>")) == "Related work\nSearch\nOn the method"


def test_comments_marked_as_articles_go():
    """Made-up blog pages whose reader comments are articles of their own, however long."""
    long = "I do not agree. " * 50
    for comments in (
        f'<article class="comment">{long}</article>',
        f'<section id="comments"><article>{long}</article><article>Me too</article></section>',
        f'<ol class="comment-list"><li class="comment"><article class="comment-body"><p>{long}</p></article></li></ol>',
    ):
        assert html_text.main_text(html_text.read_page(f"<body><article><p>Story</p></article>{comments}</body>")) == "Story"
        assert html_text.main_text(html_text.read_page(f"<body><article><p>Story</p>{comments}</article></body>")) == "Story"


def test_notices_repeated_on_most_pages_go(spark):
    """Made-up pages: a paragraph on all of them is a notice, one that a few share is text."""
    rows = [(i, f"http://a.example/{i}", f"<body><h2>Summary</h2><p>We use your data</p><p>Story {i}</p>{'<p>A quoted line</p>' if i < 6 else ''}</body>") for i in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3], got[12]) == ("Summary\nStory 3\nA quoted line", "Summary\nStory 12")


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    page = html_text.read_page("<div>" * 100_000 + "text" + "</span>" * 100_000)
    assert html_text.main_text(page) == "text"
    assert time.process_time() - start < 10
