"""Held-out accuracy of the trained models; pages and vectors against plain expectations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import language_id, main_text, queries, toxicity, vector_search


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.language_of_documents(spark, folder).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_models_are_distributions_and_reject_strangers():
    models = language_id.train(["the cat and the hat sat on the mat"] * 3 + ["der hund und die katze und der baum"] * 3,
                               ["en"] * 3 + ["de"] * 3)
    assert models.identify("the hat")[0] == "en" and models.identify("und der")[0] == "de"
    assert [models.identify(text) for text in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert models.identify("zzqx wwkj pppf", reject_beyond=3)[0] == "und"
    letters = sorted({chr(c) for c in language_id.letters("the cat and hat sat on mat der hund die katze baum")})
    context = "the"
    total = sum(np.exp(models._total(np.array([ord(c) for c in context + last], dtype=np.uint32), np.array([3]), 4))
                for last in letters)
    assert np.all(total <= 1.0001) and np.all(total > 0.8)


def test_language_of_odd_rows(spark):
    rows = [("the cat and the hat sat on the mat", "en"), ("der hund und die katze und der baum", "de")] * 4 + [("the end", None), (None, "en")]
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, key string, place int")
    models = language_id.fit(docs, max_documents=3)
    long = "der hund und die katze " * 50_000
    texts = spark.createDataFrame([("the hat",), ("the hat",), (long,), ("",), (None,)], "text string")
    found = [row["f"]["lang"] for row in texts.select(language_id.identify_language("text", models).alias("f")).collect()]
    assert found == ["en", "en", "de", "und", "und"]


def test_toxicity_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_of_documents(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    toxic = [row["score"] for row in rows if row["toxic"] == 1]
    clean = [row["score"] for row in rows if row["toxic"] == 0]
    better = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in clean])
    assert better > 0.75 and np.mean([score < 0.3 for score in clean]) > 0.95


def test_toxicity_tolerates_inserted_characters():
    # Invented sentences with mild insults, made up for this test.
    clean = [f"the {a} sat near the {b} today." for a in ("cat", "dog", "bird", "fox") for b in ("door", "tree", "lake", "road", "wall")]
    toxic = [text.replace("today", "you worthless clown") for text in clean]
    machine = toxicity.train(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))
    assert machine.score("you worthless clown") > machine.score("the cat sat near the lake today.") + 0.3
    assert machine.score("you wor.thless person") > machine.score("near the lake today.")
    assert machine.score(None) == machine.score("") == machine.score(" \n")
    assert 0 < toxicity.train(["a", "b"], np.array([0, 0])).score("x") < 0.01


def test_stretched_short_insults_share_subsequences_with_the_plain_ones():
    # Mild insults, misspelled on purpose for this test.
    for plain, stretched in [("idiot", "idi--ot"), ("idiot", "i.d.i.o.t"), ("scum", "sc**um"), ("scum", "scuuum")]:
        (a, x), (b, y), (c, z) = map(toxicity._profile, (plain, stretched, "garden"))
        assert len(np.intersect1d(a, b)) >= 2 and len(np.intersect1d(a, c)) == 0
    clean = [f"the {a} sat near the {b} today." for a in ("cat", "dog", "bird", "fox") for b in ("door", "tree", "lake", "road", "wall")]
    toxic = [text.replace("today", f"you {word}") for text in clean for word in ("idiot", "scum")]
    machine = toxicity.train(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))

    def margin(word: str) -> float:
        return float(machine.word_margins(toxicity.characters(word)).sum())

    for word in ("idi--ot", "i.d.i.o.t", "sc**um", "scuuum"):
        assert margin(word) > max(0.0, margin("garden"), margin("window"))


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>one\n two<br>three<p><b>bold</b> x<form>no</form></article>"
    rows = [(1, "http://h.example/1", f"<nav>m</nav><div class='ad'>buy</div>{article}<footer>f</footer>", "x"),
            (2, None, None, "x"), (3, "odd", "", "x"), (4, "http://h.example/2", "plain &lt;b&gt; <p title='a>b'>text", "x"),
            (5, "http://h.example/3", "<body><main><p>in</p><div class='comments'><p>me too</p></div><script>x<p></script>", "x")]
    rows += [(100 + i, f"http://site.example/{i}", f"<div class='top'><p>Welcome to us</p></div><div class='b'><p>Story {i}</p></div>",
              "x") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {row["page_id"]: row["text"] for row in main_text.extract_main_text(pages).collect()}
    assert found[1] == "A & B\none two three\nbold x"
    assert found[2] == found[3] == ""
    assert found[4] == "plain <b>\ntext"
    assert found[5] == "in"
    assert found[105] == "Story 5"
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<html class="no-search"><body class="home has-sidebar"><article><p>Story</p></article></body></html>',
    '<body class="single no-sidebar"><div class="content with-comments"><p>Story</p></div>',
    '<body class="sidebar"><article class="post comments-open"><p>Story</p></article><div class="comments"><p>me too</p></div>',
    '<body id="search"><main class="search"><p>Story</p></main><div class="side ad-slot">buy</div>',
    '<html><head><title>Title</title><meta charset="utf-8"><body><article><p>Story</p></article>',
    '<head><title>Title</title><link rel="x" href="y"><p>Story</p>',
    '<head><title>Title</title>\nStory',
    '<body><form id="page"><nav>Menu</nav><article><p>Story</p></article></form>',
    '<article><p>Story</p></article><div class="related"><article><p>Other</p></article></div>',
])
def test_main_text_survives_layout_names_and_open_heads(page):
    assert [text for _, verdict, text in main_text.page_blocks(page) if verdict >= 0] == ["Story"]


@pytest.mark.parametrize("name", [
    "comment-section", "reader-comments", "user-comment", "cookie-notice", "site-header", "page-footer", "left-sidebar",
    "sidebar-right", "newsletter-signup", "google-ads", "ad_unit", "leftSidebar", "siteHeader", "commentList"])
def test_main_text_leaves_out_what_is_named_as_something_else(name):
    for page in (f'<div class="{name}"><p>Other</p></div><div class="story"><p>Story</p></div>',
                 f'<article><p>Story</p><div class="x {name}"><p>Other</p></div></article>'):
        assert [text for _, verdict, text in main_text.page_blocks(page) if verdict >= 0] == ["Story"]


@pytest.mark.parametrize("page", [
    '<p>a<img alt="5" screen"> b</p><p title="x">c</p>', "<p>a<img alt=5' x> b</p><p title='>'>c</p>",
    '<p>a<br class=> b</p><p id="related-work">c</p>', '<div class="content-sidebar-wrap no-comments"><p>a b<h2 class="menu-design">c</h2></div>'])
def test_markup_never_becomes_text(page):
    assert [text for _, verdict, text in main_text.page_blocks(page) if verdict >= 0] == ["a b", "c"]


def test_style_tree_sees_through_names_of_single_pages(spark):
    rows = [(i, f"http://blog.example/{i}", f'<body class="single postid-{i}" id="p{i}"><div class="post-{i} text"><p>Story {i}</p></div>'
             f'<div class="end"><p>All rights reserved</p></div><div class="user-comment"><p>Reader {i} says hi</p></div>') for i in range(40)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["text"] for row in found} == {f"Story {i}" for i in range(40)}


def test_main_text_of_very_long_and_repeated_pages(spark):
    long = "<article>" + "".join(f"<p>Part {i}</p>" for i in range(50_000)) + "</article>"
    rows = [(1, "http://a.example/", long), (2, "http://b.example/", "<p>x</p>"), (2, "http://b.example/", "<p>x</p>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((row["page_id"], row["text"].count("\n")) for row in found) == [(1, 49_999), (2, 0), (2, 0)]


def test_main_text_drops_what_articles_of_a_host_repeat(spark):
    def page(host: str, number: int, story: object) -> tuple:
        return (number, f"http://{host}.example/{number}",
                f"<nav>{number}</nav><article><h1>Title {story}</h1><p>Story {story}</p><p>More {story}</p><p>Read more here</p>"
                f"<div class='by'><p>Written by author {number % 2}</p></div></article>")

    rows = [page("large", i, i) for i in range(40)] + [page("small", 100 + i, i) for i in range(3)]
    rows += [page("copies", 200 + i, "one") for i in range(20)]
    found = {row["page_id"]: row["text"] for row in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Title 7\nStory 7\nMore 7"
    # Too few different pages to tell: everything inside the article stays.
    assert found[101] == "Title 1\nStory 1\nMore 1\nRead more here\nWritten by author 1"
    assert found[205] == "Title one\nStory one\nMore one\nRead more here\nWritten by author 1"


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "CELLS", 16)
    draw = np.random.default_rng(3)
    vectors = [(i, draw.integers(-40, 40, 8).tolist()) for i in range(400)]
    vectors += [(i, vectors[5][1]) for i in range(400, 460)]
    odd = [(500, None), (501, [1, None, 2]), (502, []), (None, vectors[0][1])]
    frame = spark.createDataFrame([(*row, 1) for row in vectors + odd], "vec_id long, vector array<int>, score int")
    found = vector_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=7).collect()
    expected = []
    for key, own in vectors[::20] if len(vectors) % 20 == 0 else [v for v in vectors if v[0] % 20 == 0]:
        scores = sorted((-int(np.dot(own, other)), i) for i, other in vectors if i != key)[:7]
        expected += [(key, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def test_large_components_take_part(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, [int(x) for x in draw.integers(-9, 9, 3)]) for i in range(60)] + [(60, [6_400_000_000, 1, 0]), (61, [0, -2**50, 5])]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    expected = []
    for key, own in vectors[::20]:
        scores = sorted((-sum(a * b for a, b in zip(own, other)), i) for i, other in vectors if i != key)[:5]
        expected += [(key, rank + 1, i, max(-2**63, min(2**63 - 1, -score))) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_twenty_nearest_embeddings_of_every_query(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids = np.array([row["vec_id"] for row in rows])
    whole = np.floor(64 * np.array([row["embedding"] for row in rows], dtype=np.float64)).astype(np.int64)
    expected = []
    for key in ids[ids % 20 == 0]:
        scores = whole @ whole[ids == key][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != key][:20]
        expected += [(int(key), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == sorted(expected)


def test_no_language_is_known_without_documents(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for learned in (docs, docs.limit(0)):
        found = language_id.identify_language("text", language_id.fit(learned))
        assert {tuple(row["f"]) for row in docs.select(found.alias("f")).collect()} == {("und", 0.0)}
