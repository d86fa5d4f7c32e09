"""Operators on embeddings and web pages against brute force, on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logferry.llm.components import connected_components
from logferry.llm.page_text import extract_text, main_text
from logferry.llm.similar_vectors import similar_vectors
from logferry.llm.top_k import top_k

VECTORS = "vec_id long, embedding array<float>, label int, links string"


@pytest.fixture()
def vectors(spark):
    """300 vectors, the first hundred with near and exact copies, and rows that take no part."""
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(300, 16))
    rows[100:150] = rows[:50] + 0.1 * rng.normal(size=(50, 16))
    rows[150:180] = rows[:30]
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    odd = [(900, None), (901, []), (902, [float("nan")] * 16), (903, [None] * 16), (904, [0.0] * 16), (None, [1.0] * 16)]
    return rows.astype(float), spark.createDataFrame([
        (i, v, None, "x") for i, v in [*enumerate(rows.tolist()), *odd]], VECTORS)


def test_top_k_is_exact(spark, vectors):
    rows, table = vectors
    whole = np.floor(rows * 256).astype(int)
    want = {}
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        order = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        want[query] = [(i, -s) for s, i in order]
    got = top_k(table.where("vec_id is null or vec_id != 904"), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    assert {q: [(r["vec_id"], r["score"]) for r in got if r["query_id"] == q] for q in want} == want
    assert top_k(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert top_k(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_similar_vectors_link_and_connect(spark, vectors):
    rows, table = vectors
    linked = rows @ rows.T >= 0.9
    got = {r["vec_id"]: r for r in similar_vectors(table).collect()}
    links = [got[i]["n_links"] for i in range(300)]
    assert sum(links) >= 0.95 * (linked.sum() - 300) and all(a <= b for a, b in zip(links, linked.sum(axis=1) - 1, strict=True))
    assert all(got[150 + i]["component_id"] == i and not got[150 + i]["kept"] for i in range(30))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(900, 905))
    assert len(got) == 306 and got[None]["n_links"] == 0
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (120, 119), (500, 300), (300, 400)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {500: 300, 400: 300}


def test_page_text_is_the_article_alone(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/x'>Menu {0}</a></nav>"
            "<div class='ad'>Buy {0}</div>{1}<footer>&copy; {0}</footer></body></html>")
    article = "<article><h1>Head&amp;line {0}</h1><p>Some <b>bo</b>ld\n  text {0}.<br><p>More &lt;words&gt;</p></article>"
    plain = "<div id='story'><p>Long text of the story, number {0}, with many words in it.</p></div><div class='comments'>Me too</div>"
    rows = [(i, f"https://a.example/{i}", page.format(i, article.format(i)), 1) for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", page.format(i, plain.format(i)), 1) for i in range(5)]
    rows += [(20, None, None, None), (21, "", "", 2), (22, "https://a.example/y", "no markup at all", 3), (22, None, "<p>x", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = [(r["page_id"], r["text"]) for r in extract_text(pages).collect()]
    assert len(got) == len(rows)
    assert all((i, f"Head&line {i} Some bold text {i}. More <words>") in got for i in range(5))
    assert all((10 + i, f"Long text of the story, number {i}, with many words in it.") in got for i in range(5))
    assert {(20, ""), (21, ""), (22, "no markup at all"), (22, "x")} <= set(got)
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    "<body class='has-sidebar'>{0}</body>", "<body class='no-sidebar'><article class='post has-comments'>{0}</article></body>",
    "<body><form id='page'>{0}</form></body>", "<body><div class='layout-sidebar-right'>{0}</div></body>",
    "<body><div class='post with-comments'>{0}</div><div class='comments'>" + "Me too. " * 40 + "</div></body>"])
def test_names_of_the_layout_do_not_hide_the_article(spark, wrapper):
    story = "<div class='sidebar'>Aside {0}</div><p>Long text of the story, number {0}, with many words in it.</p>"
    rows = [(i, f"https://a.example/{i}", "<html>" + wrapper.format(story.format(i)) + "</html>") for i in range(5)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Long text of the story, number {i}, with many words in it." for i in range(5)}


@pytest.mark.parametrize("notice", [
    "<p>We value your privacy, see our terms.</p>", "<div class='c3'>Now <b>half</b> price &amp; free</div>",
    "<section><span>Read more in our app</span></section>"])
def test_lines_that_all_pages_repeat_are_left_out(spark, notice):
    """Eight pages of a host with the same line inside the article, and eight copies of one page."""
    page = "<html><body><article><h1>Story {0}</h1><p>Text of story {0}, quite long.</p>{1}<p>It ends {0}.</p></article></body></html>"
    rows = [(i, f"https://a.example/{i}", page.format(i, notice)) for i in range(8)]
    rows += [(10 + i, f"https://b.example/{i}", page.format("x", "<p>Same</p>")) for i in range(8)]
    rows += [(20 + i, f"https://c.example/{i}", page.format(i, notice if i < 3 else "")) for i in range(8)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i} Text of story {i}, quite long. It ends {i}." for i in [*range(8)])
    assert all(got[10 + i] == "Story x Text of story x, quite long. Same It ends x." for i in range(8))
    assert all(len(got[20 + i]) > len(got[i]) for i in range(3))


@pytest.mark.parametrize("part", ["<b ", "<script ", "<p>x", "<b>x", "<b>x</i>", "<b \">\" ", "<!-- ", "<a title='", "<div>x<li></li>",
                                  "</script ", "<", "<p class='ad'>x", "<title>"])
def test_broken_pages_take_linear_time(part):
    started = time.perf_counter()
    main_text(part * (1_000_000 // len(part)) + "<p>end", None)
    assert time.perf_counter() - started < 15
