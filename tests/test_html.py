"""HTML extraction on hand-made pages with odd structure, and the page queries against an
independent regex extraction over the stored pages."""

from __future__ import annotations

import html as htmllib
import os
import re

import duckdb

from strata.functions.html import parse_page, parse_pages
from strata.plans import web
from tests.conftest import data_root

# made-up page: entities, unclosed tags, a ragged table, h2s in and out of the first ol,
# anchors with and without href, and a document cut off in the middle of a cell
PAGE = """<html><head><TITLE>Caf&eacute; &amp; Bar&nbsp;</TITLE><title>second</title></head>
<body><h2>one</h2><H2>two <b>bold</b></h2>
<ol><li><h2>in &#233;</h2><li><ol><li><h2>nested</h2></ol></li></ol>
<ol><li><h2>second list</h2></ol>
<p>para <a href="a.html?x=1&amp;y=2">link</a><a>no href</a><a href="">empty</a>
<table><tr><th>h1</th><th>h2</th></tr><tr><td>a</td></tr><tr><td>b<td>c</tr></table>
<table><tr><th>only header</th></tr></table>
<table><tr><th>x</th></tr><tr><td>cut"""


def test_parse_page_fields():
    p = parse_page(PAGE)
    assert p.title == "Café & Bar\xa0"
    assert [t for t, _ in p.h2] == ["one", "two bold", "in é", "nested", "second list"]
    assert [f for _, f in p.h2] == [False, False, True, True, False]
    assert p.links == ["a.html?x=1&y=2", None, ""]
    assert p.tables == [[["h1", "h2"], ["a"], ["b", "c"]], [["only header"]], [["x"], ["cut"]]]


def test_page_without_anything():
    p = parse_page("<p>plain")
    assert (p.title, p.h2, p.links, p.tables) == (None, [], [], [])
    assert parse_page(None).title is None


def test_queries_on_built_page(spark):
    pages = spark.createDataFrame([(1, "u1", PAGE), (2, "a.html?x=1&y=2", "<table><tr><td>h</td></tr><tr><td>r0</td></tr><tr><td>r1</td></tr><tr><td>r2c0</td><td>r2c1</td></tr></table>")],
                                  "page_id long, url string, html string")
    parsed = parse_pages(pages)
    assert [tuple(r) for r in web.scoped_headings(parsed).where("page_id = 1").orderBy("position").collect()] == [(1, 0, "in é"), (1, 1, "nested")]
    assert [tuple(r) for r in web.headings_after_skip(parsed).orderBy("position").collect()] == [(1, 3, "nested"), (1, 4, "second list")]
    rows = {(r[0], r[1], r[2]): r[3] for r in web.table_rows(parsed).collect()}
    assert rows[(1, 0, 2)] == ["b", "c"] and (1, 1, 0) not in rows and rows[(2, 0, 3)] == ["r2c0", "r2c1"]
    cell = {r["page_id"]: tuple(r) for r in web.linked_cell(pages, parsed).collect()}
    assert cell[1] == (1, "a.html?x=1&y=2", 2, "r2c0")
    deg = {r["page_id"]: (r["inbound_links"], r["inbound_pages"]) for r in web.link_in_degree(pages, parsed).collect()}
    assert deg == {1: (0, 0), 2: (1, 1)}


def _regex_titles_and_links(html: str):
    title = re.search(r"<title[^>]*>(.*?)</title>", html, re.I | re.S)
    links = []
    for m in re.finditer(r"<a(\s[^>]*)?>", html, re.I):
        attrs = m.group(1) or ""
        h = re.search(r'href\s*=\s*"([^"]*)"', attrs, re.I)
        links.append(htmllib.unescape(h.group(1)) if h else None)
    return (htmllib.unescape(title.group(1)) if title else None), links


def test_titles_and_links_match_regex_extraction(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    rows = duckdb.sql(f"SELECT page_id, html FROM '{tables_dir}/web_pages.parquet'").fetchall()
    expected_titles, expected_links = {}, {}
    for pid, html in rows:
        t, links = _regex_titles_and_links(html)
        expected_titles[pid] = t
        for i, h in enumerate(links):
            expected_links[(pid, i)] = h
    got_titles = {r[0]: r[1] for r in web.run_page_titles(spark, tables_dir).collect()}
    got_links = {(r[0], r[1]): r[2] for r in web.run_page_links(spark, tables_dir).collect()}
    assert got_titles == expected_titles
    assert got_links == expected_links
