"""Page index, addresses to fetch, team ratings, keywords and cohorts, worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.html import page_text, parse_pages
from strata.functions.urls import resolve
from strata.functions.values import is_json_object
from strata.operators.graph import solve_differences
from strata.plans import ngrams, plays, reviews, web
from strata.sources.files import scan_csv
from strata.sources.tables import SCHEMAS

DAY = [dt.datetime(2017, 1, d) for d in range(1, 9)]

# reference on http://a/b/c/d;p?q, and what it means: the normal and abnormal examples of RFC 3986
EXAMPLES = """g:h g:h|g http://a/b/c/g|./g http://a/b/c/g|g/ http://a/b/c/g/|/g http://a/g|//g http://g|?y http://a/b/c/d;p?y
g?y http://a/b/c/g?y|#s http://a/b/c/d;p?q|g#s http://a/b/c/g|g?y#s http://a/b/c/g?y|;x http://a/b/c/;x|g;x http://a/b/c/g;x
. http://a/b/c/|./ http://a/b/c/|.. http://a/b/|../ http://a/b/|../g http://a/b/g|../.. http://a/|../../ http://a/|../../g http://a/g
../../../g http://a/g|/./g http://a/g|/../g http://a/g|g. http://a/b/c/g.|.g http://a/b/c/.g|g.. http://a/b/c/g..|..g http://a/b/c/..g
./../g http://a/b/g|./g/. http://a/b/c/g/|g/./h http://a/b/c/g/h|g/../h http://a/b/c/h|g;x=1/../y http://a/b/c/y
g?y/../x http://a/b/c/g?y/../x|http:g http:g"""


@pytest.mark.parametrize("example", EXAMPLES.replace("\n", "|").split("|"))
def test_resolving_references(example):
    reference, meaning = example.split(" ")
    assert resolve("http://a/b/c/d;p?q", reference) == meaning


def test_resolving_empty_references_and_paths():
    assert resolve("http://a/b?q#f", " \n") == "http://a/b?q"
    assert resolve("http://a", "x/./Y%7e") == "http://a/x/Y%7e"


def test_text_of_a_page():
    assert page_text("<!doctype html><li>a</li><li>b<br/>c&#233;d<!-- e -->f<script>g</script>h<style>i").split() == ["a", "b", "céd", "f", "h"]
    assert page_text("1 < 2 <p cla").split() == ["1", "<", "2"]
    assert page_text("a<!-- b > c").split() == ["a"]
    assert page_text(None) == ""


def test_word_index_and_lookup(spark, scratch):
    pages = spark.createDataFrame([
        (1, "u1", DAY[0], 200, "<title>Don't</title><p>DON'T st&#233;p</p>"), (2, "u2", DAY[0], 404, "<b>don't</b>"),
        (3, "u3", DAY[0], 200, "<p> ... </p>")], SCHEMAS["web_pages"])
    index = web.page_word_index(pages)
    assert {tuple(r) for r in index.collect()} == {("don't", 1, 2, 2), ("don't", 2, 1, 2), ("stép", 1, 1, 1)}
    web.write_word_index(index, f"{scratch}/index")
    found = web.look_up_word(spark, f"{scratch}/index", "don't")
    assert {tuple(r) for r in found.collect()} == {("don't", 1, 2, 2), ("don't", 2, 1, 2)}
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()


def test_addresses_to_fetch(spark):
    link = lambda *hrefs: "".join(f"<a href='{h}'>x</a>" for h in hrefs) + "<a>none</a>"
    pages = spark.createDataFrame([
        (1, "http://s.test/a/b", DAY[3], 200, link(" /new ", "../new#top", "b", "mailto:x@y", "HTTPS://o.test")),
        (2, "http://s.test/b", DAY[1], 200, link("new", "a/b", "c?x")), (3, "http://s.test/gone", DAY[0], 404, link("c?x", "b"))],
        SCHEMAS["web_pages"])
    assert [tuple(r) for r in web.crawl_frontier(pages, parse_pages(pages)).collect()] == [
        ("http://s.test/new", 3, 2, DAY[1]), ("http://s.test/c?x", 2, 2, DAY[0]), ("HTTPS://o.test", 1, 1, DAY[3])]


def test_values_from_differences(spark):
    rng = np.random.default_rng(2)
    rows, size = [], 40
    for _ in range(160):  # two groups: below and from 25
        a, b = rng.integers(0, 25, 2) if rng.random() < 0.6 else rng.integers(25, size, 2)
        if a != b:
            d, n = float(rng.normal() * 100), int(rng.integers(1, 4))
            rows += [(int(a), int(b), n, d), (int(b), int(a), n, -d)]
    left, right = np.zeros((size, size)), np.zeros(size)
    for a, b, n, d in rows:
        left[a, a] += n
        left[a, b] -= n
        right[a] += d
    expected = np.linalg.lstsq(left, right, rcond=None)[0]  # the shortest solution adds up to 0 in every group
    summed = spark.createDataFrame(rows, "a long, b long, n long, total double").groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    got = solve_differences(summed, "a", "b").collect()
    assert len(got) == len({r[0] for r in rows})
    for r in got:
        assert r["value"] == pytest.approx(expected[r.a], rel=1e-6, abs=1e-8)


def test_team_ratings(spark):
    play = lambda game, team, other, yards: (game, DAY[0], 1, 1, team, other, "Run", yards, None, None, None, 0, None, None, "")
    table = spark.createDataFrame([
        play(1, "A", "B", 10), play(1, "B", "A", 4), play(2, "B", "C", 7), play(2, "C", "B", 4), play(3, "X", "Y", 5),
        play(3, "Y", "X", 5), play(4, "Z", "A", 9)], SCHEMAS["plays"])
    # A - B = 6 and B - C = 3, so A, B, C = 5, -1, -4
    got = {r.team: (round(r.rating, 6), round(r.schedule, 6), r.games) for r in plays.team_power_ratings(table).collect()}
    assert got == {"A": (5, -1, 1), "B": (-1, 0.5, 2), "C": (-4, -1, 1), "X": (0, 0, 1), "Y": (0, 0, 1)}
    assert plays.team_power_ratings(table.limit(0)).collect() == []


def test_shares_per_year(spark):
    table = spark.createDataFrame([("a", 2000, 1, 1), ("a", 2000, 1, 1), ("b", 2000, 2, 1), ("a", 2002, 0, 1), ("b", 2003, 4, 1),
                                   ("a", 2010, 0, 1)], SCHEMAS["ngrams"])
    assert {tuple(r) for r in ngrams.ngram_shares(table).collect()} == {
        ("a", 2000, 2, 0.5, 0.25), ("b", 2000, 2, 0.5, 0.75), ("a", 2002, 0, None, 0.25), ("b", 2003, 4, 1.0, 0.75), ("a", 2010, 0, None, None)}


def test_keywords_and_cohorts(spark):
    review = lambda key, user, business, day, text: (key, user, business, 5, day, text, 0)
    y = lambda year: dt.datetime(year, 6, 1)
    table = spark.createDataFrame([
        review("1", "u", "a", y(2015), "Tea tea it's"), review("1", "u", "a", y(2015), "Tea tea it's"), review("2", "u", "b", y(2017), "it's"),
        review("3", "v", "b", y(2015), None), review("4", "w", "c", y(2016), "!")], SCHEMAS["reviews"])
    assert {tuple(r) for r in reviews.business_keywords(table, k=2).collect()} == {
        ("a", 1, "tea", 2, 1.386294), ("a", 2, "it's", 1, 0.0), ("b", 1, "it's", 1, 0.0)}
    assert {tuple(r) for r in reviews.reviewer_cohorts(table).collect()} == {(2015, 0, 2, 1.0), (2015, 2, 1, 0.5), (2016, 0, 1, 1.0)}


def test_keywords_use_more_partitions_for_more_text(spark, monkeypatch):
    table = spark.createDataFrame([(str(k), "u", f"b{k % 5}", 5, dt.datetime(2015, 6, 1), f"tea word{k}", 0) for k in range(40)],
                                  SCHEMAS["reviews"])
    usual, used = spark.conf.get("spark.sql.shuffle.partitions"), []
    expected = sorted(map(tuple, reviews.business_keywords(table).collect()))

    class Watched(reviews.StoredTable):
        def __init__(self, df):
            used.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
            super().__init__(df)

    monkeypatch.setattr(reviews, "StoredTable", Watched)
    monkeypatch.setattr(reviews, "TEXT_PER_PARTITION", 10)
    assert sorted(map(tuple, reviews.business_keywords(table).collect())) == expected
    assert used and min(used) >= 39 and spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_keywords_count_by_business_and_join_without_sorting(spark, monkeypatch):
    review = lambda key, business, text: (key, "u", business, 5, dt.datetime(2015, 6, 1), text, 0)
    rows = [review(f"l{k}", "large", f"tea w{k % 7}") for k in range(60)] + [review(f"s{k}", f"b{k % 9}", f"tea w{k}") for k in range(30)]
    rows += rows[:5] + [review("n1", None, "tea none"), review("n2", "b1", None), review("n3", "quiet", "")]
    plans = []

    class Watched(reviews.StoredTable):
        def __init__(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().__init__(df)

    monkeypatch.setattr(reviews, "StoredTable", Watched)
    found = {tuple(r) for r in reviews.business_keywords(spark.createDataFrame(rows, SCHEMAS["reviews"]), k=3).collect()}
    counts = Counter((r[2], word) for r in set(rows) for word in (r[5] or "").split())
    holding, known = Counter(word for _, word in counts), len({b for b, _ in counts if b})
    best = {b: sorted((-round(n * math.log(known / holding[w]), 6), w, n) for (x, w), n in counts.items() if x == b)[:3] for b, _ in counts}
    assert found == {(b, i, w, n, -score) for b, words in best.items() for i, (score, w, n) in enumerate(words, 1)}
    counted, scored = plans
    assert "rangepartitioning(business_id" in counted and "ShuffledHashJoin" in scored and "SortMergeJoin" not in scored


def test_json_objects_and_split_csv(spark, scratch):
    texts = ['{"a":1}', '{"a":1},1] x', '{"a":1},{"b":2}', "{}", "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(is_json_object(rows.t)).collect()] == [True, False, False, True, False, False, False]
    for name, text in (("plain", 'a.b,c\n1,"x, ""y"""\n'), ("broken", 'a.b,c\n1,"x\ny"\n')):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    assert [tuple(r) for r in scan_csv(spark, f"{scratch}/plain.csv").collect()] == [("1", 'x, "y"')]
    assert [tuple(r) for r in scan_csv(spark, f"{scratch}/broken.csv").collect()] == [("1", "x\ny")]
