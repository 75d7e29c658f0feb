"""City guide, review bursts, recommendations, collocations, similar pages, annotation batches, attack
scores and the table audit on small tables worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from strata.plans import audit, consensus, guide, learn, text, web
from strata.sources.tables import SCHEMAS

DAY = dt.datetime(2017, 1, 1)


def business(name, city="Ann Arbor", categories=("Food",), is_open=1, updated=DAY):
    return name, name.upper(), city, "MI", None, categories and list(categories), 0, 3.0, is_open, updated


def review(number, user, place, stars, date=DAY):
    return f"r{number}", user, place, stars, date, "", 0


def test_city_guide_prefers_many_good_reviews_to_one(spark):
    businesses = spark.createDataFrame([
        business("one"), business("many", categories=("Food", "Food", None)), business("shut", is_open=0), business("none", None),
        business("bare", categories=None), business("shut", updated=DAY - dt.timedelta(1))], SCHEMAS["businesses"])
    rows = [review(0, "u", "one", 5), review(0, "u", "one", 5), review(1, "u", "none", 1), review(2, "u", "shut", 5), review(3, "u", "one", 6)]
    rows += [review(10 + i, "u", "many", 5) for i in range(8)]
    got = guide.city_guide(spark.createDataFrame(rows, SCHEMAS["reviews"]), businesses).collect()
    mean = (5 + 1 + 40) / 10
    assert {(r.city, r["rank"], r.business_id, r.reviews, r.score) for r in got} == {
        ("Ann Arbor", 1, "many", 8, round((40 + 10 * mean) / 18, 6)), ("Ann Arbor", 2, "one", 1, round((5 + 10 * mean) / 11, 6)),
        (None, 1, "none", 1, round((1 + 10 * mean) / 11, 6))}


def test_bursts_need_a_year_of_history(spark):
    rows = [review(0, "u", "old", 2, dt.datetime(2016, 1, 31)), review(1, "u", "old", 4, dt.datetime(2016, 12, 1))]
    rows += [review(10 + i, "u", "old", s, dt.datetime(2017, 1, 2 + i)) for i, s in enumerate([5, None, 0])]
    rows += [review(20 + i, "u", "new", 5, dt.datetime(2017, 1, 2)) for i in range(9)]
    got = guide.review_bursts(spark.createDataFrame(rows + rows[:3], SCHEMAS["reviews"])).collect()
    assert [tuple(r) for r in got] == [("old", dt.date(2017, 1, 1), 3, 2 / 12, 5.0, 3.0)]


def test_recommendations_follow_shared_taste(spark):
    businesses = spark.createDataFrame([business(b) for b in "abcd"] + [business("shut", is_open=0)], SCHEMAS["businesses"])
    likes = [("x", "a"), ("x", "b"), ("y", "a"), ("y", "b"), ("z", "a"), ("w", "c"), ("v", "d"), ("x", "shut"), ("y", "shut")]
    rows = [review(i, u, b, 5 if b in "ab" else 4) for i, (u, b) in enumerate(likes)] + [review(99, "lost", "unknown", 3)]
    got = guide.business_recommendations(spark.createDataFrame(rows, SCHEMAS["reviews"]), businesses).collect()
    lists = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        lists.setdefault(r.user_id, []).append(r.business_id)
    assert lists["z"] == ["b", "c", "d"]  # both admirers of b like a as well
    assert lists["x"] == ["c", "d"] and set(lists["lost"]) == set("abcd")
    assert [round(r.likeness, 6) for r in got if (r.user_id, r.business_id) == ("z", "b")] == [round(2 / math.sqrt(3 * 2), 6)]


def test_collocations_by_hand(spark):
    lines = spark.createDataFrame([(i, "New York") for i in range(6)] + [(9, "a b"), (10, "b a a a"), (11, None)], SCHEMAS["text_lines"])
    [row] = text.collocations(lines).collect()
    # ten pairs, six of them 'new york': both words occur only there
    assert (row.bigram, row.n, round(row.expected, 9)) == ("new york", 6, 3.6)
    assert row.score == pytest.approx(2 * (6 * math.log(10 / 6) + 4 * math.log(10 / 4)))


def test_similar_pages(spark, scratch):
    pages = spark.createDataFrame([(i, f"u{i}", DAY, 200, f"<p>{t}</p>") for i, t in enumerate(
        ["all cat cat dog", "all cat", "all fish", "all dog dog", "all", ""])], SCHEMAS["web_pages"])
    web.write_word_index(web.page_word_index(pages), scratch + "/index")
    index = spark.read.parquet(scratch + "/index")
    got = [tuple(r) for r in web.similar_pages(index, pages, 0).orderBy("rank").collect()]
    assert got == [(1, 1, "u1", round(2 / math.sqrt(5), 6)), (2, 3, "u3", round(1 / math.sqrt(5), 6))]
    assert web.similar_pages(index, pages, 0, k=1).count() == 1
    assert web.similar_pages(index, pages, 4).count() == web.similar_pages(index, pages, 77).count() == 0


def test_batches_hold_comments_that_lack_answers(spark):
    comments = spark.createDataFrame([("p", "1", f"1_{i}", "text") for i in range(7)], "pagename string, post_id string, comment_id string, comment string")
    votes = [("1_0", "5"), ("1_0", "1|2"), ("1_0", "6"), ("1_1", "7"), ("1_1", None), ("1_1", "5"), ("elsewhere", "5")]
    judgments = spark.createDataFrame([(f"a{i}", c, a) for i, (c, a) in enumerate(votes)] + [("a5", "1_1", "5")],
                                      "assignment_id string, comment_id string, answer string")
    got = consensus.annotation_batches(comments, judgments, size=4).collect()
    assert {r.comment_id: r.missing for r in got} == {"1_1": 2} | {f"1_{i}": 3 for i in range(2, 7)}
    assert sorted(r.batch for r in got) == [1, 1, 1, 1, 2, 2]


def test_attack_scores_cover_all_comments_and_equal_texts_alike(spark):
    words = {0: "you awful liar", 1: "what a nice picture"}
    data = [{"created_time": "2016-01-01T00:00:00+0000", "from": {"id": "1"}, "message": words[i % 2], "id": f"7_{i}"} for i in range(40)]
    pages = spark.createDataFrame([(1, "x_7", DAY, json.dumps({"data": data}))], SCHEMAS["comment_pages"])
    posts = spark.createDataFrame([("x_7", "x", dt.datetime(2010, 5, 6), "", None, 0)], SCHEMAS["posts"])
    judged = [(f"a{i}", "h", "w", "x", "x_7", f"7_{i}", "1" if i % 2 == 0 else "5", DAY, DAY, 9) for i in range(30)]
    scores = learn.comment_attack_scores(posts, pages, spark.createDataFrame(judged, SCHEMAS["judgments"])).collect()
    assert len(scores) == 40 and sum(r.label is None for r in scores) == 10
    assert all(r.attack == (int(r.comment_id[2:]) % 2 == 0) for r in scores)
    assert len({r.probability for r in scores}) == 2
    report = learn.attack_report(spark.createDataFrame(scores), posts).collect()
    assert [tuple(r) for r in report] == [("x", dt.date(2010, 5, 1), 40, 20, 0.5)]


def test_audit_counts_values_and_orphans(spark):
    long = "x" * 70
    left = spark.createDataFrame([("a", ["p", None]), ("", ["p", None]), (None, ["p"]), (long, []), (long, None), (long + "y", ["p", "null"])],
                                 "key string, items array<string>")
    right = spark.createDataFrame([("a",), (None,), (long,)], "id string")
    got = audit.data_audit({"l": left, "r": right, "e": right.where("false")}, {("l", "key"): ("r", "id"), ("e", "id"): ("r", "id")})
    assert {tuple(r) for r in got.collect()} == {
        ("l", "key", 6, 1, 4, 2), ("l", "items", 6, 1, 4, None), ("r", "id", 3, 1, 2, None), ("e", "id", 0, 0, 0, 0)}
