"""Query semantics on small hand-built tables with the expected results written out."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from strata.plans import businesses, labels, movies, plays, reviews, text
from strata.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 1, 1)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _movie(imdb, title, year, rating, genres, actors, day=1):
    return (imdb, title, year, rating, genres, actors, T0 + dt.timedelta(days=day))


@pytest.fixture
def movie_rows():
    return [
        _movie("tt1", "A", 2001, 7.0, ["Sci-Fi", "Drama"], ["Ann", "Bob", "Bob"]),
        _movie("tt1", "A", 2001, 7.5, ["Sci-Fi", "Drama"], ["Ann", "Bob"], day=5),   # later scrape
        _movie("tt2", "B", 1999, 6.0, ["Sci-Fi"], ["Ann", "Bob", "Cy"]),
        _movie("tt3", "C", 2005, None, [" Drama"], ["Ann", "Bob", "Cy"]),
        _movie("tt4", "D", 2010, 8.0, None, ["Ann", "Bob"]),                        # null genres
        _movie("tt5", "E", None, 5.0, [], []),
        _movie("tt6", "F", 2002, 9.0, ["Drama", None], ["Cy", None]),
    ]


def test_movie_counts_and_ties(spark, movie_rows):
    mv = _df(spark, "movies", movie_rows)
    assert [tuple(r) for r in movies.top_genres(mv).collect()] == [("Drama", 2), ("Sci-Fi", 2), (" Drama", 1)]
    assert [tuple(r) for r in movies.movies_per_year(mv).collect()] == [
        (None, 1), (1999, 1), (2001, 1), (2002, 1), (2005, 1)]
    # a re-scrape with a changed rating gives two rows
    assert [tuple(r) for r in movies.movies_in_genre(mv).collect()] == [
        ("A", 2001, 7.5), ("A", 2001, 7.0), ("B", 1999, 6.0)]
    assert [tuple(r) for r in movies.top_actors_since(mv).collect()] == [("Ann", 2), ("Bob", 2), ("Cy", 2)]
    # tt4 has null genres, so Ann and Bob share tt1, tt2, tt3 only
    assert [tuple(r) for r in movies.costar_pairs(mv).collect()] == [("Ann", "Bob", 3)]


def test_kept_record_tie_breaks(spark):
    rows = [
        _movie("tt9", "Z", 2000, 6.0, ["X"], ["P"], day=3),
        _movie("tt9", "Y", 2000, 6.0, ["X"], ["P"], day=3),
        _movie("tt9", "W", 2000, None, ["X"], ["P"], day=3),
        _movie("tt9", "V", 2000, 9.0, ["X"], ["P"], day=1),
    ]
    cat = movies.movie_catalog(_df(spark, "movies", rows))
    assert [tuple(r) for r in cat["movie"].collect()] == [("tt9", "Y", 2000, 6.0, 1, 1)]


def test_most_used_word_ties_to_greatest_word(spark):
    lines = spark.createDataFrame([(1, "b a B A"), (2, "   "), (3, "it's IT'S")], SCHEMAS["text_lines"])
    assert [tuple(r) for r in text.most_used_word(lines).collect()] == [(2, "it's")]
    counts = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert counts == {"a": 2, "b": 2, "it's": 2}


def _biz(bid, city, hoods, cats, reviews_n, stars, day=0):
    return (bid, "n", city, "S", hoods, cats, reviews_n, stars, 1, T0 + dt.timedelta(days=day))


def test_neighborhoods_and_categories(spark):
    rows = [
        _biz("b1", "Aville", None, ["Food", "Food"], 10, 4.0),
        _biz("b2", "Aville", [], ["Food"], 5, 3.5),
        _biz("b3", "Aville ", ["North", "Central"], None, 1, 4.5),
        _biz("b3", "Aville ", ["North"], ["Bar"], 2, 2.0, day=-1),       # older snapshot
        _biz("b4", None, ["North"], [], 7, None),
    ]
    bz = _df(spark, "businesses", rows)
    assert [tuple(r) for r in businesses.neighborhood_stats(bz).collect()] == [
        (None, "North", 1, 7, 0),
        ("Aville", "Unknown", 2, 15, 1),
        ("Aville ", "Central", 1, 1, 1),
        ("Aville ", "North", 1, 1, 1),
    ]
    assert sorted(tuple(r) for r in businesses.avg_stars_by_category(bz).collect()) == [("Food", (4.0 + 4.0 + 3.5) / 3)]


def _rev(rid, user, biz, stars, text_value="t", day=0):
    return (rid, user, biz, stars, T0 + dt.timedelta(days=day), text_value, 0)


def test_city_histograms(spark):
    bz = _df(spark, "businesses", [_biz(f"b{i}", c, None, None, 1, 3.0) for i, c in enumerate(["X", "Y", "Z", "x", None])])
    rv = _df(spark, "reviews", [
        _rev("r1", "u1", "b0", 5), _rev("r2", "u1", "b1", 1), _rev("r3", "u1", "b2", 4), _rev("r4", "u1", "b3", 4),
        _rev("r5", "u2", "b4", 5),                        # only a null city: 0 cities
        _rev("r6", "u3", "unknown", 2),                   # unknown business: 0 cities
        _rev("r7", "u4", "b0", 3), _rev("r8", "u4", "b0", None),
    ])
    assert [tuple(r) for r in reviews.cities_per_user_all(rv, bz).orderBy("cities").collect()] == [
        (1, 1), (2, 0), (3, 0), (4, 1)]
    assert sorted(tuple(r) for r in reviews.cities_per_user_good(rv, bz).collect()) == [(0, 1), (3, 1)]
    assert sorted(tuple(r) for r in reviews.cities_per_user_bad(rv, bz).collect()) == [(0, 1), (1, 1)]


def test_sentiment_threshold_is_strict(spark):
    rows = [_rev(f"r{i}", "u", "b", 5, "good good") for i in range(3)] + [_rev("r9", "u", "b", 1, "bad good")]
    rows.append(rows[0])                                   # a re-delivered review
    rv = _df(spark, "reviews", rows)
    pos = {r["word"]: r["score"] for r in reviews.positive_words(rv, more_than=6).collect()}
    # good: 7 of 8 tokens overall, 6 of 6 in five-star reviews
    assert pos == {"good": pytest.approx(math.log(6 / 6) - math.log(7 / 8))}
    assert reviews.positive_words(rv, more_than=7).count() == 0


def _play(game, off, dfn, ptype, yards, passer=None, outcome=None, td=0, pen_team=None, pen_player=None):
    return (game, T0, 1, 1, off, dfn, ptype, yards, passer, outcome, None, td, pen_team, pen_player, "d")


def test_play_metrics(spark):
    rows = [
        _play(1, "A", "B", "Pass", 10, "p1", "Complete", 1), _play(1, "A", "B", "Pass", 10, "p1", "Complete", 1),
        _play(1, "A", "C", "Run", 5), _play(1, "B", "A", "Pass", 3, "p2", None),
        _play(1, "B", "A", "Pass", 4, "p2", "Incomplete Pass"), _play(2, "C", "A", "Run", 7),
        _play(2, None, None, "Timeout", 0, pen_team="A", pen_player="x"),
        _play(3, "A", "B", "Pass", 1, None, "Complete", pen_team="B", pen_player="y"),
    ]
    pl = _df(spark, "plays", rows)
    # game 1: (A,B)=20, (A,C)=5, (B,A)=7 -> A: (20-7)+(5-7)=11; B: (7-20)+(7-5)=-11
    assert [tuple(r) for r in plays.mean_yard_margin(pl).collect()] == [("A", 11.0), ("B", -11.0)]
    assert [tuple(r) for r in plays.run_pass_ratio(pl).collect()] == [("A", 1 / 3), ("C", None)]
    comp = {r["passer"]: (r["accuracy"], r["attempts"]) for r in plays.completion_rate(pl, None).collect()}
    assert comp == {"p1": (1.0, 2), "p2": (0.0, 2), None: (1.0, 1)}
    totals = {(r["GameID"], r["team"]): tuple(r)[2:] for r in plays.team_game_totals(pl).collect()}
    assert totals[(1, "A")] == (3, 2, 1, 25, 2, 0) and totals[(3, "A")] == (1, 1, 0, 1, 0, 0)
    assert (2, "A") not in totals


def _assign(aid, comment, answer, worker="w", pagename="pg"):
    return (aid, "h", worker, pagename, "p", comment, answer, T0, T0, 10)


def test_votes_and_agreement(spark):
    rows = [
        _assign("a1", "c1", "1|2"), _assign("a2", "c1", "2|2"), _assign("a2", "c1", "2|2"),
        _assign("a3", "c1", "1"), _assign("a4", "c2", "7"), _assign("a5", "c2", ""),
        _assign("a6", "c2", None, pagename="aa"), _assign("a7", "c3", "5|6"), _assign("a8", "c3", "5"),
        _assign("a9", "c3", "5"),
    ]
    j = _df(spark, "judgments", rows)
    tally = {r["comment_id"]: tuple(r) for r in labels.vote_tally(j).collect()}
    assert tally["c1"] == ("pg", "p", "c1", 2, 3, 0, 0, 0, 0)
    assert tally["c2"] == ("aa", "p", "c2", 0, 0, 0, 0, 0, 0)
    assert tally["c3"] == ("pg", "p", "c3", 0, 0, 0, 0, 3, 1)
    rates = labels.agreement_rates(labels.vote_tally(j)).first()
    # cells equal to 3: c1 answer_2, c3 answer_5; attack cells >= 2: c1 answer_1, answer_2
    assert (rates["unanimous"], rates["attack_two_plus"], rates["attack_one_plus"]) == (2 / 3, 2 / 3, 2 / 3)
    majority = {r["comment_id"]: (r["top_code"], r["attack"]) for r in labels.majority_labels(j).collect()}
    assert majority == {"c1": (2, True), "c3": (5, False)}


def test_business_merge_ignores_older_snapshots(spark, scratch):
    new = _df(spark, "businesses", [_biz("b1", "X", None, ["A"], 9, 4.5, day=5), _biz("b2", "Y", None, None, 1, 2.0)])
    old = _df(spark, "businesses", [_biz("b1", "x ", None, ["A"], 3, 3.0, day=1), _biz("b3", "Z", [], [], 2, None)])
    path = f"{scratch}/businesses"
    businesses.merge_business_snapshots(spark, path, [("s-new", new), ("s-old", old)])
    merged = businesses.merge_business_snapshots(spark, path, [("s-new", new), ("s-old", old)])
    got = {r["business_id"]: (r["city"], r["review_count"], r["stars"]) for r in merged.collect()}
    assert got == {"b1": ("X", 9, 4.5), "b2": ("Y", 1, 2.0), "b3": ("Z", 2, None)}
