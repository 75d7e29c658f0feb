"""Results worked out by hand on small tables. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import re

import pytest

from strata.functions.html import parse_pages
from strata.plans import adhoc, businesses, labels, movies, ngrams, plays, reviews, web
from strata.sources.sql import sql_over_views
from strata.sources.tables import SCHEMAS

Y15, Y16, Y17, Y18 = (dt.datetime(y, 1, 1) for y in (2015, 2016, 2017, 2018))


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(map(repr, got)))
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got}


@pytest.fixture(scope="module")
def biz(spark):
    make = lambda i, city, categories, stars, at: (i, "n", city, "s", None, categories, 0, stars, 1, at)
    return spark.createDataFrame([
        make("a", "Mesa", ["Old"], 1.0, Y15), make("a", "Reno", ["Bars", "Food", "Bars", None], 4.0, Y16),
        make("b", "Reno", ["Food"], 2.5, Y15), make("c", "Mesa", None, 3.0, Y15)], SCHEMAS["businesses"])


@pytest.fixture(scope="module")
def rated(spark):
    return spark.createDataFrame([
        ("r1", "u", "a", 5, Y16, "abcd", 1), ("r1", "u", "a", 5, Y16, "abcd", 1), ("r2", "u", "b", 1, Y17, "ab", 2),
        ("r3", "v", "a", 4, Y17, None, 0), ("r4", "v", "a", None, Y18, "x", 7), ("r5", "v", "a", 9, Y18, "x", 7),
        ("r6", "u", "gone", 3, Y17, "abc", 4)], SCHEMAS["reviews"])


def test_review_summaries(rated, biz):
    assert rows(reviews.business_review_summary(rated, biz)) == {
        ("a", 2, 2, 4.5, Y16, Y18), ("b", 1, 1, 1.0, Y17, Y17), ("c", 0, 0, None, None, None)}
    assert rows(reviews.user_activity(rated, biz)) == {("u", 3, 3, 1, 3.0, Y16, Y17), ("v", 3, 1, 1, 4.0, Y17, Y18)}
    assert rows(reviews.city_category_review_stars(rated, biz)) == {("Reno", "Bars", 2, 4.5), ("Reno", "Food", 3, 3.333333)}
    assert rows(reviews.review_votes_by_stars(rated)) == {(5, 1, 1, 4.0), (1, 1, 2, 2.0), (4, 1, 0, None), (3, 1, 4, 3.0)}
    assert rows(reviews.category_year_ratings(rated, biz)) == {
        ("Bars", 2016, 1, 5.0), ("Food", 2016, 1, 5.0), ("Bars", 2017, 1, 4.0), ("Food", 2017, 2, 2.5)}
    assert rows(reviews.business_rating_drift(rated, biz, min_reviews=2)) == {("a", 4.0, 4.5, 2, -0.5)}


def test_user_activity_shuffles_reviews_once_before_the_join(spark, biz):
    review = lambda key, user, business, stars, at: (key, user, business, stars, at, None, 0)
    table = spark.createDataFrame([
        *[review("r1", "u", "a", 5, Y15)] * 3, review("r2", "u", "a", 1, Y17), review("r2", "v", "a", 1, Y17), review("r3", "v", None, None, None),
        review("r4", None, "c", 2, Y16), review(None, None, "c", 4, Y18), review(None, None, "c", 4, Y18)], SCHEMAS["reviews"])
    found = reviews.user_activity(table, biz)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(review_id" not in plan and len(re.findall(r"hashpartitioning\(user_id#\d+, business_id", plan)) == 1
    assert rows(found) == {("u", 2, 1, 1, 3.0, Y15, Y17), ("v", 2, 2, 1, 1.0, Y17, Y17), (None, 2, 1, 1, 3.0, Y16, Y18)}


def test_city_histograms_of_all_ratings(rated, biz):
    # u: Reno by a good and by a bad review, v: Reno by a good one
    assert rows(reviews.user_city_histograms(rated, biz)) == {("all", 1, 2), ("good", 1, 2), ("bad", 1, 1)}


def test_histogram_files_are_sorted_without_a_shuffle(spark, scratch, monkeypatch):
    plans, sink = [], reviews.sink_csv
    monkeypatch.setattr(reviews, "sink_csv", lambda df, *a, **b: (plans.append(df._jdf.queryExecution().executedPlan().toString()), sink(df, *a, **b)))
    hist = spark.createDataFrame([(k * 7 % 20, k) for k in range(20)], "cities int, users long").repartition(4)
    reviews.write_city_histogram(hist, scratch)
    file, = glob.glob(f"{scratch}/*.csv")
    with open(file) as f:
        assert f.read().split() == ['"cities","yelp', 'users"', *(f'"{c}","{u}"' for c, u in sorted((k * 7 % 20, k) for k in range(20)))]
    assert "rangepartitioning" not in plans[0]


def test_both_word_lists_come_from_one_pass_over_the_counts(spark):
    review = lambda key, stars, text: (key, "u", "a", stars, Y16, text, 0)
    table = spark.createDataFrame([
        *[review("r1", 5, "tea tea bad")] * 2, review("r2", 1, "bad tea"), review("r3", None, "tea rare"), review("r4", 3, None)], SCHEMAS["reviews"])
    found = reviews.sentiment_vocabulary(table, more_than=1)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2  # for the totals and for the words
    ratio = lambda n, total, all_n: round(math.log(n / total) - math.log(all_n / 7), 6)
    assert rows(found) == {("positive", "tea", ratio(2, 3, 4)), ("positive", "bad", ratio(1, 3, 2)),
                           ("negative", "tea", ratio(1, 2, 4)), ("negative", "bad", ratio(1, 2, 2))}
    unhappy = table.where("stars < 4")
    assert rows(reviews.sentiment_vocabulary(unhappy, more_than=0)) == {("negative", "bad", 0.0), ("negative", "tea", 0.0)}
    assert rows(reviews.positive_words(unhappy, more_than=0)) == set() == rows(reviews.sentiment_vocabulary(table.limit(0)))


def test_review_ingest_sets_invalid_rows_aside(rated):
    clean, quarantine = reviews.ingest_reviews(rated)
    assert rows(clean.select("review_id", "year")) == {("r1", 2016), ("r2", 2017), ("r3", 2017), ("r6", 2017)}
    assert rows(quarantine.select("review_id", "reason")) == {("r4", "missing stars"), ("r5", "stars outside 1-5")}


def test_statement_with_parameters(spark, rated, biz):
    got = sql_over_views(spark, adhoc.CITY_REVIEWS_QUERY, {"min_stars": 2, "since": "2017-01-01", "min_reviews": 1},
                         unique_reviews=reviews.unique_reviews(rated), current_businesses=businesses.current_businesses(biz))
    assert rows(got) == {("Reno", 1, 4.0)}


def test_genres_and_actors(spark):
    table = spark.createDataFrame([
        ("m1", "A", 2000, 8.0, ["Sci-Fi", "Drama"], ["Ann", "Bob"], Y16), ("m2", "B", 2001, 6.0, ["Sci-Fi"], ["Ann", None, "Ann"], Y16),
        ("m3", "C", 2000, 4.0, ["Drama"], ["Bob"], Y16), ("m4", "D", 2000, 9.0, None, ["Ann"], Y16)], SCHEMAS["movies"])
    assert rows(movies.genre_year_ratings(table)) == {("Sci-Fi", 2000, 1, 8.0), ("Drama", 2000, 2, 6.0), ("Sci-Fi", 2001, 1, 6.0)}
    assert rows(movies.actor_genre_counts(table)) == {
        ("Ann", "Sci-Fi", 2, 2000, 2001), ("Ann", "Drama", 1, 2000, 2000), ("Bob", "Sci-Fi", 1, 2000, 2000), ("Bob", "Drama", 2, 2000, 2000)}
    assert [tuple(r) for r in movies.top_actors_in_genre(movies.movie_catalog(table)).collect()] == [("Ann", 2), ("Bob", 1)]


def test_passers_and_penalties(spark):
    def play(game, day, kind, passer=None, outcome=None, yards=0, touchdown=0, penalty=(None, None)):
        return (game, day, 1, 1, "T", "D", kind, yards, passer, outcome, None, touchdown, *penalty, None)

    table = spark.createDataFrame([
        play(1, Y15, "Pass", "P", "Complete", 10, 1, ("T", "X")), play(1, Y15, "Pass", "P", "Incomplete Pass", 0, 0, ("T", "X")),
        play(2, Y16, "Pass", "P", None, 5, 0, (None, "Y")), play(1, Y15, "Pass", None, "Complete", 3, 0, ("A", "Y")),
        play(1, Y15, "Run", "P", "Complete", 50, 1)], SCHEMAS["plays"])
    assert [tuple(r) for r in plays.pass_attempts(table).collect()] == [(None, 1), ("P", 3)]
    assert rows(plays.touchdown_rate(table, more_than=1)) == {("P", 0.333333, 3)}
    assert rows(plays.passer_game_stats(table)) == {("P", 1, 2, 1, 10, 1), ("P", 2, 1, 0, 0, 0)}
    assert rows(plays.passer_season_stats(table)) == {("P", 2015, 2, 0.5, 1), ("P", 2016, 1, None, 0)}
    assert [tuple(r) for r in plays.top_penalized_players(table).collect()] == [("X", "T", 2), ("Y", None, 1), ("Y", "A", 1)]


def test_workers_and_agreement_rates(spark, scratch):
    vote = lambda i, worker, comment, answer, seconds: (i, "h", worker, "page", "p", comment, answer, Y16, Y16, seconds)
    table = spark.createDataFrame([
        vote("1", "w1", "c1", "1", 10), vote("1", "w1", "c1", "1", 10), vote("2", "w2", "c1", "1|2", 20),
        vote("3", "w3", "c1", "5", 30), vote("4", "w1", "c2", None, 20)], SCHEMAS["judgments"])
    assert rows(labels.worker_agreement(table)) == {("w1", 2, 1, 1.0, 15.0), ("w2", 1, 1, 1.0, 20.0), ("w3", 1, 1, 0.0, 30.0)}
    file_names = {new: old for old, new in labels.RESULT_FILE_COLUMNS.items()}
    table.toDF(*[file_names[c] for c in table.columns]).write.option("header", "true").csv(f"{scratch}/results")
    assert rows(labels.crowd_label_job(spark, f"{scratch}/results", f"{scratch}/out")) == {(0.0, 0.5, 1.0)}
    assert {r.value for r in spark.read.text(f"{scratch}/out/rates").collect()} == {
        "unanimous: 0.00", "attack_two_plus: 0.50", "attack_one_plus: 1.00"}


def test_ngrams_by_year(spark):
    table = spark.createDataFrame([("ab", 2000, 3, 1), ("abcd", 2000, 1, 1), ("ab", 2000, 1, 1), ("x", 2001, 0, 0)], SCHEMAS["ngrams"])
    assert rows(ngrams.avg_word_length_by_year(table)) == {(2000, 2.4), (2001, None)}
    assert rows(ngrams.ngram_top_per_year(table, k=1)) == {(2000, 1, "ab", 4), (2001, 1, "x", 0)}
    assert rows(ngrams.ngram_year_totals(table)) == {(2000, 3, 2, 5, 3), (2001, 1, 1, 0, 0)}


def test_extracted_page(spark):
    html = ("<title>T</title><h2>H</h2><a href='/next'>x</a>"
            "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td></tr></table>")
    pages = spark.createDataFrame([(1, "/one", Y16, 200, html), (2, "/two", Y16, 200, "")], SCHEMAS["web_pages"])
    got = {r.page_id: r for r in web.page_extract(pages, parse_pages(pages)).collect()}
    assert (got[1].url, got[1].title, list(got[1].headings)) == ("/one", "T", ["H"])
    assert (json.loads(got[1].links), json.loads(got[1].first_table)) == (["/next"], [["1", "2"]])
    assert (got[2].title, got[2].links, got[2].first_table) == (None, "[]", "[]")
