"""Hand-written expectations for cases that small tables show best. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

from strata.functions.html import parse_page
from strata.operators.graph import connected_components
from strata.plans import businesses, movies, reviews
from strata.sources.sinks import sink_csv
from strata.sources.tables import SCHEMAS

DAY = dt.datetime(2017, 1, 1)


def test_a_long_path_is_one_component(spark):
    links = spark.range(300).selectExpr("explode(array(id, id + 1)) AS node", "id AS group")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}


def test_actors_of_different_scrapes_are_no_pair(spark):
    rows = [(f"tt{i}", "t", 2000, 5.0, ["Drama"], cast, DAY) for i in range(3) for cast in (["Ann"], ["Bob"], ["Cy", "Di"])]
    got = movies.costar_pairs(spark.createDataFrame(rows, SCHEMAS["movies"])).collect()
    assert [tuple(r) for r in got] == [("Cy", "Di", 3)]


def test_later_snapshots_of_a_grown_table_are_merged(spark, scratch):
    biz = lambda k, n: (k, "n", "c", "s", None, None, n, 3.0, 1, DAY + dt.timedelta(n))
    first = spark.createDataFrame([biz("a", 1), biz("b", 1)], SCHEMAS["businesses"])
    grown = first.union(spark.createDataFrame([biz("a", 2), biz("z", 1)], SCHEMAS["businesses"]))
    for table in (first, grown):
        merged = businesses.merge_business_snapshots(spark, f"{scratch}/b", businesses.snapshot_batches(table))
    assert {(r.business_id, r.review_count) for r in merged.collect()} == {("a", 2), ("b", 1), ("z", 1)}


def test_a_nested_table_keeps_the_outer_cell():
    page = parse_page("<table><tr><td>a<table><tr><td>in</td><td>ner</td></tr></table>z</td><td>next</td></tr></table>")
    assert page.tables == [[["ainnerz", "next"]], [["in", "ner"]]]


def test_csv_text_is_quoted(spark, scratch):
    sink_csv(spark.createDataFrame([("plain", 'a "b"')], "x string, y string"), f"{scratch}/c", single_file=True)
    assert [r.value for r in spark.read.text(f"{scratch}/c").collect()] == ['"x","y"', '"plain","a ""b"""']


def test_sentiment_vocabulary_scores(spark):
    texts = [("good good food", 5)] * 3 + [("bad food", 1)] * 3
    rows = [(f"r{i}", "u", "b", stars, DAY, text, 0) for i, (text, stars) in enumerate(texts)]
    got = reviews.sentiment_vocabulary(spark.createDataFrame(rows, SCHEMAS["reviews"]), more_than=2).collect()
    scores = {(r.polarity, r.word): round(r.score, 6) for r in got}
    # 9 words in good reviews, 6 in bad ones, 15 in all
    share = {("positive", "good"): (6 / 9) / (6 / 15), ("positive", "food"): (3 / 9) / (6 / 15),
             ("negative", "bad"): (3 / 6) / (3 / 15), ("negative", "food"): (3 / 6) / (6 / 15)}
    assert scores == {k: round(math.log(v), 6) for k, v in share.items()}


def test_review_job_from_damaged_dumps(spark, scratch):
    review = lambda i, user, biz, stars, text: json.dumps(
        {"review_id": i, "user_id": user, "business_id": biz, "stars": stars, "date": "2017-01-01T00:00:00", "text": text})
    whole = [review("r1", "u", "a", 5, "good\nfood 😀"), review("r2", "u", "b", 1, "bad food"), review("r3", "v", "a", 3, None),
             review("r4", "w", "gone", 5, 'a "good" one')]
    # damaged on purpose: cut short, an array, text behind the object, a wrong type
    damaged = [whole[0][:40], f"[{whole[1]}]", whole[2] + " x", whole[2] + "] x", whole[3].replace("5", '"five"'), "7"]
    business = lambda i, city: json.dumps({"business_id": i, "city": city, "updated_at": "2017-01-01T00:00:00"})
    lines = {"reviews": [*whole, *damaged, ""], "businesses": [business("a", "Reno"), business("b", "Mesa"), '{"business_id": ']}
    for name, rows in lines.items():
        spark.createDataFrame([(r,) for r in rows], "value string").write.text(f"{scratch}/{name}")
    got = reviews.review_dump_job(spark, f"{scratch}/reviews", f"{scratch}/businesses", f"{scratch}/out", more_than=1).collect()
    cities = {(r.section, r.item): r.value for r in got if r.section in ("all", "good", "bad")}
    assert cities == {("all", "1"): 1, ("all", "2"): 1, ("good", "0"): 1, ("good", "1"): 1, ("bad", "1"): 1}
    # 5 words in good reviews, 2 in bad ones, 7 in all
    words = {(r.section, r.item): round(r.value, 6) for r in got if r.section in ("positive", "negative")}
    assert words == {("positive", "good"): round(math.log(7 / 5), 6), ("positive", "food"): round(math.log((1 / 5) / (2 / 7)), 6),
                     ("negative", "food"): round(math.log((1 / 2) / (2 / 7)), 6)}
    rejected = {r.value for r in spark.read.text(f"{scratch}/out/rejected/reviews").collect()}
    assert rejected == set(damaged)


def test_merging_empty_snapshots_changes_nothing(spark, scratch):
    empty = spark.createDataFrame([], SCHEMAS["businesses"])
    assert businesses.merge_business_snapshots(spark, f"{scratch}/b", businesses.snapshot_batches(empty)).count() == 0
