"""Approximate answers within their stated bounds, and classifiers above their thresholds."""

from __future__ import annotations

import os

import pytest

from strata.plans import learn, reviews, text
from strata.sources.tables import read_table
from tests.conftest import data_root, duck_rows


@pytest.fixture(scope="module")
def tables(spark):
    return os.path.join(data_root(), "sf0.01")


def test_distinct_words_within_two_percent(spark, tables):
    row = text.run_approx_distinct_words(spark, tables).first()
    exact = duck_rows("SELECT count(*), sum(n) FROM (" + text.WORD_COUNT_SQL + ")", tables)[0]
    assert abs(row["distinct_words"] - exact[0]) <= 0.02 * exact[0]
    assert row["tokens"] == exact[1]


def test_users_per_city_within_five_percent(spark, tables):
    got = {r["city"]: r["users"] for r in reviews.run_approx_users_per_city(spark, tables).collect()}
    exact = dict(duck_rows(reviews.APPROX_USERS_PER_CITY_SQL, tables))
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n


def test_length_quantiles_within_rank_tolerance(spark, tables):
    lengths = duck_rows(
        "WITH u AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date) = 1) "
        "SELECT stars, list(length(text)) FROM u WHERE stars BETWEEN 1 AND 5 AND text IS NOT NULL GROUP BY stars",
        tables,
    )
    got = {r["stars"]: r for r in reviews.run_approx_review_length_quantiles(spark, tables).collect()}
    assert set(got) == {s for s, _ in lengths}
    for stars, ls in lengths:
        ls = sorted(ls)
        n = len(ls)
        assert got[stars]["texts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[stars][col]
            lo = sum(1 for x in ls if x < v) / n
            hi = sum(1 for x in ls if x <= v) / n
            assert lo - 0.01 <= q <= hi + 0.01


def test_review_classifier_accuracy(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = learn.review_star_classifier(read_table(spark, tables, "reviews")).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["review_id"][-1] in "ABCDEF" for r in rows)
    assert sum(r["label"] == r["prediction"] for r in rows) / len(rows) >= 0.80


def test_attack_classifier_balanced_recall(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = learn.attack_comment_classifier(read_table(spark, tables, "judgments"),
                                           read_table(spark, tables, "comment_pages")).collect()
    assert all(r["comment_id"][-1] in "01" for r in rows)
    pos = [r for r in rows if r["label"] == 1]
    neg = [r for r in rows if r["label"] == 0]
    def recall(xs):
        return sum(r["prediction"] == r["label"] for r in xs) / len(xs)

    assert (recall(pos) + recall(neg)) / 2 >= 0.75
