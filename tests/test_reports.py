"""Combined reports hold exactly the rows of their parts, numbered in each part's order."""

from __future__ import annotations

import os

from strata.plans import movies, plays
from strata.sources.tables import read_table
from tests.conftest import data_root, norm


def _tables():
    return os.path.join(data_root(), "sf0.01")


def test_movie_report_sections(spark):
    mv = read_table(spark, _tables(), "movies")
    report = movies.movie_report(mv).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r["section"], []).append(r)
    expected = {
        "top_genres": [(r["genre"], None, None, float(r["movies"])) for r in movies.top_genres(mv).collect()],
        "movies_per_year": [(None, None, r["year"], float(r["movies"])) for r in movies.movies_per_year(mv).collect()],
        "movies_in_genre": [(r["title"], None, r["year"], r["rating"]) for r in movies.movies_in_genre(mv).collect()],
        "top_actors_since": [(r["actor"], None, None, float(r["movies"])) for r in movies.top_actors_since(mv).collect()],
        "costar_pairs": [(r["actor_a"], r["actor_b"], None, float(r["movies"])) for r in movies.costar_pairs(mv).collect()],
    }
    assert set(by_section) == set(expected)
    for section, rows in expected.items():
        got = sorted(by_section[section], key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
        assert [norm((r["name_a"], r["name_b"], r["year"], r["value"])) for r in got] == [norm(x) for x in rows]


def test_plays_report_sections(spark):
    pl = read_table(spark, _tables(), "plays")
    report = plays.plays_report(pl).collect()
    expected = {
        "mean_yard_margin": [(r["team"], None, r["mean_delta"]) for r in plays.mean_yard_margin(pl).collect()],
        "run_pass_ratio": [(r["team"], None, r["ratio"]) for r in plays.run_pass_ratio(pl).collect()],
        "top_penalized_players": [(r["player"], r["team"], float(r["penalties"])) for r in plays.top_penalized_players(pl).collect()],
    }
    for section, rows in expected.items():
        got = sorted([r for r in report if r["section"] == section], key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
        assert [norm((r["name"], r["team"], r["value"])) for r in got] == [norm(x) for x in rows]


def test_passer_report_is_the_union(spark):
    pl = read_table(spark, _tables(), "plays")
    got = sorted((norm(tuple(r)) for r in plays.passer_report(pl).collect()), key=repr)
    exp = (
        [("pass_attempts", r["passer"], None, r["attempts"]) for r in plays.pass_attempts(pl).collect()]
        + [("completion_rate",) + tuple(r) for r in plays.completion_rate(pl).collect()]
        + [("touchdown_rate",) + tuple(r) for r in plays.touchdown_rate(pl).collect()]
    )
    assert got == sorted((norm(x) for x in exp), key=repr)
