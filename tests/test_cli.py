"""Command-line jobs: a batch job stored from the tables, and the genre/k entry point over
a stored catalog."""

from __future__ import annotations

import os

from strata import cli
from strata.plans import movies, web
from strata.sources.tables import read_table
from tests.conftest import data_root


def test_run_stores_result(spark, scratch):
    tables = os.path.join(data_root(), "sf0.01")
    assert cli.main(["run", "top_genres", "--tables", tables, "--out", f"{scratch}/tg"]) == 0
    stored = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/tg").collect())
    assert stored == sorted(tuple(r) for r in movies.run_top_genres(spark, tables).collect())


def test_top_actors_in_genre_arguments(spark, scratch):
    tables = os.path.join(data_root(), "sf0.01")
    movies.write_catalog(movies.movie_catalog(read_table(spark, tables, "movies")), f"{scratch}/cat")
    assert cli.main(["top-actors-in-genre", "--catalog", f"{scratch}/cat", "--genre", "Drama", "--k", "3",
                     "--out", f"{scratch}/top"]) == 0
    rows = spark.read.option("header", "true").csv(f"{scratch}/top").collect()
    assert len(rows) == 3
    cli.main(["top-actors-in-genre", "--catalog", f"{scratch}/cat", "--genre", "No Such Genre",
              "--out", f"{scratch}/none"])
    assert spark.read.option("header", "true").csv(f"{scratch}/none").count() == 0


def test_similar_pages_arguments(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    web.run_page_word_index(spark, tables, f"{scratch}/index")
    first = min(r[0] for r in read_table(spark, tables, "web_pages").select("page_id").collect())
    assert cli.main(["similar-pages", "--tables", tables, "--index", f"{scratch}/index", "--page", str(first), "--k", "2",
                     "--out", f"{scratch}/similar"]) == 0
    rows = spark.read.option("header", "true").csv(f"{scratch}/similar").collect()
    assert [r["rank"] for r in rows] == ["1", "2"] and all(r.page_id != str(first) for r in rows)
