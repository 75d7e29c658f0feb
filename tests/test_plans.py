"""Physical-plan properties of the batch jobs, and independence from partitioning."""

from __future__ import annotations

import os

import pytest

from strata.cli import JOBS
from strata.plans import movies, reviews, text
from strata.sources.tables import read_table
from tests.conftest import data_root, rows_of

# jobs whose work is Python on the executors by design: the HTML parse and the per-task
# heavy-hitter counts
PYTHON_ALLOWED = {
    "page_titles", "scoped_headings", "headings_after_skip", "table_rows", "page_links",
    "linked_cell", "page_extract", "link_in_degree", "link_rank", "heavy_hitter_words",
}
SKIP = {"attack_comment_classifier", "review_star_classifier"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_plan_has_no_cartesian_product_and_no_stray_python(spark, name):
    tables = os.path.join(data_root(), "sf0.001")
    plan = _plan(JOBS[name](spark, tables))
    assert "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan


def test_scans_are_pruned(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rv = read_table(spark, tables, "reviews")
    bz = read_table(spark, tables, "businesses")
    plan = _plan(reviews.cities_per_user(rv, bz))
    # only the two needed review columns are read; the business scan pushes its filter down
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
    assert "PushedFilters: [IsNotNull(business_id)]" in plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    tables = os.path.join(data_root(), "sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    baseline = {
        "words": sorted(rows_of(text.run_word_count(spark, tables))),
        "pairs": rows_of(movies.run_costar_pairs(spark, tables)),
        "hist": sorted(rows_of(reviews.run_cities_per_user_all(spark, tables))),
    }
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert sorted(rows_of(text.run_word_count(spark, tables))) == baseline["words"]
        assert rows_of(movies.run_costar_pairs(spark, tables)) == baseline["pairs"]
        assert sorted(rows_of(reviews.run_cities_per_user_all(spark, tables))) == baseline["hist"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
