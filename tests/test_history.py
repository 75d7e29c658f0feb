"""Stored tables that are compacted, and the history of business records. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from strata.operators import upsert
from strata.operators.upsert import VersionedTable, newest_batch
from strata.plans import businesses
from strata.sources.tables import SCHEMAS

DAY = [dt.datetime(2017, 1, d) for d in range(1, 9)]


def snapshot(key, day, stars, categories=None):
    return (key, "n", None, "s", None, categories, 1, stars, 1, DAY[day])


def test_any_arrival_order_gives_the_same_history(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACTED", 2)
    parts = [[snapshot("a", 0, 3.0), snapshot("b", 0, None)], [snapshot("a", 3, 3.0), snapshot("b", 5, None)],
             [snapshot("a", 1, 4.0), snapshot("a", 6, 3.0, ["x", "y"])], [snapshot("a", 7, 3.0, ["y", "x"]), snapshot("a", 0, 3.0)]]
    frames = [spark.createDataFrame(p, SCHEMAS["businesses"]) for p in parts]
    expected = {("a", DAY[0], DAY[1], 3.0, None), ("a", DAY[1], DAY[3], 4.0, None), ("a", DAY[3], DAY[6], 3.0, None),
                ("a", DAY[6], DAY[7], 3.0, ("x", "y")), ("a", DAY[7], None, 3.0, ("y", "x")), ("b", DAY[0], None, None, None)}
    for n, order in enumerate(list(itertools.permutations(range(4)))[::5]):
        batches = [(f"part-{k}", frames[k]) for k in order]
        businesses.merge_business_history(spark, f"{scratch}/h{n}", batches[:2])
        got = businesses.merge_business_history(spark, f"{scratch}/h{n}", batches)
        rows = [(r.business_id, r.valid_from, r.valid_to, r.stars, r.categories and tuple(r.categories)) for r in got.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_reads_open_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACTED", 3)
    schema = spark.createDataFrame([], "k int, v int").schema
    table = VersionedTable(spark, f"{scratch}/t", schema, newest_batch(["k"]))
    for n in range(1, 21):
        assert table.merge(spark.createDataFrame([(n % 4, n), (100 + n, n)], schema), f"b{n}")
    assert not table.merge(spark.createDataFrame([(0, 0)], schema), "b1")
    assert {r.k: r.v for r in table.read().collect()} == {0: 20, 1: 17, 2: 18, 3: 19} | {100 + n: n for n in range(1, 21)}
    assert len(table.applied_tags()) == 20
    opened = {os.path.basename(os.path.dirname(f)) for f in table.read().inputFiles()}
    assert opened == {"c00000001-00000009", "c00000010-00000018", "v00000019-b19", "v00000020-b20"}
    assert table.changes().where(F.col("k") == 0).agg(F.max("_version")).first()[0] == 20
