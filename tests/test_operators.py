"""Operators checked against brute-force Python on small built inputs."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.aggregates import histogram_dense, histogram_sparse
from strata.operators.joins import cooccurring_pairs
from strata.operators.ordering import hash_sample, top_k_per_group, with_position
from strata.operators.reshape import first_per_key, latest_per_key
from strata.operators.sketches import heavy_hitters
from strata.operators.upsert import VersionedTable


def test_histogram_dense_fills_gaps_and_drops_zero(spark):
    per_user = spark.createDataFrame([(u, c) for u, c in [("a", 0), ("b", 1), ("c", 4), ("d", 4)]], "user string, cities int")
    dense = histogram_dense(histogram_sparse(per_user, "cities", "users"), "cities", "users")
    assert sorted(map(tuple, dense.collect())) == [(1, 1), (2, 0), (3, 0), (4, 2)]


def test_histogram_dense_of_empty_input_is_empty(spark):
    empty = spark.createDataFrame([], "cities int, users bigint")
    assert histogram_dense(empty, "cities", "users").count() == 0


def test_with_position_matches_sorted_order_across_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"k{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(13)
    got = with_position(df, [F.desc("v"), F.asc("k")]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r["v"], r["k"]) for r in by_pos] == expected


def test_hash_sample_is_md5_order(spark):
    ids = [f"{i}_{i * 7 % 13}" for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "comment_id string").repartition(5)
    got = [r[0] for r in hash_sample(df, "comment_id", 25, 12345).collect()]
    expected = sorted(ids, key=lambda i: (hashlib.md5(f"12345:{i}".encode()).hexdigest(), i))[:25]
    assert got == expected
    assert hash_sample(df.limit(10), "comment_id", 25).count() == 10


def test_latest_and_first_per_key(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, None), ("b", 5, None)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    assert sorted(map(tuple, latest_per_key(df, ["k"], [F.col("t")]).collect())) == [("a", 3, "y"), ("b", 5, None)]
    assert sorted(map(tuple, first_per_key(df, ["k"], [F.col("t")]).collect())) == [("a", 1, "x"), ("b", 5, None)]


def test_cooccurring_pairs_against_brute_force(spark):
    rnd = random.Random(3)
    groups = {g: set(rnd.sample(range(30), rnd.randint(0, 8))) for g in range(200)}
    rows = [(g, f"i{x:02d}") for g, xs in groups.items() for x in xs] + [(1, None), (2, "i01"), (2, "i01")]
    df = spark.createDataFrame(rows, "g int, item string")
    got = {(r["item_a"], r["item_b"]): r["support"] for r in cooccurring_pairs(df, "g", "item", 4).collect()}
    counts = Counter()
    members = {}
    for g, x in rows:
        if x is not None:
            members.setdefault(g, set()).add(x)
    for xs in members.values():
        for a, b in itertools.combinations(sorted(xs), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 4}


def _brute_pairs(rows, minimum):
    members = {}
    for g, x in rows:
        if x is not None and g is not None:
            members.setdefault(g, set()).add(x)
    counts = Counter()
    for xs in members.values():
        for a, b in itertools.combinations(sorted(xs), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= minimum}


def test_cooccurring_pairs_with_a_giant_group(spark):
    rnd = random.Random(5)
    rows = [(0, f"i{x:03d}") for x in range(400)]          # one group holding most items
    rows += [(g, f"i{x:03d}") for g in range(1, 120) for x in rnd.sample(range(400), rnd.randint(1, 6))]
    rows += [(500, f"i{x:03d}") for x in range(0, 400, 3)]  # a second large group
    df = spark.createDataFrame(rows, "g int, item string").repartition(7)
    for minimum in (2, 3, 4):
        pairs = cooccurring_pairs(df, "g", "item", minimum)
        got = {(r["item_a"], r["item_b"]): r["support"] for r in pairs.collect()}
        assert got == _brute_pairs(rows, minimum)


def test_cooccurring_pairs_in_blocks(spark):
    rnd = random.Random(7)
    rows = [(g, g // 3, f"i{x:02d}") for g in range(200) for x in rnd.sample(range(30), rnd.randint(0, 8))]
    df = spark.createDataFrame(rows, "g int, thing int, item string")
    for counted, of in ((None, 0), ("thing", 1)):
        held = {}
        for row in rows:
            held.setdefault(row[2], {}).setdefault(row[0], row[of])
        counts = {(a, b): len({held[a][g] for g in held[a].keys() & held[b].keys()}) for a, b in itertools.combinations(sorted(held), 2)}
        for per_task in (5, 27, 1000):  # all items, some or none are common
            got = cooccurring_pairs(df, "g", "item", 3, counted=counted, per_task=per_task).collect()
            assert {(r.item_a, r.item_b): r.support for r in got} == {k: v for k, v in counts.items() if v >= 3}
            assert len(got) == len({(r.item_a, r.item_b) for r in got})


def _shuffled_rows(plan) -> int:
    """Rows written by all shuffles of an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_rows(plan.plan())
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_cooccurring_pairs_moves_groups_and_not_their_pairs(spark):
    side = 40  # every item stands in one row and one column: 62,400 pairs, each listed once
    rows = [(f"{axis}{line}", f"{i}-{j}") for i in range(side) for j in range(side) for axis, line in (("row", i), ("column", j))]
    df = spark.createDataFrame(rows + [("more", "0-0"), ("more", "0-1")], "g string, item string")
    pairs = cooccurring_pairs(df, "g", "item", 2)
    assert [tuple(r) for r in pairs.collect()] == [("0-0", "0-1", 2)]
    assert 0 < _shuffled_rows(pairs._jdf.queryExecution().executedPlan()) < 3 * len(rows)


def test_top_k_per_group(spark):
    rows = [(y, f"w{i}", (i * 37) % 11) for y in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "y int, w string, n int")
    got = top_k_per_group(df, ["y"], [F.desc("n"), F.asc("w")], 5).collect()
    for y in range(3):
        exp = sorted([r for r in rows if r[0] == y], key=lambda r: (-r[2], r[1]))[:5]
        mine = sorted([r for r in got if r["y"] == y], key=lambda r: r["rank"])
        assert [(r["y"], r["w"], r["n"]) for r in mine] == exp


def test_heavy_hitters_bounds_on_skewed_tokens(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    docs = [rnd.choices(vocab, weights, k=rnd.randint(0, 60)) for _ in range(3000)]
    df = spark.createDataFrame([(d,) for d in docs], "tokens array<string>").repartition(16)
    got = {r["item"]: r["n_estimate"] for r in heavy_hitters(df, 0.005, 0.0008).collect()}
    exact = Counter(t for d in docs for t in d)
    total = sum(exact.values())
    for w, n in exact.items():
        if n >= 0.005 * total:
            assert w in got
        if n < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total


def test_versioned_table_is_idempotent_and_order_free(spark, scratch):
    schema = "k string, t int, v string"
    batches = [
        ("b1", spark.createDataFrame([("a", 2, "new"), ("b", 1, "x")], schema)),
        ("b0", spark.createDataFrame([("a", 1, "old"), ("c", 7, "y")], schema)),
    ]
    table = VersionedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema,
                           lambda rows: latest_per_key(rows, ["k"], [F.col("t")]))

    for tag, b in batches + batches:
        table.merge(b, tag)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2, "new"), ("b", 1, "x"), ("c", 7, "y")]
    assert table.applied_tags() == {"b0", "b1"}
