"""Graph loops against plain Python on small random graphs."""

from __future__ import annotations

import random
from collections import deque

from strata.operators.graph import bfs_hops, connected_components, pagerank


def _random_membership(seed, nodes=60, groups=40):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        for n in rnd.sample(range(nodes), rnd.choice([1, 1, 2, 2, 3])):
            rows.append((f"n{n:03d}", g))
    return rows


def _adjacency(rows):
    by_group = {}
    for n, g in rows:
        by_group.setdefault(g, set()).add(n)
    adj = {n: set() for n, _ in rows}
    for members in by_group.values():
        for a in members:
            adj[a] |= members - {a}
    return adj


def test_components_match_union_find(spark):
    for seed in (1, 2):
        rows = _random_membership(seed)
        df = spark.createDataFrame(rows, "node string, group int")
        got = {r["node"]: r["component"] for r in connected_components(df).collect()}
        adj = _adjacency(rows)
        seen = {}
        for start in sorted(adj):
            if start in seen:
                continue
            comp, todo = {start}, [start]
            while todo:
                x = todo.pop()
                for y in adj[x] - comp:
                    comp.add(y)
                    todo.append(y)
            label = min(comp)
            for x in comp:
                seen[x] = label
        assert got == seen


def test_bfs_matches_python(spark):
    rows = _random_membership(5)
    df = spark.createDataFrame(rows, "node string, group int")
    source = sorted({n for n, _ in rows})[0]
    got = {r["node"]: r["hops"] for r in bfs_hops(df, spark.createDataFrame([(source,)], "node string")).collect()}
    adj = _adjacency(rows)
    dist, q = {source: 0}, deque([source])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    assert got == dist


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(9)
    n = 40
    edges = {(a, b) for a in range(n) for b in range(n) if a != b and rnd.random() < 0.06}
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(sorted(edges), "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, e, tol=1e-10).collect()}
    out = {i: [b for a, b in edges if a == i] for i in range(n)}
    r = {i: 1.0 / n for i in range(n)}
    for _ in range(300):
        dangling = sum(r[i] for i in range(n) if not out[i])
        nr = {i: 0.15 / n + 0.85 * dangling / n for i in range(n)}
        for i in range(n):
            for j in out[i]:
                nr[j] += 0.85 * r[i] / len(out[i])
        r = nr
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - r[i]) / r[i] < 1e-6
