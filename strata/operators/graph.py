"""Iterative graph computations as DataFrame loops.

Graphs are given as membership rows ``(node, group)`` (a bipartite node-group graph: two
nodes are linked when they share a group) or as edge rows ``(src, dst)``. Each iteration is
a few joins and aggregates; state is checkpointed to the shared checkpoint folder every
round, which cuts the lineage and lets the loop survive executor loss. The loops stop when
an iteration changes nothing (or the change is below a tolerance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import (
    cut_lineage,
    cut_lineage_partitioned,
    fixed_partitioning,
    StoredTable,
    partitions_for,
    shuffle_partitions,
)


def edge_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected edge list. Output: ``node, component`` for every
    node on an edge between two different nodes, ``component`` being its smallest node.

    Alternates two star contractions until the edges stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. That halves paths
    instead of walking them, so a path of a million nodes takes tens of rounds. Rows with a
    null end are ignored.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    table = StoredTable(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct()
    )
    before = fingerprint(table.rows)
    while before[0]:
        e = table.rows
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(nearest.withColumnRenamed("m", "v")).distinct()
        )
        contracted = StoredTable(small)
        table.drop()
        table, after = contracted, fingerprint(contracted.rows)
        if after == before:
            break
        before = after
    stars = table.rows
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its component (nodes linked through shared
    groups). Output: ``node, component``.

    Every member is linked to the smallest member of its group, so the number of links is that
    of the memberships, never that of the pairs in a group.
    """
    m = members.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct()
    heads = m.groupBy("grp").agg(F.min("node").alias("head"))
    links = StoredTable(m.join(heads, "grp").select("node", "head").distinct()).rows
    found = edge_components(links, "node", "head")
    return links.select("node").distinct().join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def bfs_hops(members: DataFrame, source: DataFrame, node: str = "node", group: str = "group",
             rows_per_partition: int = 2_000_000) -> DataFrame:
    """Fewest links from the source node(s) to every reachable node, two nodes being linked
    when they share a group. ``source`` has one column ``node``. Output: ``node, hops``.

    Each round expands the frontier to its groups (skipping groups already expanded) and
    those groups to new nodes. Memberships are kept partitioned by node and by group so the
    rounds shuffle only frontier-sized data.
    """
    m = _cut(members.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct())
    spark = members.sparkSession
    parts = partitions_for(m.count(), rows_per_partition)
    with shuffle_partitions(spark, parts), fixed_partitioning(spark):
        by_node = cut_lineage_partitioned(m, "node", parts)
        by_group = cut_lineage_partitioned(m, "grp", parts)
        frontier = cut_lineage_partitioned(
            source.select(F.col(source.columns[0]).alias("node")).distinct(), "node", parts
        )
        visited = frontier.withColumn("hops", F.lit(0))
        seen_groups = None
        hops = 0
        while True:
            groups = by_node.join(frontier, "node", "left_semi").select("grp").distinct()
            if seen_groups is not None:
                groups = groups.join(seen_groups, "grp", "left_anti")
            groups = cut_lineage_partitioned(groups, "grp", parts)
            reached = by_group.join(groups, "grp", "left_semi").select("node").distinct()
            new = cut_lineage_partitioned(reached.join(visited, "node", "left_anti"), "node", parts)
            hops += 1
            seen_groups = groups if seen_groups is None else cut_lineage_partitioned(
                seen_groups.unionByName(groups), "grp", parts
            )
            if new.limit(1).count() == 0:
                break
            visited = cut_lineage_partitioned(visited.unionByName(new.withColumn("hops", F.lit(hops))), "node", parts)
            frontier = new
    return visited.select(F.col("node").alias(node), F.col("hops").cast("int").alias("hops"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             check_every: int = 10,
             rows_per_partition: int = 2_000_000) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly; ranks sum to 1.

    ``nodes`` has ``id``; ``edges`` has ``src, dst`` (repeats and self loops are the
    caller's choice). When the teleport and dangling distributions are both uniform, the
    PageRank vector is the normalised solution y / sum(y) of y = d * P'y + (1 - d)/N, where P
    has empty rows for dangling nodes. Iterating that system needs no per-round global sum,
    so each round is one join and one aggregate over the previous vector.

    The weighted edges are hash-partitioned by source once and the rank vector by node id,
    with the same partition count (proportional to the edge count), so a round shuffles only the per-destination
    contributions; the edges never move again. Rounds chain in one plan between
    checkpoints; convergence (largest relative change below ``tol``) is checked at each.
    Output: ``id, rank``.
    """
    spark = nodes.sparkSession
    e = cut_lineage(edges.select("src", "dst").distinct())
    n_edges = e.count()
    parts = partitions_for(n_edges, rows_per_partition)
    ids = cut_lineage_partitioned(nodes.select("id").distinct(), "id", parts)
    n_nodes = ids.count()
    if n_nodes == 0:
        return ids.withColumn("rank", F.lit(None).cast("double"))
    outdeg = e.groupBy("src").agg(F.count("*").alias("deg"))
    weighted = cut_lineage_partitioned(
        e.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w")), "src", parts
    )
    base = (1.0 - damping) / n_nodes
    y = cut_lineage_partitioned(ids.withColumn("y", F.lit(base)), "id", parts)

    def step(prev: DataFrame, keep_old: bool) -> DataFrame:
        ranks = prev.select(F.col("id").alias("src"), "y").hint("shuffle_hash")
        contrib = (
            weighted.join(ranks, "src")
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("y") * F.col("w")).alias("c"))
        )
        left = prev if keep_old else ids
        return left.join(contrib.hint("shuffle_hash"), "id", "left").select(
            "id",
            (F.lit(base) + F.coalesce(F.col("c"), F.lit(0.0))).alias("y_new"),
            *([F.col("y").alias("y_old")] if keep_old else []),
        )

    with shuffle_partitions(spark, parts):
        with fixed_partitioning(spark):
            while True:
                for _ in range(check_every - 1):
                    y = step(y, keep_old=False).withColumnRenamed("y_new", "y")
                checked = cut_lineage_partitioned(step(y, keep_old=True), "id", parts)
                delta = checked.agg(F.max(F.abs(F.col("y_new") - F.col("y_old")) / F.col("y_new"))).first()[0]
                y = checked.select("id", F.col("y_new").alias("y"))
                if delta is None or delta < tol:
                    break
    total = y.agg(F.sum("y").alias("_t"))
    return y.crossJoin(F.broadcast(total)).select("id", (F.col("y") / F.col("_t")).alias("rank"))


def solve_differences(edges: DataFrame, node: str, other: str, tolerance: float = 1e-10,
                      rows_per_partition: int = 2_000_000) -> DataFrame:
    """Values whose differences fit measured ones best: ``node, value``.

    ``edges`` lists every pair in both directions with ``n`` measurements of ``node``'s value minus
    ``other``'s that sum to ``total``. The least-squares solution makes each value the mean over its
    measurements of the measurement plus the other's value. It is unique once the values of each
    connected group add up to 0.

    That sparse symmetric system is solved by conjugate gradients: a round is one join over the
    edges and one sum, and only four numbers reach the driver. The error norm falls by ``tolerance``.
    """
    edges = StoredTable(edges.select(F.col(node).alias("node"), F.col(other).alias("other"), "n", "total")).rows
    totals = edges.groupBy("node").agg(F.sum("n").alias("degree"), F.sum("total").cast("double").alias("left"))
    state = totals.select("node", "degree", F.lit(0.0).alias("value"), "left", F.col("left").alias("step"))
    stored, goal = None, None
    with shuffle_partitions(edges.sparkSession, partitions_for(edges.count(), rows_per_partition)):
        while True:
            steps = state.select(F.col("node").alias("other"), F.col("step").alias("_step"))
            pulled = edges.join(steps, "other").groupBy("node").agg(F.sum(F.col("n") * F.col("_step")).alias("_pull"))
            before, stored = stored, StoredTable(state.join(pulled, "node").select(
                "*", (F.col("degree") * F.col("step") - F.col("_pull")).alias("change")).drop("_pull"))
            if before:
                before.drop()
            dot = lambda a, b: F.sum(F.col(a) * F.col(b))
            left, curve, mixed, change = stored.rows.agg(
                dot("left", "left"), dot("step", "change"), dot("left", "change"), dot("change", "change")).first()
            goal = (left or 0.0) * tolerance ** 2 if goal is None else goal
            if not left or left <= goal or curve <= 0:
                break
            size = left / curve
            after = max(0.0, left - 2 * size * mixed + size * size * change)
            rest = F.col("left") - size * F.col("change")
            state = stored.rows.select(
                "node", "degree", (F.col("value") + size * F.col("step")).alias("value"), rest.alias("left"),
                (rest + after / left * F.col("step")).alias("step"))
    groups = edge_components(edges, "node", "other")
    valued = StoredTable(stored.rows.join(groups, "node").select("node", "value", "component")).rows
    means = valued.groupBy("component").agg(F.avg("value").alias("_mean"))
    return valued.join(means, "component").select(F.col("node").alias(node), (F.col("value") - F.col("_mean")).alias("value"))
