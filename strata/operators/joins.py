"""Join operators: co-occurring pairs, opponent pairs, scalar totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable, partitions_for
from strata.operators.ordering import top_k, with_position


def cooccurring_pairs(members: DataFrame, group: str, item: str, min_support: int = 1,
                      a: str = "item_a", b: str = "item_b", support: str = "support",
                      counted: str | None = None, per_task: int = 25_000) -> DataFrame:
    """Unordered pairs of distinct items listed together, with the number of distinct groups
    that hold both: ``a, b, support`` with ``a < b`` and at least ``min_support`` groups.

    ``counted`` names another column to count instead, for groups that are versions of one
    thing. Items are numbered, rarest first, and every group becomes one list of numbers. The
    items are dealt into blocks of about ``per_task`` memberships; a block gets each list that
    holds one of its items and counts its pairs in place, so that lists travel and not pairs. The
    few items in more than ``per_task`` groups are paired with each other by themselves.

    A pair with enough support also stands outside the ``min_support`` - 1 largest groups. Those
    are only noted on their items and added to the pairs found in the others, so a very large
    group never has all its pairs formed.
    """
    t = max(1, min_support)
    m = members.select(F.col(group).alias("_g"), F.col(item).alias("_i"), F.col(counted or group).alias("_c"))
    m = StoredTable(m.dropna().distinct()).rows  # used several times below
    order = [F.desc("_size"), F.asc("_c")]
    large = with_position(top_k(m.groupBy("_c").agg(F.count("*").alias("_size")), order, t - 1), order, "_p", at_most=t - 1)
    large = F.broadcast(large.select("_c", "_p"))  # min_support - 1 rows
    noted = m.join(large, "_c").groupBy("_i").agg(F.collect_set(F.struct("_p", "_g") if counted else F.struct("_p")).alias("_in"))
    degrees = m.groupBy("_i").agg(F.count("*").alias("_deg")).where(F.col("_deg") >= t)
    numbered = with_position(degrees.join(noted, "_i", "left"), [F.asc("_deg"), F.asc("_i")], "_n")
    lists = m.join(large, "_c", "left_anti").join(numbered.select("_i", "_n", "_in"), "_i").groupBy("_g", "_c").agg(
        F.sort_array(F.collect_list(F.struct("_n", "_in"))).alias("_items"))
    lists = StoredTable(lists.where(F.size("_items") > 1).select("_c", "_items")).rows

    blocks = partitions_for(m.count(), per_task)
    rare = numbered.where(F.col("_deg") <= per_task).count()  # the numbers up to this one
    block = lambda e: F.when(e["_n"] <= rare, e["_n"] % blocks)
    dealt = lists.select(F.explode(F.array_distinct(F.transform("_items", block))).alias("_block"), "_c", "_items")
    dealt = dealt.where("_block is not null").repartition(blocks, "_block")
    common = lists.select(F.lit(None).cast("int").alias("_block"), "_c", F.filter("_items", lambda e: e["_n"] > rare).alias("_items"))

    def counted_pairs(rows: DataFrame) -> DataFrame:
        x, y = F.col("_a"), F.col("_b")
        firsts = rows.select("_block", "_c", "_items", F.explode("_items").alias("_a")).where(block(x).eqNullSafe(F.col("_block")))
        both = firsts.select("_block", "_c", "_a", F.explode("_items").alias("_b")).where(x["_n"] < y["_n"])
        shared = F.size(F.array_distinct(F.array_intersect(x["_in"], y["_in"])["_p"]))
        more = F.when(x["_in"].isNotNull() & y["_in"].isNotNull(), shared).otherwise(0)
        both = both.select("_block", "_c", x["_n"].alias("_x"), y["_n"].alias("_y"), more.alias("_more"))
        times = F.count_distinct("_c") if counted else F.count("*")
        found = both.groupBy("_block", "_x", "_y", "_more").agg(times.alias("_s"))
        return found.select("_x", "_y", (F.col("_s") + F.col("_more")).alias("_s")).where(F.col("_s") >= t)

    pairs = counted_pairs(dealt).union(counted_pairs(common))
    named = pairs.join(numbered.select(F.col("_n").alias("_x"), F.col("_i").alias("_ix")), "_x").join(
        numbered.select(F.col("_n").alias("_y"), F.col("_i").alias("_iy")), "_y")
    return named.select(F.least("_ix", "_iy").alias(a), F.greatest("_ix", "_iy").alias(b), F.col("_s").alias(support))


def opponent_pairs(df: DataFrame, group: str, side: str) -> DataFrame:
    """Every row paired with every other row of the same group whose ``side`` differs, in both
    directions. Columns of the two sides are prefixed ``a_`` and ``b_``."""
    left = df.select(*[F.col(c).alias(f"a_{c}") for c in df.columns])
    right = df.select(*[F.col(c).alias(f"b_{c}") for c in df.columns])
    cond = (F.col(f"a_{group}") == F.col(f"b_{group}")) & (F.col(f"a_{side}") != F.col(f"b_{side}"))
    return left.join(right, cond)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Make the columns of a one-row ``totals`` frame available on every row.

    ``totals`` must be a global aggregate (exactly one row by construction), so broadcasting
    it is bounded whatever the input size.
    """
    return df.crossJoin(F.broadcast(totals))
