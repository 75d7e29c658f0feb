"""Ordering operators: top-k, top-k per group, global positions and hash sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.lineage import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """First ``k`` rows of a total order (planned as TakeOrderedAndProject: each task keeps
    its own k best, so only k rows per task move)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group under ``order``, numbered 1..k.

    A window partitioned by the group key; callers pre-aggregate so that each group holds one
    row per candidate, and Spark's window group limit keeps only k rows per group before the
    full window is evaluated.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  at_most: int | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based global position in ``order`` without moving all rows to one task. ``kind`` is
    the type of the position; results that may exceed two billion rows need ``bigint``.

    When the caller guarantees that ``df`` holds at most ``at_most`` rows (a top-k), a
    row number over an unpartitioned window is used: one task numbers those few rows.

    The rows are range-partitioned and sorted, checkpointed to the shared checkpoint folder
    (so the sort runs once and the result survives executor loss), and numbered by adding
    each partition's offset (a table with one row per partition) to the row's place within
    its partition.
    """
    if at_most is not None:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(kind))
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = cut_lineage(sorted_df)
    sizes = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns],
        (
            F.coalesce(F.col("_off"), F.lit(0))
            + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
            + 1
        ).cast(kind).alias(name),
    )
    return numbered


def hash_sample(df: DataFrame, key: str, n: int = 100, seed: int = 12345) -> DataFrame:
    """A reproducible sample of exactly ``n`` rows (all rows when fewer): rows ranked by the
    MD5 hex digest of ``"<seed>:<key>"``, ties by key. Independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(digest.asc(), F.col(key).asc()).limit(n)
