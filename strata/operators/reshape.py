"""Projection, deduplication and reshaping operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename: ``{source_name: new_name}``; dotted source names are allowed."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    Runs as a hash aggregate with ``max_by``, so each task pre-reduces its rows before the
    shuffle (a hot key costs one partial row per task, not all of its rows in one task).
    Rows tying on ``order`` must be identical, or any of them may be returned.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    ranked = df.groupBy(*key).agg(F.max_by(packed, F.struct(*order)).alias("_row"))
    return ranked.select(*key, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is smallest (see latest_per_key)."""
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    ranked = df.groupBy(*key).agg(F.min_by(packed, F.struct(*order)).alias("_row"))
    return ranked.select(*key, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def explode_with_default(col: Column, default: str = "Unknown") -> Column:
    """Explode expression: one row per element; a null or empty array gives one row holding
    ``default``."""
    return F.explode(
        F.when(F.size(col) > 0, col).otherwise(F.array(F.lit(default)))
    )


def non_null_set(col: Column) -> Column:
    """Distinct non-null elements of an array (null array gives null)."""
    return F.array_distinct(F.filter(col, lambda x: x.isNotNull()))
