"""Aggregation operators. All are built-in aggregates planned as partial + final hash
aggregates, so every task reduces its rows before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable


def weighted_mean(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight); null when the weights sum to 0."""
    return F.try_divide(F.sum(value * weight).cast("double"), F.sum(weight).cast("double"))


def rate(condition: Column) -> Column:
    """Share of rows meeting ``condition``; rows where it is null are skipped."""
    return F.avg(condition.cast("int").cast("double"))


def count_ratio(num: Column, den: Column) -> Column:
    """count_if(num) / count_if(den) as a double; null when the denominator is 0."""
    return F.try_divide(F.count_if(num).cast("double"), F.count_if(den).cast("double"))


def histogram_sparse(per_entity: DataFrame, value: str, count_name: str) -> DataFrame:
    """Number of entities per observed value."""
    return per_entity.groupBy(value).agg(F.count("*").alias(count_name))


def histogram_dense(sparse: DataFrame, value: str, count_name: str, start: int = 1) -> DataFrame:
    """Counts for every integer from ``start`` to the largest observed value, 0 for gaps.

    The sparse histogram is stored, and an axis of all integers in its range, generated by the
    tasks, is joined to it. Values below ``start`` are dropped; an empty input gives an empty
    result.
    """
    counts = StoredTable(sparse.where(F.col(value) >= start)).rows
    highest = counts.agg(F.max(value)).first()[0]
    axis = counts.sparkSession.range(start, start if highest is None else highest + 1).withColumnRenamed("id", value)
    return axis.join(counts.withColumn(value, F.col(value).cast("long")), value, "left").select(
        F.col(value).cast("int").alias(value), F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))
