"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

These trade a bounded error for much less shuffle: a mergeable summary per task or per
group moves instead of the rows.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ship_by_value


def approx_distinct(col: Column, lg_k: int = 16) -> Column:
    """HLL distinct-count estimate (DataSketches, 2^lg_k buckets; relative standard error
    about 1.04 / 2^(lg_k/2), 0.4% at the default)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def hll_sketch(col: Column, lg_k: int = 14) -> Column:
    """A mergeable HLL sketch (binary) of ``col``; merge with :func:`hll_merge`."""
    return F.hll_sketch_agg(col, lg_k)


def hll_merge(sketch: Column) -> Column:
    """Union of HLL sketches, as a sketch."""
    return F.hll_union_agg(sketch, True)


def hll_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_quantiles(col: Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Array of approximate percentiles; rank error at most 1/accuracy of the count."""
    return F.percentile_approx(col, probs, accuracy)


_LOCAL_COUNTS = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
])


def _local_counts(eps: float):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        totals: dict = {}
        seen = 0
        for batch in batches:
            flat = pc.list_flatten(batch.column(0))
            seen += len(flat)
            if len(flat) == 0:
                continue
            counts = pc.value_counts(flat)
            for item, n in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
                totals[item] = totals.get(item, 0) + n
        threshold = eps * seen
        items = [w for w, n in totals.items() if n > threshold]
        ns = [totals[w] for w in items]
        # the partition's token total travels as the row with a null item
        items.append(None)
        ns.append(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.string()), pa.array(ns, pa.int64())], names=["item", "n"]
        )

    return run


def heavy_hitters(tokens: DataFrame, support: float = 0.005, eps: float = 0.0008) -> DataFrame:
    """Items making up at least ``support`` of all tokens, with estimates within ``eps`` of
    the total.

    ``tokens`` has one array<string> column. Each task counts its own tokens and keeps only
    items above ``eps`` of its local total, so at most 1/eps rows per task are shuffled. An
    item loses at most ``eps`` of each task's total, hence at most ``eps * N`` overall, and is
    never overestimated. Items are returned when their estimate reaches ``support - eps``:
    every item at or above ``support`` is included, and none below ``support - eps``.
    Output: ``item, n_estimate``.
    """
    ship_by_value(__name__)
    col = tokens.columns[0]
    local = tokens.select(F.col(col)).mapInArrow(_local_counts(eps), _LOCAL_COUNTS)
    merged = local.groupBy("item").agg(F.sum("n").alias("n_estimate"))
    total = merged.where(F.col("item").isNull()).select(F.col("n_estimate").alias("_total"))
    words = merged.where(F.col("item").isNotNull())
    return (
        words.crossJoin(F.broadcast(total))
        .where(F.col("n_estimate") >= F.lit(support - eps) * F.col("_total"))
        .select("item", "n_estimate")
    )
