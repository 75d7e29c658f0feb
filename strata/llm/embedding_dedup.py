"""Near-duplicate embeddings: hashed by random hyperplanes, verified by exact cosine.

In each of several tables a vector's code is the side it lies on of some random hyperplanes;
near vectors share a code in at least one table almost surely. Vectors that share one are
compared exactly, in double precision. Equal vectors are compared once. A large bucket is cut
into blocks, and every pair of blocks is its own piece of work.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.local_links import local_roots
from strata.operators.graph import edge_components
from strata.operators.lineage import StoredTable
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

BUCKET = 256     # vectors that share a code by chance, about
BLOCK = 2048     # vectors compared with each other at once
MISSED = 1e-4    # chance to miss a pair right at the threshold


def plan_tables(n: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for ``n`` vectors."""
    planes = min(30, max(4, round(math.log2(max(n, 1) / BUCKET))))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - same))


def unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(group: pa.Table, threshold: float) -> pa.Table:
    """Links inside one bucket, or between two of its blocks: for every vector the number of
    vectors linked to it and not met in an earlier table, and one link towards its group."""
    vectors, weight = unit(group["vector"].combine_chunks()), group["copies"].to_numpy()
    codes = np.stack(group["codes"].combine_chunks().to_numpy(zero_copy_only=False))
    block, table = group["block"].to_numpy(), group["tab"][0].as_py()
    low = np.flatnonzero(block == group["low"][0].as_py())
    high = np.flatnonzero(block == group["high"][0].as_py())
    counts, a, b = np.zeros(len(weight), np.int64), [], []
    for at in range(0, len(low), 512):
        rows = low[at:at + 512]
        i, j = np.nonzero(vectors[rows] @ vectors[high].T >= threshold)
        i, j = rows[i], high[j]
        new = i < j if low[0] == high[0] else np.ones(len(i), bool)
        new[new] = ~(codes[i[new], :table] == codes[j[new], :table]).any(1)
        i, j = i[new], j[new]
        np.add.at(counts, i, weight[j])
        np.add.at(counts, j, weight[i])
        a.append(i)
        b.append(j)
    root = local_roots(len(counts), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(counts))
    found, rep = np.flatnonzero(counts), group["rep"].to_numpy()
    return pa.table({"rep": rep[found], "peer": rep[root[found]], "links": counts[found]})


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, seed: int = 7) -> DataFrame:
    """Vectors (``vec_id, embedding``) whose cosine is at least ``threshold`` are linked.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable over links) and ``kept``, one row per input row. A pair right at the
    threshold is missed with a probability of ``MISSED``, nearer ones far more rarely. Vectors
    that are null, empty, zero or hold a null or non-finite component have no links, nor do
    vectors of different lengths.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = StoredTable(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")).where("rep is not null")).rows
    planes, tables = plan_tables(classes.count(), threshold)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                normals = np.random.default_rng([seed, int(size)]).normal(size=(size, tables * planes))
                sides = (unit(part["vector"]) @ normals > 0).reshape(len(part), tables, planes)
                codes = sides @ (1 << np.arange(planes)) << 32 | size
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64()))],
                    [*part.schema.names, "codes"])

    coded = classes.mapInArrow(code, "vector array<double>, rep long, copies long, codes array<long>")
    placed = StoredTable(coded).rows.select("*", F.posexplode("codes").alias("tab", "code"))
    sizes = placed.groupBy("tab", "code").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        placed.join(sizes, ["tab", "code"])
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", F.col("other").cast("long")))
        .withColumn("high", F.greatest("block", F.col("other").cast("long")))
        .select("tab", "code", "low", "high", "block", "rep", "copies", "codes", "vector")
    )
    found = StoredTable(dealt.groupBy("tab", "code", "low", "high").applyInArrow(
        lambda group: compare(group, threshold), "rep long, peer long, links long")).rows
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = edge_components(found, "rep", "peer").withColumnRenamed("node", "rep")
    named = classes.join(links, "rep", "left").join(groups, "rep", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    joined = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of at least 0.9."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
