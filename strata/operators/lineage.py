"""Cutting lineage in iterative jobs.

A reliable checkpoint writes a DataFrame to the shared checkpoint folder and replaces its
plan by a scan of the written data, so a loop's plan stays small and a lost executor costs
one re-read instead of a recomputation of every earlier round. The input is persisted first
so that the checkpoint write does not compute it a second time.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strata.session import job_dir, work_root


class StoredTable:
    """A DataFrame written once as Parquet in a new folder of the shared work folder.

    ``rows`` reads it back, so everything built on it starts from stored data: nothing is
    computed twice and a lost executor costs one re-read. ``drop()`` removes the folder,
    which this object made itself.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._folder = job_dir(self._spark, "stored", uuid.uuid4().hex)
        df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6").parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly, to the shared checkpoint folder)."""
    work_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


@contextmanager
def fixed_partitioning(spark: SparkSession):
    """Pause adaptive execution inside the block.

    For loops that lay out their own partitioning (data hash-partitioned once on the join
    key and reused every round), adaptive re-planning could coalesce one side and break the
    co-partitioning, and its per-stage re-optimisation only adds latency.
    """
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def cut_lineage_partitioned(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into ``partitions`` parts (default
    ``spark.sql.shuffle.partitions``) and checkpoint it so later plans know the
    partitioning: joins and aggregates on ``key`` reuse it instead of shuffling ``df``
    again. Plans that combine it with other data must use the same partition count."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with fixed_partitioning(spark):
        return cut_lineage(df.repartition(n, key))


def partitions_for(rows: int, rows_per_partition: int) -> int:
    """A partition count proportional to the data: ``rows / rows_per_partition``, at least 1."""
    return max(1, -(-rows // rows_per_partition))


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions inside the block (no change when ``n`` is None).

    Iterative loops size their shuffles from the data they iterate over, so small graphs do
    not pay for hundreds of near-empty tasks per round and large ones still spread out.
    """
    if n is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
