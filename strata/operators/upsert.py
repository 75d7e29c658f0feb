"""A keyed table that absorbs batches idempotently.

The table lives in a folder of immutable batches, ``v<number>-<tag>``, each holding the rows
that came with it; a batch is committed when Spark's ``_SUCCESS`` marker is present. Merging
appends the batch, so its cost is that of the batch. Readers resolve the current rows from the
committed batches. A batch whose tag is committed is skipped, so a rerun, or a micro-batch
replayed after a restart, changes nothing.

Every eighth merge also writes what the last eight batches come to as one compacted run,
``c<first>-<last>``, every 64th what the last 64 do, and so on. Readers take the longest runs, so
they open a number of folders that grows with the logarithm of the number of batches, and every
row is rewritten as seldom. Nothing is deleted: readers that began earlier are not disturbed.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.reshape import latest_per_key

_BATCH = re.compile(r"^v(\d{8})-(.+)$")
_RUN = re.compile(r"^c(\d{8})-(\d{8})$")
COMPACTED = 8  # batches, or compacted runs, put together at once


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def content_tag(batch: DataFrame) -> str:
    """A tag that names a batch by its rows, whatever their order."""
    rows, total = batch.agg(F.count("*"), F.sum(F.xxhash64(*batch.columns).cast("decimal(20,0)"))).first()
    return f"rows-{rows}-{total or 0}"


def newest_batch(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver: the row of the latest batch that has the key."""
    return lambda changes: latest_per_key(changes, key, [F.col("_version")])


class VersionedTable:
    """A table at ``path``. ``resolve`` turns all appended rows, with the number of their batch
    in ``_version``, into the current ones.

    ``condense`` reduces the rows of neighbouring batches to those that still matter when later
    ones are added; by default that is ``resolve``, which then must give the same result on
    resolved and further rows as on all rows at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 resolve: Callable[[DataFrame], DataFrame], condense: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.resolve = resolve
        self.condense = condense or resolve

    def _folders(self) -> tuple[dict[str, int], dict[int, tuple[int, str]]]:
        """Committed tags with their numbers, and the longest committed folder from each first
        batch on: its last batch and path."""
        fs, root, jvm = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        committed = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/_SUCCESS"))
        longest: dict[int, tuple[int, str]] = {}
        covered: set[int] = set()
        runs = [(int(m[1]), int(m[2]), m[0]) for m in map(_RUN.match, names) if m]
        for first, last, name in sorted(runs, key=lambda r: r[0] - r[1]):
            if first not in covered and committed(name):
                longest[first] = (last, name)
                covered.update(range(first, last + 1))
        tags = {}
        for m in filter(None, map(_BATCH.match, sorted(names))):
            number = int(m[1])
            if number in covered or committed(m[0]):  # what a run covers was committed before
                tags[m[2]] = number
                if number not in covered:
                    longest[number] = (number, m[0])
        return tags, longest

    def applied_tags(self) -> set[str]:
        return set(self._folders()[0])

    def changes(self, after: int = 0) -> DataFrame:
        """The rows of all committed batches behind number ``after``, compacted where they are, with
        the number of their (last) batch."""
        names = [name for first, (_, name) in sorted(self._folders()[1].items()) if first > after]
        if not names:
            return self.spark.createDataFrame([], self.schema).withColumn("_version", F.lit(0))
        number = F.regexp_extract("_metadata.file_path", r"/(?:v|c\d{8}-)(\d{8})(?:-[^/]*)?/[^/]*$", 1).cast("int")
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in names]).select(
            "*", number.alias("_version"))

    def read(self) -> DataFrame:
        return self.resolve(self.changes()).drop("_version")

    def merge(self, batch: DataFrame, tag: str) -> bool:
        """Append ``batch`` under ``tag``. Returns False when the tag was already applied."""
        if not re.fullmatch(r"[A-Za-z0-9_.=-]+", tag):
            raise ValueError(f"batch tag must be a simple name: {tag!r}")
        tags, _ = self._folders()
        if tag in tags:
            return False
        number = max(tags.values(), default=0) + 1
        batch.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/v{number:08d}-{tag}")
        size = 1
        while number % (size * COMPACTED) == 0:
            size *= COMPACTED
        if size > 1:
            rows = self.condense(self.changes(number - size)).select(*self.schema.names)
            rows.write.mode("overwrite").parquet(f"{self.path}/c{number - size + 1:08d}-{number:08d}")
        return True
