"""Sending hashes from slices of text to the buckets that compare them.

A slice sends one packed row to each range of hashes. One pass makes at most ``FAN`` ranges, so
the rows grow with the text and not with its square. Where a range is larger than a bucket,
further passes gather its rows, a bucket's worth at a time, and split it again.
"""

from __future__ import annotations

from math import prod
from typing import Callable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pack, unpack
from strata.session import ship_by_value

ship_by_value(__name__)

FAN = 1024  # ranges that a pass makes of one


class Layout(NamedTuple):
    """Names and types of what a slice sends: hashes in ascending order with the columns that
    belong to them (``keyed``), and entries that need no comparison and only travel along
    (``known``)."""

    keyed: dict[str, type]
    known: dict[str, type]

    def schema(self) -> str:
        return ", ".join(["bucket long", "n long", *(f"{c} binary" for c in self.keyed),
                          "k long", *(f"{c} binary" for c in self.known)])

    def rows(self, keyed: list[np.ndarray], known: list[np.ndarray], first: int, count: int,
             width: int) -> pa.RecordBatch:
        """A row for each of ``count`` ranges of ``width`` hashes, starting with number ``first``."""
        cuts = np.searchsorted(keyed[0], np.array([(first + i) * width for i in range(1, count)], np.uint64))
        own = zip(*(np.split(c, cuts) for c in keyed))
        rest = zip(*(np.array_split(c, count) for c in known))
        rows = [(first + i, len(a[0]), pack(np.diff(a[0], prepend=np.uint64(0))), *map(pack, a[1:]), len(b[0]), *map(pack, b))
                for i, (a, b) in enumerate(zip(own, rest)) if len(a[0]) or len(b[0])]
        fields = [f.split() for f in self.schema().split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64() if kind == "long" else pa.binary())
             for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])

    def read(self, group: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The columns ``keyed`` and ``known`` of all rows, one row after the other."""
        def column(name: str, counts: np.ndarray, kind: type) -> list[np.ndarray]:
            return [unpack(x.as_buffer(), n, kind) for x, n in zip(group[name], counts)]

        n, k = group["n"].to_numpy(), group["k"].to_numpy()
        hashes, *others = self.keyed.items()
        keyed = [np.concatenate([np.add.accumulate(part) for part in column(hashes[0], n, hashes[1])])]
        return (keyed + [np.concatenate(column(c, n, kind)) for c, kind in others],
                [np.concatenate(column(c, k, kind)) for c, kind in self.known.items()])


def passes(buckets: int) -> list[int]:
    """How many ranges each pass makes of one, for at least ``buckets`` in the end."""
    out = []
    while buckets > FAN:
        out.append(FAN)
        buckets = -(-buckets // FAN)
    return [*out, buckets]


def compare_in_buckets(texts: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], layout: Layout,
                       buckets: int, compare: Callable[[list, list], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` returns for each bucket of the hashes that ``find`` yields per slice of
    ``texts``. Both work on the columns ``keyed`` and ``known`` of ``layout``."""
    fans = passes(buckets)
    width, inside = (1 << 64) // prod(fans) + 1, prod(fans[1:])
    fan, first_width = fans[0], width * inside

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keyed, known in find(batches):
            yield layout.rows(keyed, known, 0, fan, first_width)

    sent = texts.mapInArrow(send, layout.schema())
    for fan in fans[1:]:
        sent = _split_again(sent, layout, fan, inside, width * (inside // fan))
        inside //= fan
    return sent.groupBy("bucket").applyInArrow(lambda group: compare(*layout.read(group)), schema)


def _split_again(sent: DataFrame, layout: Layout, fan: int, groups: int, width: int) -> DataFrame:
    """Every range as ``fan`` smaller ones. Its rows are gathered in ``groups``, dealt by content."""
    def split(group: pa.Table) -> pa.Table:
        keyed, known = layout.read(group)
        order = np.argsort(keyed[0])
        first = group["bucket"][0].as_py() * fan
        return pa.Table.from_batches([layout.rows([c[order] for c in keyed], known, first, fan, width)])

    content = F.xxhash64(*layout.keyed, *layout.known)
    return sent.withColumn("_group", F.pmod(content, F.lit(groups))).groupBy("bucket", "_group").applyInArrow(
        split, layout.schema())
