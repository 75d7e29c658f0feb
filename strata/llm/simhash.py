"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; bit i is set when it is set in more than half of the hashes of the
document's word shingles. Documents whose fingerprints differ in few bits are near copies.
Equal fingerprints are grouped first. The distinct ones are dealt to the leaves of a
vantage-point tree: each inner node holds a fingerprint and a distance, and the triangle
inequality says which side a fingerprint and its neighbours can lie on. A fingerprint lives
in one leaf and visits every other leaf within the search distance of a boundary, so each
leaf finds its pairs alone and exactly.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.local_links import local_roots
from strata.operators.graph import edge_components
from strata.operators.lineage import StoredTable
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text: A-Z lower-cased, words parted by ASCII white space, one
    XXH64 per run of ``shingle`` words (a shorter text is one run), repeats counted. A text
    without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, runs, BLOCK):
        shingles = map(b" ".join, zip(*(words[at + k:min(at + BLOCK, runs) + k] for k in range(shingle)))) \
            if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every document as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def distances(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class Node:
    """An inner node: fingerprints within ``reach`` of ``vantage`` lie ``near``, others ``far``."""

    def __init__(self, vantage: np.uint64, reach: int, near: Node | int, far: Node | int) -> None:
        self.vantage, self.reach, self.near, self.far = vantage, reach, near, far


def split_point(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and distance that part ``points`` most evenly; None if nothing does."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        d = distances(points, vantage)
        reach = int(np.median(d))
        reach -= reach == d.max()
        inside = np.count_nonzero(d <= reach)
        spread = min(inside, len(points) - inside) * float(np.std(d))
        if spread > 0 and (best is None or spread > best[0]):
            best = spread, vantage, reach
    return best and best[1:]


def build_tree(sample: np.ndarray, leaves: int) -> tuple[Node | int, int]:
    """A tree with about ``leaves`` leaves, numbered from 0, of even shares of the sample."""
    count = 0

    def grow(points: np.ndarray, share: int) -> Node | int:
        nonlocal count
        at = split_point(points) if share > 1 and len(points) > 1 else None
        if at is None:
            count += 1
            return count - 1
        inside = distances(points, at[0]) <= at[1]
        return Node(*at, grow(points[inside], share // 2), grow(points[~inside], share - share // 2))

    return grow(sample, leaves), count


def leaves_of(tree: Node | int, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each fingerprint lives and which other leaves it visits: parallel arrays of
    index, leaf and whether it lives there. For two leaves parted at a node only the far
    side's residents visit the near side, so each pair meets once."""
    out = []

    def walk(node: Node | int, at: np.ndarray, home: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, int):
            out.append((at, np.full(len(at), node), home))
            return
        d = distances(prints[at], node.vantage).astype(np.int16)
        inside = d <= node.reach
        near = d <= node.reach + bits
        far = np.where(home, ~inside, d > node.reach - bits)
        walk(node.near, at[near], (home & inside)[near])
        walk(node.far, at[far], home[far])

    walk(tree, np.arange(len(prints)), np.ones(len(prints), bool))
    return tuple(np.concatenate(x) for x in zip(*out))


def close_pairs(prints: np.ndarray, living: np.ndarray, seeking: np.ndarray, bits: int) -> Iterator[tuple]:
    """Blocks of index pairs (seeking, living) whose fingerprints differ in at most ``bits``
    bits, by further vantage points while a group is large."""
    if not len(living) or not len(seeking):
        return
    at = split_point(prints[living]) if len(living) > 512 else None
    if at is not None:
        dl = distances(prints[living], at[0]).astype(np.int16)
        ds = distances(prints[seeking], at[0]).astype(np.int16)
        near, far = ds <= at[1] + bits, ds > at[1] - bits
        if near.mean() + far.mean() < 1.9:
            yield from close_pairs(prints, living[dl <= at[1]], seeking[near], bits)
            yield from close_pairs(prints, living[dl > at[1]], seeking[far], bits)
            return
    step = max(1, (1 << 21) // len(living))
    for k in range(0, len(seeking), step):
        block = seeking[k:k + step]
        i, j = np.nonzero(distances(prints[block][:, None], prints[living][None, :]) <= bits)
        yield block[i], living[j]


def near_links(classes: DataFrame, bits: int = 2, leaf_size: int = 4096, sample_size: int = 16384) -> DataFrame:
    """Links ``src, dst`` between the representatives of near fingerprints.

    ``classes`` has one row ``fp, rep`` per distinct fingerprint. Fingerprints within
    ``bits`` bits end up connected; of the links inside one leaf only a spanning star is
    returned. The tree is drawn from at most ``sample_size`` fingerprints and only decides
    who meets where; it never changes the result.
    """
    n = classes.count()
    sample = classes.orderBy(F.xxhash64("fp"), "fp").select("fp").limit(sample_size).toPandas()["fp"]
    tree, leaves = build_tree(sample.to_numpy(np.int64).view(np.uint64), max(1, -(-n // leaf_size)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
            if len(prints):
                at, leaf, home = leaves_of(tree, prints, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), batch["fp"].take(pa.array(at)), batch["rep"].take(pa.array(at)), pa.array(home)],
                    ["leaf", "fp", "rep", "home"])

    def search(group: pa.Table) -> pa.Table:
        prints = group["fp"].to_numpy().view(np.uint64)
        home = group["home"].to_numpy()
        root = np.arange(len(prints))
        for a, b in close_pairs(prints, np.flatnonzero(home), np.arange(len(prints)), bits):
            if (root[a] != root[b]).any():
                root = local_roots(len(prints), np.concatenate([a, np.arange(len(root))]), np.concatenate([b, root]))
        linked = np.flatnonzero(root != np.arange(len(root)))
        rep = group["rep"].to_numpy()
        return pa.table({"src": rep[linked], "dst": rep[root[linked]]})

    dealt = classes.mapInArrow(deal, "leaf long, fp long, rep long, home boolean")
    return dealt.groupBy("leaf").applyInArrow(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Groups of near copies among ``docs`` (``doc_id, text``).

    Returns one row per input row: ``doc_id, fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints that differ in at most
    ``bits`` bits. Null and blank texts have fingerprint zero, which links like any other.
    Repeated rows fall into one group; an empty table gives no rows; a null doc_id is never
    the smallest.
    """
    prints = StoredTable(fingerprints(docs, shingle)).rows
    classes = StoredTable(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")).where("rep is not null")).rows
    groups = edge_components(near_links(classes, bits))
    named = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
