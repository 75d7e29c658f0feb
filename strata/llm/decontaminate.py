"""Benchmark passages inside documents, found although some words were replaced.

A spaced seed is a fixed mask over consecutive words: it hashes the words at its marked places
and ignores the others. Passages that agree there share the hash whatever stands in between.
Several masks together meet every passage with few replaced words. Around every shared hash the
two texts are compared word by word, and long overlaps with few differences count as leaks.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import BASE, mix, text_bytes, text_slices, word_hashes, word_spans
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

# Marked places. Every passage of 13 words or more with at most a fifth of them replaced, wherever
# those stand, agrees with the original in all marked places of at least one mask.
MASKS = ("11110111", "11101001011", "110011111", "1110100010011", "1001001010111", "110001101101")
SPAN = max(map(len, MASKS))
BLOCK_WORDS = 250_000  # of benchmark text looked for in one pass over the documents
COMPARED_WORDS = 1 << 20  # words compared at once, or one pair of texts
FILTER_BITS = 22
LEAKS = "array<struct<item_id: bigint, start: bigint, end: bigint, equal: bigint>>"
# letters to lower case, ASCII punctuation to spaces
LETTERS = bytes(c + 32 if 65 <= c < 91 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the marked words at every place where ``mask`` fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, int(mask, 2), np.uint64)
    for k, marked in enumerate(mask):
        if marked == "1":
            out = out * np.uint64(BASE) + hashes[k:n + k]
    return mix(out)


class Benchmark(NamedTuple):
    """Items as one array of word hashes, and the seeds in it: their distinct hashes, and the
    places of all in the order of ``keys``, which join the number of a seed's hash with that of
    the seed one word before it (0 at the start of an item)."""

    items: np.ndarray
    begins: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    known: np.ndarray


def prepare(rows: list[tuple[int, str | None]]) -> Benchmark:
    """Index some items; those without words are left out."""
    found = []
    for item, text in rows:
        data = np.frombuffer((text or "").encode().translate(LETTERS), np.uint8)
        words = word_hashes(data, *word_spans(data))
        if len(words):
            found.append((item, words))
    begins = np.cumsum([0] + [len(w) for _, w in found])
    hashes, before, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for (_, words), begin in zip(found, begins):
        for mask in MASKS:
            s = seeds(words, mask)
            hashes.append(s)
            before.append(np.append(np.uint64(0), s[:-1])[:len(s)])
            places.append(np.where(np.arange(len(s)) > 0, 1, -1) * (np.arange(len(s)) + begin + 1))
    hashes, before, places = map(np.concatenate, (hashes, before, places))
    distinct = np.unique(hashes)
    number = lambda h: np.searchsorted(distinct, h).astype(np.int64)
    keys = number(hashes) << 32 | np.where(places > 0, number(before) + 1, 0)
    order = np.argsort(keys, kind="stable")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[distinct >> np.uint64(64 - FILTER_BITS)] = True
    return Benchmark(np.array([i for i, _ in found], np.int64), begins,
                     np.concatenate([np.zeros(0, np.uint64)] + [w for _, w in found]), distinct, keys[order],
                     np.abs(places[order]) - 1, known)


def shared_seeds(words: np.ndarray, begins: np.ndarray, mask: str, benchmark: Benchmark) -> np.ndarray:
    """Places of one seed in the texts and in the items, as two rows. Where two texts agree in
    several seeds in a row, only the first is listed: they all mean one alignment, and repeated
    words would have every place meet every other."""
    s = seeds(words, mask)
    at = np.flatnonzero(benchmark.known[s >> np.uint64(64 - FILTER_BITS)])
    number = np.minimum(np.searchsorted(benchmark.hashes, s[at]), max(0, len(benchmark.hashes) - 1))
    real = benchmark.hashes[number] == s[at] if len(benchmark.hashes) else np.zeros(len(at), bool)
    at, number = at[real], number[real].astype(np.int64)
    follows = np.flatnonzero(np.diff(at, prepend=-2) == 1)
    before = np.full(len(at), (1 << 32) - 2)  # the number of no seed
    before[follows] = number[follows - 1] + 1
    before[np.isin(at, begins)] = (1 << 32) - 2
    edges = [np.searchsorted(benchmark.keys, number << 32 | before + k) for k in (0, 1)]
    low, high = (np.searchsorted(benchmark.keys, number + k << 32) for k in (0, 1))
    out = []
    for first, last in ((low, edges[0]), (edges[1], high)):
        count = last - first
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        out.append(np.stack([np.repeat(at, count), benchmark.places[place]]))
    return np.concatenate(out, 1)


def overlaps(equal: np.ndarray, least: int, similarity: float) -> Iterator[tuple[int, int, int]]:
    """Start, end and number of equal words of the longest part of at least ``least`` words that
    has a share of ``similarity`` equal, then of those beside it. ``equal`` has the places of
    equal words in two aligned texts."""
    waiting = [equal]
    while waiting:
        equal = waiting.pop()
        if len(equal) < similarity * least:
            continue
        # a part is similar enough if this balance falls by no more than 1 - similarity over it
        balance = np.arange(len(equal)) - similarity * equal
        highest = np.maximum.accumulate(balance[::-1])  # from each place to the end, last place first
        last = len(equal) - 1 - np.searchsorted(highest, balance - (1 - similarity) - 1e-6)
        first = int((equal[last] - equal).argmax())
        end = int(last[first]) + 1
        if equal[end - 1] - equal[first] + 1 >= least:
            yield int(equal[first]), int(equal[end - 1]) + 1, end - first
            waiting += equal[:first], equal[end:]


def find(words: np.ndarray, begins: np.ndarray, benchmark: Benchmark, least: int,
         similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Leaks in texts whose words are ``words[begins[i]:begins[i + 1]]``: text, item, first word,
    end and equal words."""
    at, place = np.concatenate([shared_seeds(words, begins, mask, benchmark) for mask in MASKS], 1)
    # one comparison serves all seeds of the same two texts in the same alignment
    item, shift = np.searchsorted(benchmark.begins, place, "right") - 1, at - place
    text = np.searchsorted(begins, at, "right") - 1
    order = np.lexsort((shift, item, text))
    text, item, shift = text[order], item[order], shift[order]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0))[:len(order)]
    text, item, shift = text[new], item[new], shift[new]
    first = np.maximum(begins[text], benchmark.begins[item] + shift)
    size = np.minimum(begins[text + 1], benchmark.begins[item + 1] + shift) - first
    behind = np.cumsum(size)
    for some in np.split(np.arange(len(size)), np.flatnonzero(np.diff(behind // COMPARED_WORDS)) + 1):
        if not len(some):
            continue
        cuts = behind[some] - size[some] - (behind[some[0]] - size[some[0]])
        at = np.arange(size[some].sum()) + np.repeat(first[some] - cuts, size[some])
        equal = words[at] == benchmark.words[at - np.repeat(shift[some], size[some])]
        for k in np.flatnonzero(np.add.reduceat(equal, cuts, dtype=np.int64) >= similarity * least).tolist():
            t, q, cut = int(text[some[k]]), int(item[some[k]]), int(cuts[k])
            begin = int(first[some[k]] - begins[t])
            for start, end, n in overlaps(np.flatnonzero(equal[cut:cut + size[some[k]]]), least, similarity):
                yield t, int(benchmark.items[q]), begin + start, begin + end, n


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 13, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the column ``leaks``: the benchmark items (``item_id, text``) that each text
    overlaps in at least ``least`` words of which a share of ``similarity`` is equal.

    Case and ASCII punctuation don't count. A leak gives the item, the first word and the end
    of the overlap in the document and the number of equal words; overlaps begin and end with
    equal words and are as long as that share allows. Of leaks of one item that overlap each other
    in the document, the one with more equal words is listed. With a smaller ``least`` or ``similarity``
    than by default, some overlaps may hold no seed and stay unseen. Items of fewer than
    ``least`` words can't leak. Null and empty texts have no leaks. Benchmarks are looked for in
    blocks of about ``BLOCK_WORDS`` words, so what is sent to the tasks is bounded whatever their
    size.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.expr(f"cast(array() as {LEAKS})"))
    items = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // (BLOCK_WORDS * 6))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        docs = docs.mapInArrow(_searcher(prepare([tuple(r) for r in rows]), least, similarity), docs.schema)
    return docs


def note(found: list[tuple[int, int, int]], start: int, end: int, equal: int) -> None:
    """Add a leak of one item to those before it; of two that overlap, the one with more equal
    words stays."""
    if not found or start >= found[-1][1] or end <= found[-1][0]:
        found.append((start, end, equal))
    elif equal > found[-1][2]:
        found[-1] = start, end, equal


def _searcher(benchmark: Benchmark, least: int, similarity: float):
    longest = int(np.diff(benchmark.begins).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks: list[dict[int, list]] = [{} for _ in range(len(batch))]
            for row, old in enumerate(batch["leaks"].to_pylist()):
                for x in old:
                    leaks[row].setdefault(x["item_id"], []).append((x["start"], x["end"], x["equal"]))
            for data, begins, rows, firsts, _ in text_slices(
                    (t.translate(LETTERS) for t in text_bytes(batch["text"])), longest + SPAN):
                starts, ends = word_spans(data)
                parts = np.append(np.searchsorted(starts, begins), len(starts))
                for part, item, start, end, equal in find(word_hashes(data, starts, ends), parts, benchmark, least,
                                                          similarity):
                    note(leaks[rows[part]].setdefault(item, []), start + int(firsts[part]), end + int(firsts[part]), equal)
            listed = []
            for items in leaks:
                listed.append([])
                for item, found in sorted(items.items()):
                    apart: list[tuple[int, int, int]] = []
                    for leak in sorted(found):
                        note(apart, *leak)
                    listed[-1] += [{"item_id": item, "start": a, "end": b, "equal": n} for a, b, n in apart]
            column = pa.array(listed, pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "end", "equal")])))
            yield pa.RecordBatch.from_arrays(
                [column if n == "leaks" else batch[n] for n in batch.schema.names], batch.schema.names)

    return run


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds passages of."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.array_distinct("leaks.item_id").alias("item_ids"), "leaks")
