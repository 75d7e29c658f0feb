"""Removing byte strings that occur earlier in the corpus, by merging sorted suffix runs.

Every string of ``LENGTH`` bytes is a suffix cut to that length. Sorting all of them would
multiply the corpus, so most are settled beforehand. Each is assigned to the smallest hash among
the short grams it holds; equal strings choose the same gram. Consecutive strings with one gram
form a stretch.

* A stretch whose gram occurs nowhere else repeats nothing.
* A stretch that equals an earlier one as a whole repeats it.
* Where one gram has different stretches, their strings stay open. They are assigned again, to
  grams almost as long as themselves, which settles common phrases inside new text.
* The strings still open, at the edges of repeated passages, are sorted: tasks send sorted,
  front-coded runs, and loser trees merge them. The tree keeps for every run how much its next
  string shares with the last one put out, and compares two strings only behind what they are
  known to share.

Between these steps only the open parts of texts are kept.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import number_documents
from strata.llm.exchange import Layout, compare_in_buckets
from strata.llm.words import BASE, BYTES, INVERSE, mix, pack, powers, text_bytes, unpack
from strata.llm.window_dedup import bucket_count
from strata.operators.lineage import StoredTable
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

LENGTH = 100
BUCKET_BYTES = 32 << 20  # of text whose strings one task compares
GRAMS = 24, 88     # bytes of the grams that strings are assigned to, first and again
PART = 1 << 20     # bytes hashed together; below 2^24, which positions must fit in
RUN = 100_000      # strings sorted together
REPEATED, OPEN = 0, 1  # what is known of a stretch: all of it repeats, or its strings must be sorted


class Stretches(NamedTuple):
    """Stretches of strings: document, first start, number of strings, hashes of gram and text."""

    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    gram: np.ndarray
    text: np.ndarray

    def take(self, at: np.ndarray) -> Stretches:
        return Stretches(*(column[at] for column in self))


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    """Document, first byte there and bytes of every part of the texts."""
    for batch in batches:
        for doc, text, places, sizes in zip(batch["doc_id"], text_bytes(batch["text"]), batch["places"], batch["sizes"]):
            begin = 0
            for place, size in zip(places.as_py(), sizes.as_py()):
                yield doc.as_py(), place, text[begin:begin + size]
                begin += size


def slices(parts: Iterator[tuple[int, int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts side by side, about ``PART`` bytes at a time: the bytes, where each piece begins,
    its document and its first byte there. Long parts come in pieces that share LENGTH - 1 bytes."""
    waiting, size = [], 0
    for doc, place, text in parts:
        for at in range(0, len(text) - LENGTH + 1, PART):
            piece = text[at:at + PART + LENGTH - 1]
            if waiting and size + len(piece) > PART + LENGTH:
                yield _joined(waiting)
                waiting, size = [], 0
            waiting.append((piece, doc, place + at))
            size += len(piece)
    if waiting:
        yield _joined(waiting)


def _joined(waiting: list[tuple]) -> tuple:
    pieces, docs, offsets = zip(*waiting)
    begins = np.cumsum([0] + [len(p) for p in pieces])
    return np.frombuffer(b"".join(pieces), np.uint8), begins, np.array(docs), np.array(offsets)


def whole_strings(begins: np.ndarray) -> np.ndarray:
    """Which of the strings in a slice lie in one piece."""
    whole = np.ones(begins[-1] - LENGTH + 1, bool)
    for end in begins[1:-1]:
        whole[max(0, end - LENGTH + 1):end] = False
    return whole


def find_stretches(data: np.ndarray, begins: np.ndarray, docs: np.ndarray, offsets: np.ndarray, gram: int) -> Stretches:
    n = len(data)
    sums = np.append(np.uint64(0), np.add.accumulate(BYTES[data] * powers(BASE, n)))
    back = powers(INVERSE, n)
    hashes = mix((sums[gram:] - sums[:-gram]) * back[:n - gram + 1])
    low = np.uint64((1 << 24) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    width, reached = LENGTH - gram + 1, 1
    while reached < width:  # the smallest of ``reached`` grams from each position on
        step = min(reached, width - reached)
        least = np.minimum(least[:-step], least[step:])
        reached += step
    anchor = (least & low).astype(np.int64)
    whole = whole_strings(begins)
    new = np.append(True, anchor[1:] != anchor[:-1])
    new[1:] |= whole[1:] & ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
    part = np.searchsorted(begins, first, "right") - 1
    text = mix((sums[stop + LENGTH - 1] - sums[first]) * back[first] + (stop - first).astype(np.uint64))
    grams = mix(hashes[anchor[first]])  # the smallest hashes are all small; buckets need them spread
    return Stretches(docs[part], first - begins[part] + offsets[part], stop - first, grams, text)


def earliest(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, document and start, and which of the ordered are the first of their key."""
    order = np.lexsort((start, doc, keys))
    return order, np.append(True, np.diff(keys[order]) != 0)[:len(order)]


SENT = Layout({"grams": np.uint64, "texts": np.uint64, "spread": np.uint64, "docs": np.int64, "starts": np.int64, "sizes": np.int64},
              {"known_docs": np.int64, "known_starts": np.int64, "known_sizes": np.int64, "known": np.int8})
FOUND = "doc_id long, known int, starts array<int>, sizes array<int>"


def compare_stretches(parts: DataFrame, gram: int, buckets: int) -> DataFrame:
    """``doc_id, known, starts, sizes``: the stretches known to repeat as a whole, and those with
    strings that stay open. Grams meet in buckets by their hash. Each slice of text sends a gram
    once, with one of its stretches; where it has different ones, they are open without asking."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        for piece in slices(text_parts(batches)):
            all_found = find_stretches(*piece, gram)
            order, first = earliest(all_found.text, all_found.doc, all_found.start)
            repeats, own = all_found.take(order[~first]), all_found.take(order[first])
            order = np.lexsort((own.text, own.gram))
            cuts = np.flatnonzero(np.append(True, np.diff(own.gram[order]) != 0)[:len(order)])
            count = np.diff(np.append(cuts, len(order)))
            grams, spread = own.take(order[cuts]), own.text[order[cuts + count - 1]] - own.text[order[cuts]]
            several = own.take(order[np.repeat(count > 1, count)])
            known = Stretches(*map(np.concatenate, zip(repeats, several)))
            state = np.repeat(np.array([REPEATED, OPEN], np.int8), [len(repeats.doc), len(several.doc)])
            yield [grams.gram, grams.text, spread, *grams[:3]], [*known[:3], state]

    def compare(keyed: list[np.ndarray], known: list[np.ndarray]) -> pa.Table:
        grams, texts, spread, doc, start, size = keyed
        order = np.lexsort((start, doc, texts, grams))
        new = np.append(True, np.diff(grams[order]) != 0)[:len(order)]
        again = ~new & (np.diff(texts[order], prepend=np.uint64(0)) == 0)
        out = [known]
        if len(order):
            cuts = np.flatnonzero(new)
            differs = texts[order][cuts] != np.maximum.reduceat((texts + spread)[order], cuts)
            still = differs[np.cumsum(new) - 1] & ~again & (spread[order] == 0)  # the others are known to be open
            for chosen, state in ((order[again], REPEATED), (order[still], OPEN)):
                out.append((doc[chosen], start[chosen], size[chosen], np.full(len(chosen), state)))
        return by_document(*map(np.concatenate, zip(*out)))

    return compare_in_buckets(parts, find, SENT, buckets, compare, FOUND)


def by_document(doc: np.ndarray, start: np.ndarray, size: np.ndarray, known: np.ndarray) -> pa.Table:
    order = np.lexsort((start, known, doc))
    doc, known = doc[order], known[order]
    cuts = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(known) != 0))[:len(order)])
    offsets = pa.array(np.append(cuts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(np.int32))) for x in (start, size)]
    return pa.table({"doc_id": doc[cuts], "known": known[cuts].astype(np.int32), "starts": lists[0], "sizes": lists[1]})


def covered(length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in one of the ranges."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + sizes, -1)
    return np.cumsum(steps[:-1]) > 0


def open_parts(parts: DataFrame, found: DataFrame) -> DataFrame:
    """``parts`` cut down to the strings that ``found`` leaves open."""
    listed = lambda name, state: F.flatten(F.collect_list(F.when(F.col("known") == state, F.col(name))))
    ranges = found.groupBy("doc_id").agg(
        listed("starts", OPEN).alias("starts"), listed("sizes", OPEN).alias("counts"),
        listed("starts", REPEATED).alias("known_starts"), listed("sizes", REPEATED).alias("known_counts"),
    ).where("size(starts) > 0")
    names = "places", "sizes", "starts", "counts", "known_starts", "known_counts"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, *lists in zip(batch["doc_id"], text_bytes(batch["text"]), *(batch[n] for n in names)):
                places, sizes, starts, counts, known, known_counts = (x.values.to_numpy() for x in lists)
                shift = np.cumsum(sizes) - sizes - places  # from a place in the document to one in ``text``
                here = lambda at: at + shift[np.searchsorted(places, at, "right") - 1]
                still = covered(len(text), here(starts), counts) & ~covered(len(text), here(known), known_counts)
                edges = np.flatnonzero(np.diff(still, prepend=False, append=False))
                begin, end = edges[::2], edges[1::2] + LENGTH - 1
                if len(begin):
                    part = np.searchsorted(places + shift, begin, "right") - 1
                    rows.append((doc.as_py(), b"".join(text[a:b] for a, b in zip(begin.tolist(), end.tolist())),
                                 begin - shift[part], end - begin))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), *[pa.list_(pa.int32())] * 2))],
                    ["doc_id", "text", "places", "sizes"])

    return parts.join(ranges, "doc_id").mapInArrow(cut, "doc_id long, text binary, places array<int>, sizes array<int>")


def front_code(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For sorted strings, one a row: how many bytes each shares with the one before, and the
    remaining bytes of all."""
    differs = strings[1:] != strings[:-1]
    shared = np.append(0, np.where(differs.any(1), differs.argmax(1), LENGTH))[:len(strings)].astype(np.uint8)
    return shared, strings[np.arange(LENGTH) >= shared[:, None]].tobytes()


class LoserTree:
    """Merges sorted front-coded runs. Every run's next string waits at an inner node with the
    number of bytes it shares with the string that beat it there."""

    def __init__(self, runs: list[tuple[np.ndarray, bytes]]) -> None:
        self.runs = [(shared.tolist(), rest) for shared, rest in runs]
        self.at, self.read = [0] * len(runs), [0] * len(runs)
        self.next: list[bytes | None] = [None] * len(runs)
        self.shared = [0] * len(runs)
        size = 1 << max(0, len(runs) - 1).bit_length()
        self.size, self.losers = size, [-1] * size
        level = [self._advance(i) for i in range(len(runs))] + [-1] * (size - len(runs))
        while len(level) > 1:
            half = len(level) // 2
            for k in range(half):
                level[k], self.losers[half + k] = self._play(level[2 * k], level[2 * k + 1])
            level = level[:half]
        self.winner = level[0]

    def _advance(self, run: int) -> int:
        shared, rest = self.runs[run]
        if self.at[run] == len(shared):
            self.next[run] = None
            return -1
        same, begin = shared[self.at[run]], self.read[run]
        self.read[run] = end = begin + LENGTH - same
        self.next[run] = (self.next[run] or b"")[:same] + rest[begin:end]
        self.shared[run] = same
        self.at[run] += 1
        return run

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """The run with the smaller next string, then the other."""
        if a < 0 or b < 0:
            return (a, b) if b < 0 else (b, a)
        same, other = self.shared[a], self.shared[b]
        if same != other:  # they part where the smaller share ends
            return (a, b) if same > other else (b, a)
        x, y = self.next[a][same:], self.next[b][same:]
        loser = b if x <= y else a
        parted = (int.from_bytes(x) ^ int.from_bytes(y)).bit_length()
        self.shared[loser] = LENGTH - (parted + 7) // 8
        return (a, b) if loser == b else (b, a)

    def __iter__(self) -> Iterator[tuple[int, bool]]:
        """The run of each string in sorted order, and whether it equals the string before."""
        while self.winner >= 0:
            run = self.winner
            yield run, self.shared[run] == LENGTH
            champion, node = self._advance(run), (self.size + run) // 2
            while node:
                champion, self.losers[node] = self._play(champion, self.losers[node])
                node //= 2
            self.winner = champion


RUNS = ("bucket long, n long, shared binary, rest binary, docs binary, starts binary, "
        "k long, known_docs binary, known_starts binary")


def sort_strings(parts: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, known, starts, sizes`` of strings that also start earlier, among all strings of
    the parts. Strings are dealt to buckets by their hash, so a common beginning doesn't gather
    them in one."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, begins, docs, offsets in slices(text_parts(batches)):
            views, at = np.lib.stride_tricks.sliding_window_view(data, LENGTH), np.flatnonzero(whole_strings(begins))
            for some in np.array_split(at, -(-len(at) // RUN)):
                piece = np.searchsorted(begins, some, "right") - 1
                yield _run(views[some], docs[piece], some - begins[piece] + offsets[piece], buckets)

    def merge(group: pa.Table) -> pa.Table:
        sizes, names = group["n"].to_numpy(), ("docs", "starts")
        runs = [(unpack(s.as_buffer(), n, np.uint8), r.as_py()) for s, r, n in zip(group["shared"], group["rest"], sizes)]
        doc, start = (np.concatenate([unpack(x.as_buffer(), n, np.int64) for x, n in zip(group[c], sizes)]) for c in names)
        place, order, same = (np.cumsum(sizes) - sizes).tolist(), [], []
        for run, equal in LoserTree(runs):
            order.append(place[run])
            same.append(equal)
            place[run] += 1
        order = np.array(order, np.int64)
        string = np.cumsum(~np.array(same, bool))
        again = np.lexsort((start[order], doc[order], string))
        again = order[again[np.append(False, np.diff(string[again]) == 0)[:len(again)]]]
        late = [np.concatenate([x[again]] + [unpack(v.as_buffer(), n, np.int64) for v, n in zip(group["known_" + c], group["k"].to_numpy())])
                for x, c in ((doc, "docs"), (start, "starts"))]
        return by_document(*late, np.ones(len(late[0]), np.int64), np.full(len(late[0]), REPEATED))

    return parts.mapInArrow(send, RUNS).groupBy("bucket").applyInArrow(merge, FOUND)


def _run(strings: np.ndarray, doc: np.ndarray, start: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted runs of some strings by bucket; a string that occurs again is sent once."""
    bucket = (mix((np.ascontiguousarray(strings[:, :96]).view(np.uint64) * powers(BASE, 12)).sum(1, dtype=np.uint64))
              % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((start, doc, strings.view(f"S{LENGTH}").ravel(), bucket))
    strings, doc, start, bucket = strings[order], doc[order], start[order], bucket[order]
    first = np.append(True, (strings[1:] != strings[:-1]).any(1) | (np.diff(bucket) != 0))
    rows = []
    for b in np.unique(bucket):
        here = slice(*np.searchsorted(bucket, [b, b + 1]))
        own, late = np.flatnonzero(first[here]) + here.start, np.flatnonzero(~first[here]) + here.start
        shared, rest = front_code(strings[own])
        rows.append((int(b), len(own), pack(shared), rest, pack(doc[own]), pack(start[own]), len(late), pack(doc[late]),
                     pack(start[late])))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if " long" in f else pa.binary()) for c, f in zip(zip(*rows), RUNS.split(", "))],
        [f.split()[0] for f in RUNS.split(", ")])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, data``: every text (``doc_id, text``) as bytes,
    without those covered by a string of ``LENGTH`` bytes that also starts earlier: in a
    document with a smaller doc_id, or further ahead in the same one.

    Strings are judged on the texts as given and never cross documents. A null text is empty.
    Cuts may fall inside a character, so the kept bytes are not always valid UTF-8. Rows with
    no doc_id are kept whole. Repeated rows are one document and lose the same; different texts
    under one doc_id count as documents one after the other.
    """
    docs, ids_repeat = number_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    buckets, repeats, stored = bucket_count(docs, BUCKET_BYTES), [], []
    compared = docs.where(f"_doc is not null and octet_length(text) >= {LENGTH}")
    parts = (compared.dropDuplicates(["_doc"]) if ids_repeat else compared).select(
        F.col("_doc").alias("doc_id"), F.col("text").cast("binary"), F.array(F.lit(0)).alias("places"),
        F.array(F.octet_length("text")).alias("sizes"))
    for gram in GRAMS:
        found = StoredTable(compare_stretches(parts, gram, buckets)).rows
        repeats.append(found.where(F.col("known") == REPEATED))
        stored.append(StoredTable(open_parts(parts, found)))
        parts = stored[-1].rows
    repeats.append(StoredTable(sort_strings(parts, buckets)).rows)
    for table in stored:
        table.drop()
    ranges = reduce(DataFrame.unionByName, repeats).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("sizes")).alias("sizes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, sizes in zip(text_bytes(batch["text"]), batch["starts"], batch["sizes"]):
                edges = np.zeros(0, np.int64)
                if starts.is_valid:
                    gone = covered(len(text), starts.values.to_numpy(), sizes.values.to_numpy() + LENGTH - 1)
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                keep = np.concatenate([[0], edges, [len(text)]]).reshape(-1, 2)
                rows.append((len(text), int((edges[1::2] - edges[::2]).sum()), len(edges) // 2,
                             b"".join(text[a:b] for a, b in keep)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "data"])

    return docs.join(ranges, "_doc", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, data binary")


def suffix_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats of earlier 100-byte strings, the removed
    runs, and the SHA-256 of what is kept."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
