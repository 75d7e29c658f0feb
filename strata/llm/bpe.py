"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern and every piece is merged on its own, lowest merge rank first.
The distinct pieces of a slice of texts are merged together: their bytes form one linked
list, and the pairs waiting to be merged stand in a queue with one bucket of list positions
per rank. A two-level bitmap marks the filled buckets, so finding the lowest rank takes two
find-first-set steps, however many or long the pieces are. Positions that a neighbouring
merge has changed stay in their bucket and are skipped when met.

A bucket is merged in one go. That equals merging one pair at a time because ranks are in the
order the merges were learned: a pair that a merge creates always ranks later.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

RANKS_FILE = "byte_bpe_50k.tiktoken"
SLICE = 5_000_000  # characters merged together
ROWS = 1500        # texts encoded at once
FANOUT = 256
NONE = -1

# Character classes of the split pattern. It parts a text into the contractions below, runs of
# letters, runs of numbers and runs of other characters, each with one space before it if there
# is one, and what white space is left.
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> bytes:
    """The class of every code point, one byte each."""
    kind = {"L": LETTER, "N": NUMBER}
    table = bytearray(kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000))
    for c in WHITE_SPACE:
        table[c] = SPACE
    return bytes(table)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank (which is also the id) from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Merges:
    """What merging needs, as arrays: the id of every byte and the rank of every pair of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.keys, self.values = (np.array(x, np.int64) for x in zip(*pairs))
        self.byte_pairs = self.rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NONE`` where the two don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], NONE)


class RankQueue:
    """Arrays of list positions by merge rank, lowest rank first."""

    def __init__(self) -> None:
        self.top = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        waiting = np.flatnonzero(ranks != NONE)
        if not len(waiting):
            return
        order = waiting[np.argsort(ranks[waiting], kind="stable")]
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, start, end in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                bucket = self.buckets[rank] = []
                high, low = divmod(rank, FANOUT)
                self.words[high] = self.words.get(high, 0) | 1 << low
                self.top |= 1 << high
            bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = high * FANOUT + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        return rank, np.sort(bucket[0] if len(bucket) == 1 else np.concatenate(bucket))


def merge(data: np.ndarray, starts: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the pieces ``data[starts[i]:starts[i + 1]]``, one after the other, and how
    many each piece has."""
    n = len(data)
    ids = np.append(merges.bytes[data], NONE)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    waiting = np.full(n + 1, NONE)
    waiting[:n - 1] = merges.byte_pairs[data[:-1].astype(np.int64) << 8 | data[1:]]
    waiting[starts[1:] - 1] = NONE
    last = np.zeros(n + 1, bool)  # of a piece
    last[starts[1:] - 1] = True
    merged = np.zeros(n + 1, bool)  # in this step
    queue = RankQueue()
    queue.push(waiting, np.arange(n + 1))
    while queue.top:
        rank, at = queue.pop()
        at = at[waiting[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            at = at[np.append(True, at[1:] != at[:-1])]
        # of pairs that share a token, as in "aaa", every second one merges, from the left
        chained = np.append(False, after[at[:-1]] == at[1:])
        if chained.any():
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
        gone = after[at]
        end = after[gone]
        waiting[gone] = NONE
        ids[at], ids[gone] = rank, NONE
        last[at] = last[gone]
        after[at], before[end] = end, at
        left = before[at]
        merged[at] = True
        left = left[(left >= 0) & ~last[left] & ~merged[left]]
        merged[at] = False
        changed = np.concatenate([left, at])
        ranks = np.where(last[changed], NONE, merges.rank(ids[changed], ids[after[changed]]))
        waiting[changed] = ranks
        queue.push(ranks, changed)
    kept = np.flatnonzero(ids[:n] != NONE)
    return ids[kept].astype(np.int32), np.diff(np.searchsorted(kept, starts))


def piece_starts(points: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the split pattern starts a piece in ``points``, the code points of texts that
    themselves begin at ``starts`` (the last entry is the end)."""
    kind = classes[points]
    n = len(kind)
    begins = np.zeros(n + 1, bool)
    begins[starts] = True
    space = kind == SPACE
    new = np.append(True, kind[1:] != kind[:-1]) | begins[:n]
    ends = np.append(new[1:], True)                       # last character of its run
    text_ends = begins[1:]
    # the last white space before other text stands alone, or joins that text if it is a space
    cut = new | (space & ends & ~text_ends)
    joined = np.flatnonzero(space & ends & ~text_ends & (points == 32)) + 1
    cut[joined] = False
    for at in np.flatnonzero((points == 39) & cut & ends & ~text_ends).tolist():
        following = points[at:at + 3].tobytes().decode("utf-32-le", "surrogatepass")
        for c in CONTRACTIONS:
            if following.startswith(c) and not begins[at + 1:at + len(c)].any():
                cut[at + 1:at + len(c)] = False
                if at + len(c) < n and not space[at + len(c)]:
                    cut[at + len(c)] = True
                break
    return np.flatnonzero(cut)


def encode_slice(texts: list[str], merges: Merges, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts, one after the other, and how many each text has."""
    whole = "".join(texts)
    if not whole:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    cuts = piece_starts(points, np.unique(np.append(0, ends)), classes)
    width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.append(np.cumsum(width, dtype=np.int32)[cuts] - width[cuts], np.int32(0))
    data = whole.encode()
    offsets[-1] = len(data)
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                            pa.py_buffer(data)]).dictionary_encode()
    distinct = pieces.dictionary
    at = np.frombuffer(distinct.buffers()[1], np.int32, len(distinct) + 1, distinct.offset * 4).astype(np.int64)
    ids, sizes = merge(np.frombuffer(distinct.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0], merges)
    code = pieces.indices.to_numpy()
    first, size = np.cumsum(sizes) - sizes, sizes[code]
    stop = np.cumsum(size)
    flat = ids[np.repeat(first[code] - stop + size, size) + np.arange(stop[-1])]
    per_text = np.append(0, stop)[np.searchsorted(cuts, ends)]
    return flat, np.diff(per_text, prepend=0)


def chunks(text: str) -> Iterator[str]:
    """A long text in parts that can be split into pieces one by one."""
    start = 0
    while len(text) - start > SLICE and (cut := re.compile(r"[^\W\d_](?=[ \n])").search(text, start + SLICE)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def slices(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' chunks and their row numbers, about ``SLICE`` characters at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in chunks(text):
            if parts and size + len(part) > SLICE:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    yield rows, parts


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def load_ranks(path: str | None = None) -> bytes:
    with open(path or default_ranks_path(), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, without special tokens.

    ``ranks_path`` is a rank file readable where the job is started (default: the 50k
    vocabulary in the folder TOKENIZER_DIR). A null or empty text has no ids; repeated rows
    are encoded each; strings that look like special tokens are ordinary text.
    """
    merges, classes = Merges(read_ranks(load_ranks(ranks_path))), character_classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(classes, np.uint8)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            flat, counts = [], np.zeros(len(batch), np.int64)
            for rows, parts in slices(pc.fill_null(batch["text"], "").to_pylist()):
                ids, sizes = encode_slice(parts, merges, table)
                flat.append(ids)
                np.add.at(counts, rows, sizes)
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(flat)))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``data``: the bytes that ``ids`` stand for (null: empty)."""
    ranks_data = load_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_data)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, vocabulary.take(ids.flatten())), b"")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, joined], [*batch.schema.names, "data"])

    fields = [f for f in encoded.schema if f.name != "data"]
    return encoded.drop("data").mapInArrow(run, T.StructType([*fields, T.StructField("data", T.BinaryType())]))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give both as SHA-256 digests."""
    decoded = decode(encode(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
