"""Words of UTF-8 texts as numpy arrays: where they lie, and hashes of them and their runs."""

from __future__ import annotations

from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from strata.session import ship_by_value

ship_by_value(__name__)

PART = 1 << 21  # bytes worked on together
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


BYTES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LONG_WORD = 32  # bytes; sums modulo 2^64 can't tell certain long patterns of two letters apart


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes that are not ASCII white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], WHITE[data], [True]])))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: polynomial, from running sums over blocks of words, or XXH64
    for long ones."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data) + 1, PART // 4)), len(starts)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        base = starts[first]
        block = BYTES[data[base:ends[last - 1]]]
        sums = np.append(np.uint64(0), np.add.accumulate(block * powers(BASE, len(block))))
        s = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[s]) * powers(INVERSE, len(block) + 1)[s]
    for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        out[k] = xxhash.xxh64_intdigest(data[starts[k]:ends[k]])
    return mix(out)


def run_hashes(hashes: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """A Rabin-Karp hash of every run of ``size`` consecutive hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(base) + hashes[k:n + k]
    return mix(out)


def parts(text: bytes, overlap: int) -> Iterator[tuple[int, int, bytes]]:
    """``text`` in parts of about ``PART`` bytes that share ``overlap`` words, each with the
    number of its first word and its first byte."""
    first = at = 0
    while len(text) - at > 2 * PART:
        piece = np.frombuffer(text, np.uint8, 2 * PART, at)
        starts, ends = word_spans(piece)
        if len(starts) < 2 * overlap + 2:
            break
        yield first, at, text[at:at + int(ends[-2])]
        first += len(starts) - 1 - overlap
        at += int(starts[-1 - overlap])
    yield first, at, text[at:]


class Slice(NamedTuple):
    """Texts joined by line breaks: the bytes, where each part begins in them, the row it comes
    from, and the numbers of its first word and first byte in that row's text."""

    data: np.ndarray
    begins: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


def text_slices(texts: Iterable[bytes], overlap: int = 0) -> Iterator[Slice]:
    """The texts, about ``PART`` bytes at a time; very long ones come in several parts that
    share ``overlap`` words."""
    waiting, size = [], 0
    for row, text in enumerate(texts):
        for first, at, piece in parts(text, overlap):
            if waiting and size + len(piece) > PART:
                yield _joined(waiting)
                waiting, size = [], 0
            waiting.append((piece, row, first, at))
            size += len(piece) + 1
    if waiting:
        yield _joined(waiting)


def _joined(waiting: list[tuple]) -> Slice:
    pieces, *numbers = zip(*waiting)
    begins = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
    return Slice(np.frombuffer(b"\n".join(pieces), np.uint8), begins, *map(np.array, numbers))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, one value at a time; a null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def pack(values: np.ndarray) -> bytes:
    """An integer array as compressed byte planes."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()
