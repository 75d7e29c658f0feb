"""Removing passages that an earlier document already holds, by hashed word windows.

Every window of consecutive words gets a Rabin-Karp hash. Tasks send each hash once per slice
of text, with the smallest document it starts in, to the bucket of its hash range; there the
smallest document of all is known, and every later one learns which of its windows repeat.
Repeated windows that touch or overlap are cut as one interval. A passage found in a third of
all documents costs one entry per slice of text, so no bucket grows with it.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.documents import number_documents
from strata.llm.exchange import Layout, compare_in_buckets
from strata.llm.words import run_hashes, text_bytes, text_slices, word_hashes, word_spans
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

BUCKET_BYTES = 16 << 20  # of text whose windows one task compares
CHECK = 0xD6E8FEB86659FD93  # base of a second hash; its first byte makes chance matches 256 times rarer
SENT = Layout({"hashes": np.uint64, "checks": np.uint8, "docs": np.int64, "starts": np.int32},
              {"repeat_docs": np.int64, "repeat_starts": np.int32})


def bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Buckets of about ``bucket_bytes`` for all texts, at least enough to occupy a small cluster."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(24, -(-size // bucket_bytes))


def later_windows(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of ``hashes``, and which of them repeat a window of a smaller document."""
    order = np.argsort(hashes)
    new = np.diff(hashes[order]) != 0
    if (~new & (np.diff(checks[order]) != 0)).any():  # different windows share a hash
        order = np.lexsort((checks, hashes))
        new = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    begins = np.flatnonzero(np.append(True, new)[:len(order)])
    if not len(order):
        return order, np.zeros(0, bool)
    smallest = np.minimum.reduceat(docs[order], begins)
    return order, docs[order] > np.repeat(smallest, np.diff(np.append(begins, len(order))))


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, starts``: the numbers of the words where a window of ``size`` words starts that
    also starts in a document with a smaller doc_id. Some rows per document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for data, begins, rows, firsts, _ in text_slices(text_bytes(batch["text"]), size - 1):
                starts, ends = word_spans(data)
                part = np.searchsorted(begins, starts, "right") - 1
                word = np.arange(len(starts)) - np.searchsorted(starts, begins)[part] + firsts[part]
                at = np.flatnonzero(part[:max(0, len(part) - size + 1)] == part[size - 1:])
                words = word_hashes(data, starts, ends)
                hashes = run_hashes(words, size)[at]
                checks = (run_hashes(words, size, CHECK)[at] >> np.uint64(56)).astype(np.uint8)
                owner, word = ids[rows[part[at]]], word[at].astype(np.int32)
                order, later = later_windows(hashes, checks, owner)
                own, rest = order[~later], order[later]
                yield [hashes[own], checks[own], owner[own], word[own]], [owner[rest], word[rest]]

    def compare(keyed: list[np.ndarray], known: list[np.ndarray]) -> pa.Table:
        hashes, checks, owner, starts = keyed
        order, later = later_windows(hashes, checks, owner)
        order = order[later]
        owner, starts = np.concatenate([owner[order], known[0]]), np.concatenate([starts[order], known[1]])
        order = np.argsort(owner, kind="stable")
        found, cuts = np.unique(owner[order], return_index=True)
        offsets = pa.array(np.append(cuts, len(order)).astype(np.int32))
        return pa.table({"doc_id": found, "starts": pa.ListArray.from_arrays(offsets, pa.array(starts[order]))})

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return compare_in_buckets(texts, find, SENT, bucket_count(docs, BUCKET_BYTES), compare, "doc_id long, starts array<int>")


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without the words covered by a window of ``size`` words that also starts in a
    document with a smaller doc_id; windows are judged on the texts as given.

    All columns stay; ``text`` loses the removed passages (white space around them stays), and
    ``n_words`` and ``n_removed`` count the words before and among them, replacing columns of
    those names. A null text stays null and has no words. Repeated rows are one document and
    lose the same; different texts under one doc_id count as documents one after the other.
    Rows without a doc_id are kept whole.
    """
    docs = docs.drop("n_words", "n_removed", "_starts", "_doc")
    numbered, _ = number_documents(docs)
    found = repeated_windows(numbered.select(F.col("_doc").alias("doc_id"), "text"), size).groupBy(
        F.col("doc_id").alias("_doc")).agg(F.flatten(F.collect_list("starts")).alias("_starts"))
    joined = numbered.join(found, "_doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, begins in zip(batch["text"], batch["_starts"]):
                text = text.as_py()
                data = (text or "").encode()
                if not begins.is_valid:
                    count, gone = len(data.split()), 0
                else:
                    starts, ends = word_spans(np.frombuffer(data, np.uint8))
                    count = len(starts)
                    steps = np.zeros(count + size + 1, np.int32)
                    at = np.unique(begins.values.to_numpy())
                    at = at[at <= count - size]
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + size, -1)
                    edges = np.flatnonzero(np.diff(np.cumsum(steps)[:count] > 0, prepend=False, append=False))
                    gone = int((edges[1::2] - edges[::2]).sum())
                    keep = np.concatenate([[0], np.stack([starts[edges[::2]], ends[edges[1::2] - 1]], 1).ravel(),
                                           [len(data)]])
                    text = b"".join(data[a:b] for a, b in keep.reshape(-1, 2)).decode()
                texts.append(text)
                words.append(count)
                removed.append(gone)
            names = [n for n in batch.schema.names if n != "_starts"]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return joined.select(*docs.columns, "_starts").mapInArrow(cut, schema)


def window_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of 13-word windows of earlier
    documents, and the SHA-256 of the kept words joined by single spaces."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
