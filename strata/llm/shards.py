"""Token sequences written in training order, as shards of fixed-stride binary records.

Documents are cut into sequences of equal length. A keyed Feistel network permutes their
numbers; it works on a power of four, and numbers that fall outside are sent through again
until they fall inside (cycle walking). So every sequence has its own slot in a fixed random
order that needs no sort key to be drawn or stored. Slots are dealt in ranges to shards, and a
training run that stopped at some slot goes on by seeking to it.
"""

from __future__ import annotations

import uuid
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode
from strata.llm.words import mix, pack, unpack
from strata.operators.lineage import StoredTable
from strata.session import input_key, job_dir, ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

LENGTH = 256
PADDING = 50256             # the first id that the 50k vocabulary leaves free
SHARD_SEQUENCES = 1 << 16   # 32 MiB a shard
ROUNDS = 4
ROWS = 500                  # documents cut at once


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0..size-1, chosen by ``key``, applied to some of these numbers."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


class Shards(NamedTuple):
    """``index``: one row ``slot, shard, place, doc_id, part, n_tokens`` per sequence. The record
    of a sequence is number ``place`` of the file in ``folder/shard=<shard>``."""

    index: DataFrame
    folder: str


def cut(encoded: DataFrame, length: int) -> DataFrame:
    """Sequences of ``length`` 16-bit ids (``doc_id, part, n_tokens, tokens``), numbered within
    each task; the last one of a document is padded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            sizes = np.diff(batch["ids"].offsets.to_numpy())
            parts = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), parts)
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            filled = np.full(len(row) * length, PADDING, "<u2")
            begins = (np.cumsum(parts) - parts) * length
            place = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            filled[place] = batch["ids"].flatten().to_numpy()
            tokens = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer((np.arange(len(row) + 1) * 2 * length).astype(np.int32)), pa.py_buffer(filled)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), task)), pa.array(np.arange(count, count + len(row))),
                 batch["doc_id"].take(pa.array(row)), pa.array(part), pa.array(np.minimum(sizes[row] - part * length, length)),
                 tokens], ["task", "number", "doc_id", "part", "n_tokens", "tokens"])
            count += len(row)

    return encoded.mapInArrow(
        run, "task long, number long, doc_id long, part long, n_tokens long, tokens binary")


def write_shards(docs: DataFrame, folder: str, key: int = 2024, length: int = LENGTH,
                 shard_sequences: int = SHARD_SEQUENCES, ranks_path: str | None = None) -> Shards:
    """Write the token sequences of ``docs`` (``doc_id, text``) to the new ``folder`` in the
    training order that ``key`` chooses.

    A record is ``length`` little-endian 16-bit ids and a line break; null and empty texts have
    no sequence, repeated rows have one each. Tasks that run again write the same records.
    """
    table = StoredTable(cut(encode(docs, ranks_path), length))
    tasks = table.rows.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").toPandas()
    total = int(tasks["n"].sum())
    offsets = dict(zip(tasks["task"].tolist(), (tasks["n"].cumsum() - tasks["n"]).tolist()))

    def slots(batch: pa.RecordBatch) -> np.ndarray:
        return permute(batch["number"].to_numpy() + np.array([offsets[t] for t in batch["task"].to_numpy()], np.int64),
                       total, key)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            slot = slots(batch)
            order = np.argsort(slot)
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint8).reshape(len(slot), 2 * length)
            found, cuts = np.unique(slot[order] // shard_sequences, return_index=True)
            groups = np.split(order, cuts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([len(g) for g in groups], pa.int64()),
                 pa.array([pack(slot[g]) for g in groups], pa.binary()),
                 pa.array([codec.compress(tokens[g].tobytes(), asbytes=True) for g in groups], pa.binary())],
                ["shard", "n", "slots", "tokens"])

    def unbundle(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_numpy()
        slot = np.concatenate([unpack(x.as_buffer(), n, np.int64) for x, n in zip(group["slots"], sizes)])
        values = [pa.decompress(x.as_buffer(), int(n) * 2 * length, "zstd") for x, n in zip(group["tokens"], sizes)]
        offsets = pa.py_buffer((np.arange(len(slot) + 1) * 2 * length).astype(np.int32))
        records = pa.Array.from_buffers(pa.binary(), len(slot), [None, offsets, pa.py_buffer(b"".join(values))])
        return pa.table({"shard": np.full(len(slot), group["shard"][0].as_py()), "slot": slot, "tokens": records})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slots(batch)), *batch.columns[2:]],
                                             ["slot", *batch.schema.names[2:]])

    # sequences travel in compressed bundles, one per shard and batch
    records = table.rows.select("task", "number", "tokens").mapInArrow(
        bundle, "shard long, n long, slots binary, tokens binary").groupBy("shard").applyInArrow(
        unbundle, "shard long, slot long, tokens binary")
    records.sortWithinPartitions("shard", "slot").select(
        "shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(folder)
    index = table.rows.select("task", "number", "doc_id", "part", "n_tokens").mapInArrow(
        number, "slot long, doc_id long, part long, n_tokens long")
    return Shards(index.select("slot", F.floor(F.col("slot") / shard_sequences).alias("shard"),
                               (F.col("slot") % shard_sequences).alias("place"), "doc_id", "part", "n_tokens"), folder)


def read_records(data: bytes, first: int = 0, length: int = LENGTH) -> np.ndarray:
    """The sequences in a shard's bytes from record ``first`` on, one row each."""
    record = np.dtype([("tokens", "<u2", (length,)), ("end", "u1")])
    return np.frombuffer(data, record, offset=first * record.itemsize)["tokens"]


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in training order and return where each sequence went."""
    folder = job_dir(spark, "training_order", input_key(tables_dir), uuid.uuid4().hex)
    return write_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), folder).index
