"""The trie of conversations that share their first turns, found by composable fingerprints.

Conversations may be rebuilt: the head of another one followed by the rest of their own. A
fingerprint of turns x1, x2, ... is the sum of hash(x_i) * B^i modulo a prime, in four bases.
Fingerprints of neighbouring pieces combine into that of the whole, so the one of a rebuilt
conversation follows from those of its two pieces, and its text is never put together; likewise a
conversation spread over several tasks is scanned piece by piece.

Equal fingerprints make one node of the trie. Every node keeps references to the stored turns it
ends in; where these are several, the turns themselves are compared, and a mismatch starts the
work again with other hashes. By induction over the depth, equal nodes then hold equal turns.

Sums over a node's subtree need no walk through the trie. A conversation owns the nodes whose
smallest member it is, always the last ones on its path; whatever lies before them is shared.
So each member of a node adds to it the bytes that it shares from there on, and one leaf if it
owns one.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_621_177, 1_583_458_089, 784_588_716)
PARTS = range(len(BASES))
STATE = [f"v{k}" for k in PARTS]
NODE = ["f0", "f1", "depth"]
CHUNK_IDS = 100_000  # conversation ids put into one piece of text


def power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each of the ``exponents``, modulo the prime."""
    out, square, left = np.ones(len(exponents), np.int64), base, exponents.copy()
    while left.any():
        out = np.where(left & 1, out * square % PRIME, out)
        square, left = square * square % PRIME, left >> 1
    return out


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation in a task's sorted rows and add the fingerprint and
    the bytes of all turns up to each (``v0`` to ``v3``, ``upto``) and before it (``w0`` to ``w3``)."""
    conv, count, upto, state = None, 0, 0, np.zeros(len(BASES), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(ids) != 0))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
        goes_on = (run == 0) & (ids == conv)
        place = np.arange(1, len(ids) + 1) - starts[run] + goes_on * count

        def sums(values: np.ndarray, before: int) -> np.ndarray:
            total = np.cumsum(values)
            return total - (total - values)[starts][run] + goes_on * before

        size = batch["size"].to_numpy()
        columns = {"place": place, "upto": sums(size, upto)}
        for k in PARTS:
            half = batch[f"hash{k // 2}"].to_numpy() >> (31 * (k % 2)) & PRIME
            term = (half % (PRIME - 1) + 1) * power(BASES[k], place) % PRIME
            columns[f"v{k}"] = sums(term, int(state[k])) % PRIME
            columns[f"w{k}"] = (columns[f"v{k}"] - term) % PRIME
        conv, count, upto = ids[-1], int(place[-1]), int(columns["upto"][-1])
        state = np.array([columns[f"v{k}"][-1] for k in PARTS])
        kept = [n for n in batch.schema.names if not n.startswith("hash")]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *map(pa.array, columns.values())],
                                         [*kept, *columns])


def numbered_turns(conversations: DataFrame, salt: int) -> DataFrame:
    """Every turn with its place in its conversation and the fingerprints that :func:`scan` gives.

    Rows are sorted over all tasks, so that a conversation of any length is spread over several;
    what its earlier tasks found is then combined with each later one's. Only one row per task
    reaches the driver for that.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    hashed = turns.select(
        "conv_id", "role", "text", F.octet_length("text").cast("long").alias("size"),
        F.spark_partition_id().alias("task"), F.xxhash64(F.lit(salt), "role", "text").alias("hash0"),
        F.xxhash64(F.lit(~salt), "text", "role").alias("hash1"))
    numbers = ", ".join(f"{n} long" for n in ["place", "upto", *(f"{x}{k}" for k in PARTS for x in "vw")])
    stored = StoredTable(hashed.mapInArrow(
        scan, f"conv_id long, role string, text string, size long, task int, {numbers}")).rows

    tail = F.max_by(F.struct("place", "upto", *STATE), F.struct("conv_id", "place"))
    carried, before = [], None
    for task, first, last, end in stored.groupBy("task").agg(
            F.min("conv_id"), F.max("conv_id"), tail).orderBy("task").collect():
        if before and before[0] == first:
            carried.append((task, *before))
            count, upto, *state = before[1:]
            if last == first:
                state = [(s + pow(b, count, PRIME) * v) % PRIME for s, b, v in zip(state, BASES, end[2:])]
                end = (count + end[0], upto + end[1], *state)
        before = (last, *end)
    if not carried:
        return stored.drop("task")
    rows = [(task, conv, count, upto, *state, *(pow(b, count, PRIME) for b in BASES))
            for task, conv, count, upto, *state in carried]
    names = [f"c{k}" for k in PARTS] + [f"b{k}" for k in PARTS]
    extra = stored.sparkSession.createDataFrame(
        rows, "task int, conv_id long, count long, before long, " + ", ".join(f"{n} long" for n in names))
    joined = stored.join(F.broadcast(extra), ["task", "conv_id"], "left")
    moved = lambda n, k: F.when(F.col("count").isNull(), F.col(n)).otherwise(
        (F.col(f"c{k}") + F.col(f"b{k}") * F.col(n)) % PRIME).alias(n)
    return joined.select("conv_id", "role", "text", "size", (F.col("place") + F.coalesce("count", F.lit(0))).alias("place"),
                         (F.col("upto") + F.coalesce("before", F.lit(0))).alias("upto"),
                         *[moved(f"{x}{k}", k) for k in PARTS for x in "vw"])


def node_key(state: list[Column]) -> list[Column]:
    """The four parts of a fingerprint as two numbers."""
    return [F.shiftleft(state[0], 31) + state[1], F.shiftleft(state[2], 31) + state[3]]


def paths(turns: DataFrame, base: Column, head: Column, most: int) -> DataFrame:
    """The nodes on every rebuilt conversation's path, root included.

    ``f0, f1, depth`` name the node and ``p0, p1`` its parent; ``before`` are the bytes of the
    path above the node's turn, ``length`` and ``total`` the whole path's turns and bytes, and
    ``ref_conv, ref_place`` say where the node's turn is stored.
    """
    state = F.struct("place", "upto", *STATE)
    none = F.struct(*[F.lit(0).cast("long").alias(n) for n in ["place", "upto", *STATE]])
    heads = turns.groupBy("conv_id").agg(
        F.max("place").alias("own"), F.max("upto").alias("own_bytes"),
        F.concat(F.array(none), F.sort_array(F.collect_list(F.when(F.col("place") <= most, state)))).alias("heads"))
    heads = heads.withColumn("base", base).withColumn("head", head.cast("int"))
    given = heads.select(F.col("conv_id").alias("base"), F.col("heads").alias("given"))
    plan = heads.join(given, "base", "left").withColumn("given", F.coalesce("given", F.array(none)))
    plan = plan.withColumn("kept", F.least("head", F.size("given") - 1)).withColumn(
        "skipped", F.get("heads", F.least("head", F.size("heads") - 1))).withColumn("joint", F.get("given", F.col("kept")))
    plan = plan.select(
        "conv_id", "base", "given", "kept", "head", "skipped", "joint",
        (F.col("kept") + F.greatest(F.lit(0), F.col("own") - F.col("head"))).alias("length"),
        (F.col("joint.upto") + F.col("own_bytes") - F.col("skipped.upto")).alias("total"))
    plan = StoredTable(plan).rows

    row = lambda df, now, above, depth, before, ref: df.select(
        *[c.alias(n) for n, c in zip(("f0", "f1"), node_key(now))], depth.cast("long").alias("depth"),
        *[c.alias(n) for n, c in zip(("p0", "p1"), node_key(above))], before.alias("before"), "conv_id",
        "length", "total", ref[0].alias("ref_conv"), ref[1].alias("ref_place"))
    at = lambda name, k: F.get("given", F.col("d") + k)[name]
    above = lambda name: F.coalesce(F.when(F.col("d") > 0, at(name, -1)), F.lit(0).cast("long"))
    first = row(plan.withColumn("d", F.explode(F.sequence(F.lit(0), "kept"))), [at(v, 0) for v in STATE],
                [above(v) for v in STATE], F.col("d"), above("upto"), (F.col("base"), F.col("d").cast("long")))

    shift = F.col("head") - F.col("kept")
    rest = turns.drop("role", "text").join(plan.drop("given"), "conv_id").where(F.col("place") > F.col("head"))
    moved = lambda x, k: (F.col(f"joint.v{k}") + F.pmod(F.col(f"{x}{k}") - F.col(f"skipped.v{k}"), F.lit(PRIME)) * F.get(
        F.array(*[F.lit(pow(BASES[k], -s, PRIME)).cast("long") for s in range(most + 1)]), shift)) % PRIME
    return first.union(row(
        rest, [moved("v", k) for k in PARTS], [moved("w", k) for k in PARTS], F.col("place") - shift,
        F.col("joint.upto") + F.col("upto") - F.col("size") - F.col("skipped.upto"), (F.col("conv_id"), F.col("place"))))


def mismatches(nodes: DataFrame, members: DataFrame, turns: DataFrame) -> bool:
    """Whether one fingerprint stands for different parents, or for different stored turns."""
    if nodes.where("not one_parent").limit(1).count():
        return True
    several = members.join(nodes.where("several_turns").select(NODE), NODE, "left_semi").select(
        *NODE, F.col("ref_conv").alias("conv_id"), F.col("ref_place").alias("place")).distinct()
    turn = F.struct("role", "text")
    held = several.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    return bool(held.groupBy(NODE).agg(F.min(turn).alias("a"), F.max(turn).alias("b")).where("a != b").limit(1).count())


def id_digests(ends: DataFrame) -> DataFrame:
    """``f0, f1, depth, ends_sha256`` from rows ``f0, f1, depth, conv_id``: the digest of each
    node's ids in ascending order, joined by commas.

    Tasks first join runs of ids to pieces of text, wherever a node has very many; the digest then
    reads these pieces one after the other and keeps none.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            node = np.stack([batch[n].to_numpy() for n in NODE])
            ids = batch["conv_id"].to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, (np.diff(node) != 0).any(0))), len(ids))
            cuts = np.unique(np.append(cuts, np.arange(0, len(ids), CHUNK_IDS)))
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[cuts[:-1]]) for x in node), pa.array(ids[cuts[:-1]]), pa.array(texts)],
                [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[n].to_pylist() for n in (*NODE, "ids"))):
                if key == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256()
                running.update(ids.encode())
            yield _digests(done)
        yield _digests([(*node, running.hexdigest())] if node else [])

    pieces = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        join_ids, "f0 long, f1 long, depth long, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        digest, "f0 long, f1 long, depth long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      [*NODE, "ends_sha256"])


def prefix_trie(conversations: DataFrame, base: Column, head: Column, most: int) -> DataFrame:
    """One row per distinct sequence of first turns of the rebuilt ``conversations``
    (``conv_id, turn, role, text``), the empty one included.

    Every conversation is rebuilt from the first ``head`` turns of conversation ``base``, or all
    if it has fewer, and its own turns after its first ``head``. Both are expressions of
    ``conv_id``; ``head`` is at most ``most``. With ``head`` 0 conversations stay as they are.
    Turns are ordered by ``turn``, nulls first, then by role and text; null roles and texts are
    empty. Rows that repeat are turns of their own. Rows without a conv_id are left out. Without
    conversations there are no rows.

    A row has ``conv_id``, the smallest conversation that begins so, ``depth``, the number of
    turns, ``parent_conv_id`` (null for the root), ``n_convs`` that begin so, ``n_children``,
    ``n_leaves`` below it (or itself), ``saved_tokens``, the bytes of turns there that need not be
    stored again, and ``ends_sha256`` of the comma-joined ids of the conversations ending there.
    """
    for salt in range(8):
        turns = numbered_turns(conversations, salt)
        members = StoredTable(paths(turns, base, head, most)).rows
        parent = F.struct("p0", "p1")
        ref = F.struct("ref_conv", "ref_place")
        nodes = StoredTable(members.groupBy(NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
            F.min("p0").alias("p0"), F.min("p1").alias("p1"), F.min_by("before", "conv_id").alias("before"),
            (F.min(parent) == F.max(parent)).alias("one_parent"),
            ((F.min(ref) != F.max(ref)) & (F.first("depth") > 0)).alias("several_turns"))).rows
        if not mismatches(nodes, members, turns):
            return _summary(nodes, members)
    raise RuntimeError("different turns share their hashes, whatever the seed")


def _summary(nodes: DataFrame, members: DataFrame) -> DataFrame:
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), F.min_by("before", "depth").alias("shared"),
        F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaf"))
    shared = F.coalesce("shared", "total") - F.col("before")
    below = members.join(owners, "conv_id", "left").groupBy(NODE).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.greatest(shared, F.lit(0))).alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(
        F.col("p0").alias("f0"), F.col("p1").alias("f1"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    # only a conversation's first own node hangs below one of another conversation
    branches = nodes.where("depth > 0").join(owners.select("conv_id", F.col("own_from").alias("depth")), ["conv_id", "depth"])
    parents = branches.select("conv_id", "depth", F.col("p0").alias("f0"), F.col("p1").alias("f1"),
                              (F.col("depth") - 1).alias("above")).join(
        nodes.select("f0", "f1", F.col("depth").alias("above"), F.col("conv_id").alias("parent")), ["f0", "f1", "above"])
    ends = id_digests(members.where("depth = length").select(*NODE, "conv_id"))
    joined = reduce(lambda a, b: a.join(b, NODE, "left"), [children, below, ends], nodes.select(*NODE, "conv_id", "n_convs"))
    joined = joined.join(parents.select("conv_id", "depth", "parent"), ["conv_id", "depth"], "left")
    return joined.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each continuing from the first of every five: up to eight
    turns, by a checksum of its id, come from there."""
    conv = F.col("conv_id")
    return prefix_trie(read_table(spark, tables_dir, "conversations"), conv - conv % 5,
                       F.crc32(conv.cast("string")) % 9, 8)
