"""The trie of shared first turns against one built turn by turn. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from strata.llm import conversation_trie
from strata.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def head_size(conv: int) -> int:
    return zlib.crc32(str(conv).encode()) % 9


def plain_trie(rows, base=lambda c: c - c % 5, head=head_size):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    full = {c: tuple(own.get(base(c), [])[:head(c)] + own[c][head(c):]) for c in own}
    members = defaultdict(list)
    for c in sorted(full):
        for d in range(len(full[c]) + 1):
            members[full[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = (sum(u[0] for u in under) or 1, saved + sum(u[1] for u in under))
        ends = ",".join(str(c) for c in members[node] if len(full[c]) == len(node))
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                    len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(conversations, base=None, head=None, most=8):
    conv = F.col("conv_id")
    got = prefix_trie(conversations, conv - conv % 5 if base is None else base,
                      F.crc32(conv.cast("string")) % 9 if head is None else head, most)
    assert got.columns == COLUMNS
    return sorted((tuple(r) for r in got.collect()), key=repr)


def made_up(rng: random.Random):
    rows = []
    for conv in range(120):
        if conv % 10 != 5:  # some heads are missing
            for turn in range(rng.choice([0, 1, 2, 3, 9, 12])):
                text = rng.choice(["hi", "é", "", None, "tell me more"])
                rows.append((conv, rng.choice([turn, turn, turn, None, 1]), rng.choice(["user", "assistant", None]), text))
    rows += [(c, t, "user", "same") for c in range(200, 260) for t in range(10)]
    return rows + [(300, t, "user", f"turn {t % 3}") for t in range(700)] + rows[:20]


def test_equals_plain_trie(spark, monkeypatch):
    rows = made_up(random.Random(3))
    table = spark.createDataFrame(rows + [(None, 1, "user", "nobody's")], SCHEMA).withColumn("depth", F.lit("mine"))
    expected = plain_trie(rows)
    assert found(table) == expected
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", 3)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # long conversations then lie in several tasks
    try:
        assert found(table) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_conversations_as_they_are(spark):
    rows = [(7, 1, "user", "a"), (7, 2, "assistant", "bb"), (9, 1, "user", "a"), (9, 2, "assistant", "bb"), (8, 1, "user", "a")]
    got = found(spark.createDataFrame(rows, SCHEMA), F.col("conv_id"), F.lit(0), 0)
    assert got == plain_trie(rows, head=lambda c: 0)
    assert [r[:7] for r in got] == [(7, 0, None, 3, 1, 1, 4), (7, 1, 7, 3, 1, 1, 4), (7, 2, 7, 2, 0, 1, 2)]
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_colliding_hashes_are_noticed(spark, monkeypatch):
    rows = made_up(random.Random(4))
    real, salts = conversation_trie.numbered_turns, []

    def first_time_blind(conversations, salt):
        salts.append(salt)
        turns = real(conversations, salt)
        if salt:
            return turns
        same = real(conversations.withColumn("role", F.lit("")).withColumn("text", F.lit("")), salt)
        return same.drop("role", "text").join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"])

    monkeypatch.setattr(conversation_trie, "numbered_turns", first_time_blind)
    assert found(spark.createDataFrame(rows, SCHEMA)) == plain_trie(rows)
    assert salts == [0, 1]
