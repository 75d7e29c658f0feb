"""Rendering conversations whose turns have wrong, missing or repeated roles.

A legal conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Dynamic programming over that automaton finds the
cheapest repair: a turn keeps its role, gets another, or joins the turn before it, and empty
turns fill gaps. The repaired sequence is rendered with a start and an end mark per turn.

A turn acts on the automaton as a small matrix of costs, and such matrices can be multiplied.
So a conversation of any length may lie across many tasks: each sums up its stretch in one
matrix, the best states at the seams follow from those, and every task then repairs its own
stretch.
"""

from __future__ import annotations

import re
from itertools import groupby
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import cut_lineage
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

ROLES = ("system", "user", "assistant")
MARK = re.compile(r"<(\\*)\|im_")  # how a turn mark begins, escaped or not
START, NONE = 3, 4  # the state before any turn; the role of a turn that names no known one
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
RELABEL, GUESS, MERGE, INSERT = 2.0, 1.0, 1.0, 3.0
OUT = "conv_id long, place long, turn long, role string, new_role string, repair string, rendered string"


def moves() -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, list[int]]]]:
    """The cost of going from one role to the next, and how: ``new`` or ``merge``, and the empty
    turns put in between."""
    cost, how = np.full((4, 4), np.inf), {}
    for a in range(4):
        for b in range(3):
            between = [x for x in NEXT[a] if b in NEXT[x]]
            for price, way in ((0.0, ("new", [])) if b in NEXT[a] else (np.inf, None), (MERGE, ("merge", []))
                               if a == b else (np.inf, None), (INSERT, ("new", between[:1])) if between else (np.inf, None)):
                if price < cost[a, b]:
                    cost[a, b], how[a, b] = price, way
    return cost, how


COST, HOW = moves()
NAMING = np.array([[0.0 if a == b else GUESS if a == NONE else RELABEL for b in range(3)] + [np.inf] for a in range(5)])
STEP = COST[None] + NAMING[:, None, :]  # by the turn's role: state before, state after
ENDING = {2: [], 1: [2], 0: [1, 2]}     # empty turns that end a conversation properly
END_COST = np.array([2 * INSERT, INSERT, 0.0, np.inf])


def role_number(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else NONE


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).min(1)


def best_states(steps: list[np.ndarray], first: int, last: int | None) -> list[int]:
    """The cheapest states after each step from ``first``; ``last`` fixes the final one."""
    cost, came = np.full(4, np.inf), []
    cost[first] = 0
    for step in steps:
        total = cost[:, None] + step
        came.append(total.argmin(0))
        cost = total.min(0)
    state = int((cost + END_COST).argmin()) if last is None else last
    states = []
    for back in reversed(came):
        states.append(state)
        state = int(back[state])
    return states[::-1]


def without_marks(text: str) -> str:
    """``text`` with a backslash inside everything that would read as a turn mark. Taking one
    backslash out of each ``<\\...|im_`` gives the text back."""
    return MARK.sub(r"<\1\\|im_", text)


def render(roles: list[int], texts: list[str | None], first: int, last: int | None, closes: bool) -> Iterator[tuple]:
    """New role, repair and rendered text of every turn of a stretch that starts in state
    ``first``. Joined, the texts of all stretches are the rendered conversation."""
    opened = lambda role: f"<|im_start|>{ROLES[role]}\n"
    closed = "<|im_end|>\n"
    states, before = best_states([STEP[r] for r in roles], first, last), first
    for k, (role, text, state) in enumerate(zip(roles, texts, states)):
        way, between = HOW[before, state]
        out = "\n" if way == "merge" else "" if before == START else closed
        out += "".join(opened(x) + closed for x in between) + (opened(state) if way == "new" else "") + without_marks(text or "")
        if closes and k == len(roles) - 1:
            out += closed + "".join(opened(x) + closed for x in ENDING[state])
        repairs = ["merge"] * (way == "merge") + ["insert"] * bool(between) + ["relabel"] * (role != state)
        yield ROLES[state], "+".join(repairs) or "keep", out
        before = state


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """Conversations, or the stretches of them, in this partition."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def seams(sums: list[tuple]) -> dict[tuple, tuple[int, int | None, bool]]:
    """For conversations that lie across partitions: by partition and conversation, the state
    before its stretch, the one after it, and whether it ends there. ``sums`` has the partition,
    conversation and cost matrix of every stretch at a partition's edge."""
    out = {}
    for conv, group in groupby(sorted(sums, key=lambda s: (s[1] is not None, s[1] or 0, s[0])), key=lambda s: s[1]):
        group = list(group)
        states = best_states([np.array(g[2]).reshape(4, 4) for g in group], START, None)
        for k, (g, before, after) in enumerate(zip(group, [START, *states], states)):
            out[g[0], conv] = before, after, k == len(group) - 1
    return out


def repair(conversations: DataFrame) -> DataFrame:
    """Repair and render conversations (``conv_id, turn, role, text``), one row per turn.

    ``rendered`` joined in the order of ``place`` is the whole conversation; ``new_role`` and
    ``repair`` say what became of the turn. Rows that repeat another in all four columns count
    once. Turns of equal number are ordered by role and text, those without a number come
    first. A null text is empty, a null or unknown role is guessed, rows without a conv_id are
    one conversation.
    """
    keys = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").distinct()
    spread = turns.repartitionByRange("conv_id", "turn", "role", F.xxhash64("text"))
    ordered = cut_lineage(spread.sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text"), "text").select(
        *keys, F.monotonically_increasing_id().alias("place")))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, part = [], TaskContext.get().partitionId()
        for conv, rows in stretches(batches):
            total = np.where(np.eye(4) == 1, 0.0, np.inf)
            for row in rows:
                total = times(total, STEP[role_number(row["role"])])
            edge = [*edge[:1], (part, conv, total.ravel().tolist())]
        if edge:
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[0] for e in edge], pa.int64()), pa.array([e[1] for e in edge], pa.int64()),
                 pa.array([e[2] for e in edge], pa.list_(pa.float64()))], ["part", "conv_id", "costs"])

    edges = ordered.select("conv_id", "role").mapInArrow(sum_up, "part long, conv_id long, costs array<double>")
    known = seams([tuple(r) for r in edges.collect()])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out = TaskContext.get().partitionId(), []
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64())]
                           + [(n, pa.string()) for n in ("role", "new_role", "repair", "rendered")])
        for conv, rows in stretches(batches):
            rows = list(rows)
            first, last, closes = known.get((part, conv), (START, None, True))
            done = render([role_number(r["role"]) for r in rows], [r["text"] for r in rows], first, last, closes)
            out += [r | {"new_role": a, "repair": b, "rendered": c} for r, (a, b, c) in zip(rows, done)]
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return ordered.mapInArrow(write, OUT)


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired and rendered turn by turn."""
    return repair(read_table(spark, tables_dir, "conversations"))
