"""The conditional random field against sums over all label sequences, and on made-up insults."""

from __future__ import annotations

import itertools
import random

import numpy as np

from strata.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


def test_marginals_equal_sums_over_all_sequences():
    rng = np.random.default_rng(4)
    steps, chains = rng.normal(size=(2, 2)), np.array([0, 1, 5, 9])
    scores = rng.normal(size=12)
    forward, backward = toxicity.messages(scores, chains, steps)
    for a, b in zip(chains, [*chains[1:], 12]):
        total, toxic = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(states, scores[a:b]) + sum(steps[s, t] for s, t in itertools.pairwise(states)))
            total += weight
            toxic += weight * np.array(states)
        assert np.allclose(toxic / total, toxicity.sigmoid(forward + backward)[a:b])


def test_long_sentences_are_tagged_as_a_whole(monkeypatch):
    rng = np.random.default_rng(5)
    steps, chains = np.array([[2.0, -2.0], [-2.0, 3.0]]), np.array([0, 3, 200, 201, 264, 500])
    scores = rng.normal(size=900)
    pieces = toxicity.messages(scores, chains, steps)
    monkeypatch.setattr(toxicity, "STRETCH", 1000)
    whole = toxicity.messages(scores, chains, steps)
    assert np.allclose(pieces, whole, atol=1e-9)


def test_learns_insults_and_marks_them(spark):
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    rows = []
    for i in range(600):
        insult = ["Zark!", "grum" + rng.choice("abcdefg") * 2] if i % 5 == 0 else []  # made-up insults
        words = say(rng.randint(20, 80)) + insult[: rng.randint(1, 2)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0), "x"))
    field = toxicity.fit(spark.createDataFrame(rows[:400], SCHEMA))
    odd = [(1000, None, None, ""), (1001, "", None, ""), (None, "é zark, you", None, ""), (1002, "w1 " * 5000, 0, "")]
    got = toxicity.score(spark.createDataFrame(rows[400:] + odd, SCHEMA), field).collect()
    known = [r for r in got if r.doc_id is not None and r.doc_id < 1000]
    assert sum(r.predicted == r.toxic for r in known) >= .97 * len(known)
    rest = {r.doc_id: r for r in got}
    assert rest[1000].predicted == rest[1001].predicted == rest[1002].predicted == 0
    assert [tuple(s) for s in rest[None].spans] == [(3, 7)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert toxicity.score(none, toxicity.fit(none)).collect() == []
