"""Removed bytes against a dictionary of all strings, and merged runs against sorting."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from strata.llm import exchange, suffix_dedup


def plain(docs: list[tuple[int, str | None]], size: int = 100) -> dict[int, tuple[int, int, int, bytes]]:
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            string = data[i:i + size]
            if string in seen:
                gone[i:i + size] = True
            seen.add(string)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def sample() -> list[tuple[int, str | None]]:
    rng = random.Random(21)
    say = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [say(rng.randint(60, 700)) for _ in range(10)]
    texts = [None, "", "x" * 99, "y" * 100, "z" * 350, "z" * 120, "ab" * 300, passages[0], passages[0], "\0" * 250]
    for _ in range(120):
        texts.append("".join(rng.choice(passages)[rng.randint(0, 40):] if rng.random() < .4 else say(rng.randint(1, 200))
                             for _ in range(rng.randint(1, 7))))
    ids = list(range(5, 5 + 3 * len(texts), 3))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def check(spark, docs):
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, starts int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.data)) for r in suffix_dedup.remove_repeats(frame).collect()}
    assert got == plain(docs)


def test_removed_bytes_equal_a_plain_search(spark):
    check(spark, sample())


def test_texts_are_compared_across_slices(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART", 400)
    monkeypatch.setattr(suffix_dedup, "RUN", 150)
    check(spark, sample())


def test_many_buckets_are_reached_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN", 5)
    check(spark, sample())


def test_loser_tree_merges_front_coded_runs():
    rng = np.random.default_rng(3)
    runs = []
    for n in (0, 1, 40, 7, 300):
        strings = rng.integers(97, 99, (n, 100), dtype=np.uint8)
        strings[:, :92] = 97
        runs.append(np.sort(strings.view("S100").ravel()).view(np.uint8).reshape(-1, 100))
    places, merged, equal = [0] * 5, [], []
    for run, same in suffix_dedup.LoserTree([suffix_dedup.front_code(r) for r in runs]):
        merged.append(runs[run][places[run]].tobytes())
        equal.append(same)
        places[run] += 1
    assert merged == sorted(row.tobytes() for r in runs for row in r)
    assert equal == [False] + [a == b for a, b in zip(merged, merged[1:])]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_ids(spark):
    one, other = ("".join(chr(97 + k * step % 26) + str(k) for k in range(200)) for step in (3, 7))
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(
        [(1, one), (1, one), (2, other), (2, one), (None, one)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [
        (0, 0), (1, 0), (1, 0), (2, 0), (2, len(one))]


def test_digests_of_a_stored_table(spark, tmp_path):
    docs = sample()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in suffix_dedup.suffix_digests(spark, str(tmp_path)).collect()}
    assert got == {d: (*counts, hashlib.sha256(kept).hexdigest()) for d, (*counts, kept) in plain(docs).items()}
