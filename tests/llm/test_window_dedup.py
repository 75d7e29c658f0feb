"""Removed windows against a plain search through dictionaries of word tuples."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from strata.llm import exchange, window_dedup, words

DOCS = "doc_id long, text string, n_words string, source string"


def plain(docs: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    split = {d: [w.decode() for w in (t or "").encode().split()] for d, t in docs}
    first: dict[tuple, int] = {}
    for d in sorted(split):
        for i in range(len(split[d]) - size + 1):
            first.setdefault(tuple(split[d][i:i + size]), d)
    out = {}
    for d, w in split.items():
        gone = {k for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < d for k in range(i, i + size)}
        out[d] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    return out


def sample() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    passages = [" ".join(f"w{rng.randrange(400)}é" for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = [None, "", " \n\t", "one two", "x " * 200, "x " * 90, " ".join(passages), passages[3], passages[3]]
    for _ in range(80):
        mixed = [rng.choice(passages) if rng.random() < .4 else " ".join(f"v{rng.randrange(10**6)}" for _ in range(20))
                 for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice([" ", "\n", "\t \r\n"]).join(mixed))
    ids = list(range(0, 7 * len(texts), 7))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def test_removed_words_equal_a_plain_search(spark):
    docs = sample()
    frame = spark.createDataFrame([(d, t, "kept", "s") for d, t in docs], DOCS).repartition(5)
    rows = window_dedup.remove_repeats(frame).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in rows}
    assert got == plain(docs, 13)
    assert {r.doc_id: r.text for r in rows}[docs[0][0]] is None
    assert {r.source for r in rows} == {"s"}


def test_long_texts_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(words, "PART", 300)
    text = sample()[6][1].encode()
    whole = words.run_hashes(words.word_hashes(*spans(text)), 13)
    seen = {}
    for data, _, _, firsts, _ in words.text_slices([text], 12):
        assert len(firsts) == 1
        for k, h in enumerate(words.run_hashes(words.word_hashes(*spans(data.tobytes())), 13)):
            seen[int(firsts[0]) + k] = h
    assert [seen[i] for i in range(len(whole))] == list(whole)


def spans(text: bytes):
    data = words.np.frombuffer(text, words.np.uint8)
    return data, *words.word_spans(data)


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(20)))
    assert window_dedup.remove_repeats(spark.createDataFrame([], DOCS)).collect() == []
    frame = spark.createDataFrame([(None, text, "", ""), (3, text, "", ""), (3, text, "", "")], DOCS)
    assert [r.n_removed for r in window_dedup.remove_repeats(frame).collect()] == [0, 0, 0]
    frame = frame.union(frame.where("doc_id is not null").withColumn("doc_id", F.lit(4).cast("long")))
    assert sorted(r.n_removed for r in window_dedup.remove_repeats(frame).collect()) == [0, 0, 0, 20, 20]


def test_a_table_with_less_text_than_a_window(spark):
    for n in range(1, 15):
        text = " ".join(map(str, range(n)))
        rows = window_dedup.remove_repeats(spark.createDataFrame([(1, text, "", "")], DOCS).coalesce(1)).collect()
        assert [(r.text, r.n_words, r.n_removed) for r in rows] == [(text, n, 0)]


def test_long_words_that_plain_polynomials_confuse(spark):
    letters = "ab"
    pattern = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = ("".join(letters[p ^ flip] for p in pattern) for flip in (0, 1))
    rest = " ".join(map(str, range(12)))
    rows = window_dedup.remove_repeats(spark.createDataFrame(
        [(1, f"{one} {rest}", "", ""), (2, f"{other} {rest}", "", ""), (3, f"{one} {rest}", "", "")], DOCS)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {1: 0, 2: 0, 3: 13}


def test_different_texts_under_one_id(spark):
    text, other = " ".join(map(str, range(20))), " ".join(map(str, range(100, 130)))
    rows = window_dedup.remove_repeats(spark.createDataFrame(
        [(1, text, "", ""), (2, text, "", ""), (2, other, "", "")], DOCS)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in rows) == [(1, 20, 0), (2, 20, 20), (2, 30, 0)]


def test_many_buckets_are_reached_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN", 3)
    assert exchange.passes(24) == [3, 3, 3]
    docs = sample()
    frame = spark.createDataFrame([(d, t, "kept", "s") for d, t in docs], DOCS).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split()))
           for r in window_dedup.remove_repeats(frame).collect()}
    assert got == plain(docs, 13)


def test_windows_that_share_a_hash_are_told_apart():
    array = window_dedup.np.array
    order, later = window_dedup.later_windows(
        array([7, 7, 7, 9], "uint64"), array([1, 2, 1, 1], "uint8"), array([5, 6, 8, 9]))
    assert order[later].tolist() == [2]


def test_digests_of_a_stored_table(spark, tmp_path):
    docs = sample()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in window_dedup.window_digests(spark, str(tmp_path)).collect()}
    assert got == {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in plain(docs, 13).items()}
