"""Leaks against a plain comparison of every alignment of documents and benchmark items."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from strata.llm import decontaminate


def plain(text: str | None, item: str | None) -> bool:
    a, b = (re.sub(r"[^\w]", " ", t or "").lower().split() for t in (text, item))
    for shift in range(-len(b), len(a)):
        equal = [i for i in range(len(b)) if 0 <= i + shift < len(a) and a[i + shift] == b[i]]
        run: list[int] = []
        for i in [*equal, 10**9]:
            if run and i - run[-1] > 3:
                if run[-1] - run[0] + 1 >= 13 and len(run) >= .8 * (run[-1] - run[0] + 1):
                    return True
                run = []
            run.append(i)
    return False


@pytest.mark.parametrize("block", [250_000, 40])
def test_leaks_equal_a_comparison_of_all_alignments(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    rng = random.Random(2)
    say = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(say(rng.randint(5, 50)))) for i in range(20)] + [(90, None), (91, ""), (3, "short one")]
    texts: list[str | None] = [None, "", " .,! "]
    for _ in range(120):
        passage = rng.choice(items[:20])[1].split()
        passage = passage[rng.randint(0, 5):]
        for k in range(0, len(passage), rng.choice([7, 9, 12, 99])):  # made-up edits: replaced words
            passage[k] = "other"
        texts.append(", ".join(say(rng.randint(0, 30)) + [w.upper() for w in passage] + say(rng.randint(0, 30))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    got = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r.doc_id: sorted({x.item_id for x in r.leaks}) for r in got}
    assert found == {i: sorted({n for n, item in items if plain(t, item)}) for i, t in enumerate(texts)}


def test_every_passage_with_few_replaced_words_holds_a_seed():
    masks = [int(mask, 2) for mask in decontaminate.MASKS]
    kept = (1 << decontaminate.SPAN) - 1
    fewest = {0: 0}  # replaced words in texts that hold no seed yet, by which of their last words are equal
    for n in range(1, 200):
        longer: dict[int, int] = {}
        for last, replaced in fewest.items():
            for equal in (0, 1):
                now = (last << 1 | equal) & kept
                if not any(now & mask == mask for mask in masks):
                    longer[now] = min(longer.get(now, n), replaced + 1 - equal)
        fewest = longer
        assert n < 13 or min(fewest.values()) > n // 5, n


def test_passages_with_words_replaced_anywhere_inside():
    rng = random.Random(4)
    items, texts, begins = [], [], [0]
    for i in range(3000):
        item = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(13, 45))]
        size = rng.randint(13, min(len(item), 25))
        at = rng.randint(0, len(item) - size)
        passage = item[at:at + size]
        for k in rng.sample(range(1, size - 1), size // 5):  # made-up edits: replaced words
            passage[k] = "other"
        # a word that agrees by chance lies just outside the passage
        texts.append(["x", item[at - 3] if at > 2 else "x", "x", "x", *passage, "x", "x", *item[at + size + 2:][:1], "x"])
        items.append((i, " ".join(item)))
        begins.append(begins[-1] + len(texts[-1]))
    data = np.frombuffer(" ".join(w for t in texts for w in t).encode(), np.uint8)
    words = decontaminate.word_hashes(data, *decontaminate.word_spans(data))
    found = list(decontaminate.find(words, np.array(begins), decontaminate.prepare(items), 13, .8))
    assert {(t, item) for t, item, *_ in found} == {(i, i) for i in range(3000)}
    assert all(end - start >= 13 and equal >= .8 * (end - start) for _, _, start, end, equal in found)


def test_overlaps_equal_a_search_of_all_parts():
    rng = random.Random(5)
    for _ in range(2000):
        share = rng.choice([.6, .75, .9])
        equal = [i for i in range(rng.randint(0, 45)) if rng.random() < share]
        sizes = [b - a + 1 for i, a in enumerate(equal) for j, b in enumerate(equal[i:], i)
                 if b - a >= 12 and 5 * (j - i + 1) >= 4 * (b - a + 1)]
        found = list(decontaminate.overlaps(np.array(equal, int), 13, .8))
        assert [end - start for start, end, _ in found[:1]] == sorted(sizes)[-1:]
        assert all(n == sum(start <= i < end for i in equal) for start, end, n in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).collect()[0].leaks == []
    assert decontaminate.find_leaks(docs.limit(0), items.union(docs)).collect() == []


def test_a_very_long_text_of_repeated_words(spark):
    texts = ["0 " * 1_000_000, "a b " * 3000 + "c", "0 " * 12, "b a " * 7]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "0 " * 300), (2, "a b " * 40)], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in decontaminate.find_leaks(docs, items).collect()}
    assert [{x.item_id for x in got[k]} for k in range(4)] == [{1}, {2}, set(), {2}]
    for k, size in ((0, 300), (1, 80)):
        spans = [(x.start, x.end) for x in got[k]]
        assert (0, size) in spans and all(a < b <= c < d for (a, b), (c, d) in zip(spans, spans[1:]))


def test_alignments_equal_a_search_of_all_pairs():
    rng = random.Random(9)
    texts = [rng.choices("ab", [5, 1], k=rng.randint(0, 60)) + ["x"] for _ in range(40)]  # made-up repetitive texts
    hashed = {w: h for w, h in zip("abx", words_of("a b x").tolist())}
    items = decontaminate.prepare([(k, " ".join(rng.choices("ab", [5, 1], k=30))) for k in range(8)])
    words = np.array([hashed[w] for t in texts for w in t], np.uint64)
    begins = np.cumsum([0] + [len(t) for t in texts])
    for mask in decontaminate.MASKS:
        s, every = decontaminate.seeds(words, mask), set()
        for q, first in enumerate(items.begins[:-1]):
            for p, h in enumerate(decontaminate.seeds(items.words[first:items.begins[q + 1]], mask)):
                every |= {(int(np.searchsorted(begins, at, "right")), q, int(at - first - p)) for at in np.flatnonzero(s == h)}
        at, place = decontaminate.shared_seeds(words, begins, mask, items)
        item = np.searchsorted(items.begins, place, "right") - 1
        assert set(zip(np.searchsorted(begins, at, "right").tolist(), item.tolist(), (at - place).tolist())) == every


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return decontaminate.word_hashes(data, *decontaminate.word_spans(data))
