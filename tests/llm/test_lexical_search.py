"""Ranked search against scores computed document by document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from strata.llm import lexical_search
from strata.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(A_TO_Z))


def plain_search(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            if c and doc is not None:
                m = 50 + 50 * c.total() * n_docs // length
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
                if score > 0:
                    scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def check(spark, docs, items, k):
    got = search(spark.createDataFrame(docs, "doc_id long, text string"),
                 spark.createDataFrame(items, "item_id long, text string"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, k)


def texts(rng: random.Random, n: int) -> list[str]:
    words = [f"w{k}" for k in range(40)] + ["É", "é", "Été", "x_y", "7"]
    return [" ".join(rng.choices(words, [1 / (k + 1) for k in range(45)], k=rng.choice([1, 3, 3, 20, 200]))) for _ in range(n)]


def test_equals_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(k * 3 % 1000, text) for k, text in enumerate(texts(rng, 300))]
    docs += [(2000 + k, "w30 w31 W30!") for k in range(80)]  # more ties than places
    docs += [(5000, None), (5001, ""), (5002, "\x00 -- \x7f"), (None, "w1 w30"), (5003, "w9 " * 50_000 + "w39")]
    items = [(k, text) for k, text in enumerate(texts(rng, 40))] + [(90, "w30"), (91, None), (92, ""), (93, "unheard of"), (94, "ÉTÉ w39")]
    check(spark, docs, items, 50)
    monkeypatch.setattr(lexical_search, "SCORED", 100)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(lexical_search, "PART", 16)
    check(spark, docs, items, 3)


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "c", "x")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "c")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, 2), (2, 1), (3, 1)]
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
