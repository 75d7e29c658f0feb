"""SimHash groups against a plain comparison of every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from strata.llm import simhash

DOCS = "doc_id long, text string, lang string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_a_full_comparison(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "eps", "zeta", "eta", "theta", "ÎOTA", "kappa"]
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "a b c"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    docs = [(3 * i + 1, t, "en", "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    prints = {d: plain_fingerprint(t) for d, t, _, _ in docs}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == plain_groups(prints)
    assert all(len(r.fingerprint) == 16 for r in got.values())


def test_tree_finds_every_near_pair(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 150, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 8, 2), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()]))
    rows = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fp long, rep long")
    links = simhash.near_links(rows, leaf_size=40, sample_size=300).collect()
    want = plain_groups({i: int(p) for i, p in enumerate(prints)})
    got = {i: i for i in want}
    for _ in range(len(prints)):
        before = dict(got)
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
        if got == before:
            break
    assert got == want


@pytest.mark.parametrize("rows", [[], [(7, "a b c d", None, None), (7, "a b c d", None, None)]])
def test_empty_tables_and_repeated_rows(spark, rows):
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.component_id for r in got] == [r[0] for r in rows]
