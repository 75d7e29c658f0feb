"""Embedding groups against the full matrix of cosines."""

from __future__ import annotations

import numpy as np

from strata.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


def test_groups_equal_the_full_cosine_matrix(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres, np.repeat(centres[:20], 8, 0) + rng.normal(size=(160, 16)) * .35,
                              np.repeat(centres[:1], 150, 0) + rng.normal(size=(150, 16)) * .1, centres[:5]]).astype("f4")
    rows = [(3 * i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(10_000 + i, v, 0, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= .9
    reach = np.arange(len(vectors))
    while (reach != (new := np.array([reach[row].min() for row in linked]))).any():
        reach = new
    assert [got[3 * i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert [got[3 * i].component_id for i in range(len(vectors))] == (3 * reach).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[10_000 + i].n_links == 0 and got[10_000 + i].kept for i in range(len(odd)))


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
