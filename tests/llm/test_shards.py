"""Training-order shards: the permutation, and a round trip through the written files."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from strata.llm import bpe, shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_every_number_has_its_own_slot(size):
    slots = shards.permute(np.arange(size), size, 5)
    assert sorted(slots) == list(range(size))
    if size > 100:
        assert (slots != shards.permute(np.arange(size), size, 6)).any()


def test_written_records_give_back_the_texts(spark, scratch):
    texts = [None, "", "short", "\n", "naïve\n" * 400] + [f"document {i} " * i for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    out = shards.write_shards(docs.repartition(3), scratch + "/out", length=32, shard_sequences=50)
    index = out.index.collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    ids = {r.doc_id: r.ids for r in bpe.encode(docs).collect()}
    found: dict[int, list] = {i: [] for i in ids}
    files = {s: glob.glob(f"{out.folder}/shard={s}/part-*") for s in {r.shard for r in index}}
    assert all(len(f) == 1 for f in files.values())
    for r in sorted(index, key=lambda r: (r.doc_id, r.part)):
        with open(files[r.shard][0], "rb") as file:
            found[r.doc_id] += shards.read_records(file.read(), r.place, 32)[0][:r.n_tokens].tolist()
    assert found == ids


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.write_shards(docs, scratch + "/out").index.collect() == []
