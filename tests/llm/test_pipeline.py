"""Stages of corpus preparation on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from strata.llm import bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(d, t, "en", None, len(t or "")) for d, t in rows], DOCS)


@pytest.fixture
def folder(spark, tmp_path):
    """Labels and benchmark items for documents made up here."""
    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, words("question", 20)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    rng = random.Random(3)
    rows = [(700, None), (701, ""), (None, words("calm", 9))]
    for i in range(600):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 80))]
        text += ["Zark!", "grumaa"] if i % 5 == 0 else []  # made-up insults
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= {700, 701, None, *(i for i in range(600) if i % 5)}
    assert len([i for i in range(0, 600, 5) if i in ids]) <= 3


def test_repeated_passages_are_cut_from_later_documents(spark, folder):
    passage = words("shared", 30)
    docs = table(spark, [(1, f"first {passage}"), (2, f"before {passage} after"), (3, None), (None, passage)])
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert got == {1: (f"first {passage}", len(passage) + 6), 2: ("before  after", 13), 3: (None, None),
                   None: (passage, len(passage))}


def test_documents_with_benchmark_passages_go(spark, folder):
    leak = words("question", 20)
    docs = table(spark, [(1, f"see {leak} there"), (2, words("answer", 50)), (3, None), (4, "question1 question2")])
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_token_ids_give_back_the_texts(spark, folder):
    texts = {1: "naïve text\n", 2: None, 3: ""}
    rows = bpe.decode(corpus_pipeline.to_token_ids(spark, table(spark, texts.items()), folder)).collect()
    assert {r.doc_id: bytes(r.data).decode() for r in rows} == {d: t or "" for d, t in texts.items()}
    assert all(r.n_tokens == len(r.ids) for r in rows)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).collect() == []


def test_documents_without_an_id_are_kept(spark):
    text = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"term{i}" for i in range(40))
    docs = spark.createDataFrame([(2, text), (1, text), (None, text), (None, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (0, text), (1, text)]


def test_different_texts_under_one_id_are_kept(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "term"))
    docs = spark.createDataFrame([(1, text), (1, other), (1, text), (2, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == sorted([(1, text), (1, other)])
