"""Language identification by sparse multinomial logistic regression.

Features are character n-grams (one to three characters of lower-cased words), hashed, weighted
by TF-IDF and scaled to length one. Weights are learned online by follow-the-regularised-leader
with an elastic-net penalty, which leaves most of them at zero. A temperature, fitted on
documents kept out of training, turns scores into honest probabilities.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import LETTER, character_classes
from strata.llm.words import mix
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

FEATURE_BITS = 15
TRAINING_ROWS = 4000
ROWS_PER_LANGUAGE = 500
PART = 1 << 20  # characters counted at once


def counts(text: str | None, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram features of a text and how often each occurs; none if it has no letters."""
    total = np.zeros(1 << FEATURE_BITS, np.int64)
    text = (text or "").lower()
    for at in range(0, len(text), PART):
        points = np.frombuffer(text[at:at + PART + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(classes[points] == LETTER, points, 32).astype(np.uint64)
        if not (letters != 32).any():
            continue
        gram = np.zeros(len(letters), np.uint64)
        for size in (1, 2, 3):
            gram = gram[:len(letters) - size + 1] << np.uint64(21) | letters[size - 1:]
            used = gram[(letters[:len(gram)] != 32) | (letters[size - 1:] != 32)][:PART]
            total += np.bincount((mix(used + np.uint64(size)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64),
                                 minlength=len(total))
    found = np.flatnonzero(total)
    return found.astype(np.int32), total[found]


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def tfidf(number: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(number) * idf
    return x / max(np.linalg.norm(x), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], kinds: int, rounds: int = 3, alpha: float = 1.0,
         beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights per feature and class from rows of features, values and class."""
    z, n = np.zeros((2, 1 << FEATURE_BITS, kinds))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    for _ in range(rounds):
        for at, x, kind in rows:
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[kind] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(z, n)


def training_sample(labelled: DataFrame, rows: int, rows_per_language: int) -> DataFrame:
    """About ``rows`` of ``labelled``, picked by a hash of their id, but of every language at least
    about ``rows_per_language``, or all it has."""
    sizes = labelled.groupBy("lang").agg(F.count_distinct("doc_id").alias("n")).collect()
    total = sum(r.n for r in sizes)
    shares = labelled.sparkSession.createDataFrame(
        [(r.lang, max(rows / total, rows_per_language / r.n)) for r in sizes], "lang string, share double")
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5  # evenly spread from 0 to 1
    return labelled.join(F.broadcast(shares), "lang").where(place <= F.col("share")).select(labelled.columns)


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Train on ``labelled`` (``doc_id, text, lang``); rows with a null lang or id are ignored.

    Document frequencies cover all rows. Weights are learned from a ``training_sample``, which
    holds every language however rare, and the temperature from every tenth row of it,
    which is not learned from unless its language has no other.
    """
    labelled = labelled.where("lang is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", "lang")
    table = character_classes()

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = np.frombuffer(table, np.uint8), np.zeros((1 << FEATURE_BITS) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[counts(text.as_py(), classes)[0]] += 1
                total[-1] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["feature", "n"])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.frombuffer(table, np.uint8)
        for batch in batches:
            found = [counts(t.as_py(), classes) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array([f for f, _ in found], pa.list_(pa.int32())),
                 pa.array([n for _, n in found], pa.list_(pa.int64()))], ["doc_id", "lang", "features", "counts"])

    seen = labelled.select("text").mapInArrow(count_documents, "feature long, n long")
    frequency = np.zeros((1 << FEATURE_BITS) + 1)
    for feature, n in seen.groupBy("feature").agg(F.sum("n")).toPandas().itertuples(index=False):
        frequency[feature] = n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    sample = training_sample(labelled, rows, rows_per_language).mapInArrow(
        featurise, "doc_id long, lang string, features array<int>, counts array<long>").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    known = [(f.values.to_numpy(), tfidf(n.values.to_numpy(), idf[f.values.to_numpy()]), languages.index(lang.as_py()))
            for f, n, lang in zip(sample["features"], sample["counts"], sample["lang"]) if len(f)]
    known = [known[i] for i in np.random.default_rng(1).permutation(len(known))]
    learned = {kind for i, (_, _, kind) in enumerate(known) if i % 10}
    weights = ftrl([r for i, r in enumerate(known) if i % 10 or r[2] not in learned], max(1, len(languages)))
    scores = np.array([x @ weights[at] for at, x, _ in known[::10]]).reshape(-1, max(1, len(languages)))
    truth = np.array([kind for _, _, kind in known[::10]], int)
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in grid]
    return Model(languages, idf, weights, float(grid[int(np.argmin(loss))]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, replacing columns of those
    names. Texts that are null or hold no letters are ``und`` with score 0, as is every text
    when the model has seen no language."""
    docs = docs.drop("lang_pred", "score")
    table = character_classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.frombuffer(table, np.uint8)
        for batch in batches:
            languages, scores = [], []
            for text in batch["text"]:
                at, number = counts(text.as_py(), classes)
                if len(at) and model.languages:
                    p = softmax(tfidf(number, model.idf[at]) @ model.weights[at] / model.temperature)
                    languages.append(model.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    languages.append("und")
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them: those whose CRC-32
    of the id is not 2 modulo 4."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.drop("lang"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
