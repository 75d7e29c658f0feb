"""Toxic passages in texts, tagged by a linear-chain conditional random field.

Every word of a sentence is toxic or not; the field weighs the word itself, how it begins (for
insults with changing endings) and whether the word before it was toxic. Forward-backward marginals give each word's probability, together
they give the document's score, and likely words give the offending spans.

Training data is labelled by document. Words are labelled from that first: the word that marks
toxic documents best is taken, the documents it explains count for less from then on, and so
on, which leaves words out that merely stand beside insults. The same goes for beginnings of words.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mix, text_bytes, text_slices, word_hashes, word_spans
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

FEATURE_BITS = 22
STRETCH = 64        # words of a sentence worked through one by one; longer ones are joined from such pieces
TRAINING_ROWS = 1000  # of each label, at most
BEGINNINGS = (5, 6, 7)  # bytes at the start of longer words that count as features too
# letters to lower case, sentence ends to line breaks, other ASCII punctuation to spaces
LETTERS = bytes(10 if c in b".!?\n" else c + 32 if 65 <= c < 91 else c if chr(c).isalnum() or c > 127 else 32
                for c in range(256))


class Words(NamedTuple):
    """Words of a slice: a row of features each (0: none), the start of each chain, and per word
    its row and byte span."""

    features: np.ndarray
    chains: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tagged_words(texts: pa.Array) -> Iterator[Words]:
    for data, begins, rows, _, offsets in text_slices(t.translate(LETTERS) for t in text_bytes(texts)):
        starts, ends = word_spans(data)
        if not len(starts):
            continue
        part = np.searchsorted(begins, starts, "right") - 1
        sentence = np.searchsorted(np.flatnonzero(data == 10), starts)
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
        features = np.zeros((len(starts), 1 + len(BEGINNINGS)), np.int32)
        for k, size in enumerate((0, *BEGINNINGS)):
            at = np.flatnonzero(ends - starts > size)
            hashes = word_hashes(data, starts[at], starts[at] + size if size else ends[at])
            features[at, k] = mix(hashes + np.uint64(k)) >> np.uint64(64 - FEATURE_BITS)
        shift = offsets[part] - begins[part]
        yield Words(features, first, rows[part], starts + shift, ends + shift)


class Field(NamedTuple):
    """Weight of each feature, log weights of steps between the two states (clean 0, toxic 1),
    the weight that all words share, and the line that turns a document's number of toxic words
    into log odds."""

    weights: np.ndarray
    steps: np.ndarray
    shared: float
    line: tuple[float, float] = (0.0, 1.0)


def word_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights[features[:, k]] for k in range(features.shape[1])).astype(float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def odds_along(scores: np.ndarray, chains: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log odds of every word from its own score and all words before it in its chain.

    All chains are worked through side by side. Long ones are cut into stretches: how each
    stretch turns the odds before it into those at its end is found first, so that every stretch
    then starts from the odds that the words before it give.
    """
    (s00, s01), (s10, s11) = steps
    after = lambda odds, m00, m01, m10, m11: np.logaddexp(m01, m11 + odds) - np.logaddexp(m00, m10 + odds)
    sizes = np.diff(np.append(chains, len(scores)))
    count = -(-sizes // STRETCH)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    heads = np.repeat(chains, count) + nth * STRETCH
    lengths = np.minimum(np.repeat(sizes, count) - nth * STRETCH, STRETCH)
    out = scores.copy()

    def walk(some: np.ndarray) -> None:
        some = some[np.argsort(-lengths[some], kind="stable")]
        for k in range(1, lengths[some].max(initial=0)):
            at = heads[some[:np.searchsorted(-lengths[some], -k, "left")]] + k
            out[at] += after(out[at - 1], s00, s01, s10, s11)

    walk(np.flatnonzero(nth == 0))
    later = np.flatnonzero(nth > 0)
    if len(later):
        at = heads[later]
        through = [np.full(len(at), s00), scores[at] + s01, np.full(len(at), s10), scores[at] + s11]
        for k in range(1, STRETCH):
            own = scores[np.minimum(at + k, len(scores) - 1)]  # behind a chain's end nothing reads the result
            through = [f(through[i], through[i + 1]) for i in (0, 2) for f in (
                lambda clean, toxic: np.logaddexp(clean + s00, toxic + s10),
                lambda clean, toxic: own + np.logaddexp(clean + s01, toxic + s11))]
        before = np.zeros(len(heads))
        place = np.searchsorted(later, np.arange(len(heads)))
        order = np.argsort(nth[later], kind="stable")
        for some in np.split(later[order], np.flatnonzero(np.diff(nth[later][order])) + 1):
            second = nth[some[0]] == 1
            before[some] = out[heads[some] - 1] if second else after(
                before[some - 1], *(m[place[some - 1]] for m in through))
        out[at] += after(before[later], s00, s01, s10, s11)
        walk(later)
    return out


def messages(scores: np.ndarray, chains: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every word, all chains side by side."""
    ends = np.append(chains, len(scores))[1:]
    backward = odds_along(scores[::-1], (len(scores) - ends)[::-1], steps.T)[::-1] - scores
    return odds_along(scores, chains, steps), backward


def label_features(docs: np.ndarray, features: np.ndarray, toxic: np.ndarray, discount: float = 0.3,
                precision: float = 0.9, error: float = 0.01) -> np.ndarray:
    """Features that mark toxic documents, found one after the other.

    ``docs`` has the document of each word, ``features`` a row of features (numbered from 0)
    for each, and ``toxic`` the documents' label. A feature qualifies if it is in toxic documents so much
    more often that chance gives no such feature at all, up to a probability of ``error``.
    """
    size = features.max(initial=0) + 1
    doc, feature = np.divmod(
        np.unique(np.concatenate([np.unique(docs * size + column) for column in features.T])), size)
    bad, good = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    hits, seen = np.bincount(feature, toxic[doc], size), np.bincount(feature, minlength=size)
    share, usual = hits / np.maximum(seen, 1), bad / (bad + good)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = seen * (np.nan_to_num(share * np.log(share / usual))
                           + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - usual))))
    able = (surprise > np.log(size / error)) & (hits / bad >= precision * (hits / bad + (seen - hits) / good))
    weight, found = toxic.astype(float), []
    while True:
        left = np.where(able, np.bincount(feature, weight[doc], size), 0)
        best = int(left.argmax())
        if left[best] < 1:
            return np.array(found, np.int64)
        found.append(best)
        able[best] = False
        weight[doc[feature == best]] *= discount


def train(features: np.ndarray, chains: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 1.0,
          decay: float = 1e-6) -> Field:
    """Maximum-likelihood weights by full-batch adaptive gradient steps. Every word's weight is
    its own part and one that all words share, which a word unseen in training gets alone."""
    inner = np.ones(len(features), bool)
    inner[chains] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    shared, weights, steps = -5.0, np.zeros(features.max() + 1), np.zeros((2, 2))
    sums, step_sums, shared_sum = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8), 1e-8
    for _ in range(rounds):
        scores = shared + word_scores(weights, features)
        forward, backward = messages(scores, chains, steps)
        slope = labels - sigmoid(forward + backward)
        shared_slope = slope.sum()
        slope = sum(np.bincount(column, slope, len(weights)) for column in features.T) - decay * weights
        slope[0] = 0
        before, behind = forward[inner - 1], (scores + backward)[inner]
        joint = np.stack([np.zeros(len(inner)), behind, before, before + behind]) + steps.reshape(4, 1)
        joint = np.exp(joint - joint.max(0))
        step_slope = seen - (joint / joint.sum(0)).sum(1).reshape(2, 2)
        sums += slope ** 2
        step_sums += step_slope ** 2
        weights += rate * slope / np.sqrt(sums)
        steps += rate * step_slope / np.sqrt(step_sums)
        shared_sum += shared_slope ** 2
        shared += rate * shared_slope / np.sqrt(shared_sum)
    return Field(weights, steps, float(shared))


def fit_line(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` by Newton's method, slightly regularised."""
    both, w = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(rounds):
        p = sigmoid(both @ w)
        curve = (both * (p * (1 - p))[:, None]).T @ both + 0.1 * np.eye(2)
        w += np.linalg.solve(curve, both.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def evidence(field: Field, words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every word, and per row their squares' sum: about the number of toxic
    words, to which the many barely suspicious words of a long text add next to nothing."""
    forward, backward = messages(field.shared + word_scores(field.weights, words.features), words.chains, field.steps)
    p = sigmoid(forward + backward)
    return p, np.bincount(words.rows, p * p, rows)


def fit(labelled: DataFrame, rows_per_label: int = TRAINING_ROWS) -> Field:
    """Train on ``labelled`` (``doc_id, text, toxic``).

    At most ``rows_per_label`` documents of each label are used, picked by a hash of their id;
    that bounds what reaches the driver. Rows with a null label or id are ignored; without
    toxic documents every score is near 0.
    """
    labelled = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic", "text")
    picked = [labelled.where(F.col("toxic") == k).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(rows_per_label) for k in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for words in tagged_words(batch["text"]):
                heads = np.zeros(len(words.features), np.int8)
                heads[words.chains] = 1
                cuts = np.flatnonzero(np.diff(words.rows, prepend=-1))
                rows = words.rows[cuts]
                offsets = pa.array(np.append(cuts, len(heads)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(toxic[rows].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets.to_numpy() * words.features.shape[1]),
                                              pa.array(words.features.ravel())),
                     pa.ListArray.from_arrays(offsets, pa.array(heads))], ["doc_id", "toxic", "features", "heads"])

    sample = labelled.join(picked[0].union(picked[1]), "doc_id", "left_semi").withColumn(
        "doc_id", F.col("doc_id").cast("long"))
    got = sample.mapInArrow(run, "doc_id long, toxic int, features array<int>, heads array<byte>").toArrow()
    got = got.sort_by("doc_id").combine_chunks()
    if not len(got):
        return Field(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), -10.0, (-5.0, 0.0))
    features = np.concatenate([x.values.to_numpy() for x in got["features"]]).reshape(-1, 1 + len(BEGINNINGS))
    chains = np.flatnonzero(np.concatenate([x.values.to_numpy() for x in got["heads"]]))
    names, doc = np.unique(np.repeat(got["doc_id"].to_numpy(), [len(x) for x in got["heads"]]), return_inverse=True)
    toxic = np.zeros(len(names), bool)
    toxic[np.searchsorted(names, got["doc_id"].to_numpy())] = got["toxic"].to_numpy() == 1
    known = np.union1d(0, features)
    features = np.stack([np.searchsorted(known, column).astype(np.int32) for column in features.T], 1)
    found = label_features(doc, features, toxic)
    marked = np.isin(features, found[found > 0]).any(1) & toxic[doc]
    field = train(features, chains, marked.astype(np.int64))
    count = evidence(field, Words(features, chains, doc, doc, doc), len(names))[1]
    weights = np.zeros(1 << FEATURE_BITS)
    weights[known] = field.weights
    return field._replace(weights=weights, line=fit_line(np.log(count + 1e-3), toxic.astype(float)))


def score(docs: DataFrame, field: Field, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``spans``,
    the byte offsets ``start, end`` of toxic passages in the UTF-8 text.

    Only ``text`` is looked at. A sentence is tagged as a whole; only where a text of several
    megabytes is read in parts may one be cut. Null and blank texts get the score of a text without toxic
    words; columns of those three names are replaced.
    """
    docs = docs.drop("score", "predicted", "spans")
    field = field._replace(weights=field.weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for words in tagged_words(batch["text"]):
                p, found = evidence(field, words, len(batch))
                count += found
                at = np.flatnonzero(p >= 0.5)
                new = np.append(True, (np.diff(at) > 1) | (np.diff(words.rows[at]) > 0))[:len(at)]
                for first, last in zip(at[new], at[np.append(new[1:], True)[:len(at)]]):
                    spans[words.rows[first]].append({"start": int(words.starts[first]), "end": int(words.ends[last])})
            scores = sigmoid(field.line[0] + field.line[1] * np.log(count + 1e-3))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*batch.schema.names, "score", "predicted", "spans"])

    empty = docs.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"),
                        F.expr("cast(null as array<struct<start: bigint, end: bigint>>)").alias("spans"))
    return docs.mapInArrow(run, empty.schema)


def is_held_out(doc_id: str = "doc_id"):
    """Documents that training leaves for testing: those whose CRC-32 of the id is 1 modulo 3."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Field:
    """Train on the labelled ``docs`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return fit(docs.select("doc_id", "text").where(~is_held_out()).join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_labels(spark, docs, tables_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans")
