"""Ranked search: the documents whose terms fit each query best, in the manner of BM25.

A term counts for more the rarer it is, the more often the document holds it, and the shorter
the document is; the last is its normaliser, a whole number. Documents with equal normalisers
form a stratum. Within it a posting's worth depends on the term and its frequency alone, so
postings are grouped by both and each worth is computed once. The highest worth of every term
bounds what a query can reach in a stratum: strata are visited from the highest bounds on, and
a query skips those that can't change its best documents any more.

Texts are read once, for the numbers of the query terms in each. Those are spread by normaliser,
a very common one over several tasks, and every task keeps only its best documents per query.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import text_bytes
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k_per_group
from strata.session import ship_by_value
from strata.sources import read_table

ship_by_value(__name__)

BLOCK_BYTES = 4 << 20  # of query text searched for in one pass over the documents
PART = 4 << 20         # bytes of a long text split into terms together
SCORED = 1 << 21       # postings scored together
# letters to lower case, all other ASCII but digits to spaces
TERMS = bytes(c + 32 if 65 <= c < 91 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def term_counts(text: bytes) -> tuple[int, Counter]:
    """The number of terms in a text, and how often it holds each."""
    text, at, n, counts = text.translate(TERMS), 0, 0, Counter()
    while at < len(text):
        end = text.find(b" ", at + PART)
        terms = text[at:end if end >= 0 else len(text)].split()
        n, at = n + len(terms), end if end >= 0 else len(text)
        counts.update(terms)
    return n, counts


class Queries(NamedTuple):
    """Queries as runs of term numbers, one after the other, and where each begins."""

    ids: np.ndarray
    begins: np.ndarray
    terms: np.ndarray
    vocabulary: dict[bytes, int]


def prepare(rows: list[tuple[int, str | None]]) -> Queries:
    """Number the terms of some queries. Rows with one id are one query; those without terms
    are left out."""
    held: dict[int, set[bytes]] = {}
    for item, text in rows:
        held.setdefault(item, set()).update(term_counts((text or "").encode())[1])
    held = {item: terms for item, terms in sorted(held.items()) if terms}
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*held.values())))}
    sizes = [len(terms) for terms in held.values()]
    return Queries(np.array(list(held), np.int64), np.cumsum([0, *sizes])[:-1],
                   np.array([vocabulary[t] for terms in held.values() for t in sorted(terms)], np.int64), vocabulary)


def count_query_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tfs``: all terms of each text, and the numbers and frequencies of
    those in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in text_bytes(batch["text"]):
                n, counts = term_counts(text)
                known = counts.keys() & vocabulary.keys()
                sizes.append(n)
                terms.append(sorted(vocabulary[t] for t in known))
                names = sorted(known)  # terms are numbered in this order
                tfs.append([counts[t] for t in names])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tfs, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, tfs array<int>")


class Stratum(NamedTuple):
    """Documents of one normaliser: their ids, the postings of every term as places in them with
    their worth, where each term's postings begin and end, and the highest worth of each term."""

    docs: np.ndarray
    places: np.ndarray
    worth: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    highest: np.ndarray


def build_stratum(m: int, docs: np.ndarray, places: np.ndarray, terms: np.ndarray, tfs: np.ndarray,
                  weights: np.ndarray) -> Stratum:
    order = np.lexsort((tfs, terms))
    places, terms, tfs = places[order], terms[order], tfs[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(terms) != 0) | (np.diff(tfs) != 0)))
    worth = weights[terms[first]] * (1_000_000_000 * tfs[first] // (1000 * tfs[first] + 20 * m))
    every = np.arange(len(weights))
    begins, ends = np.searchsorted(terms, every), np.searchsorted(terms, every, "right")
    worth = np.repeat(worth, np.diff(np.append(first, len(terms))))
    highest = np.where(ends > begins, worth[ends - 1], 0)
    return Stratum(docs, places, worth, begins, ends, highest)


class Best:
    """The ``k`` best documents of every query so far, and the score that a new one must reach."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(queries, np.int64)
        self.found = np.zeros((3, 0), np.int64)  # query, score, document

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([query, score, doc])], 1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = np.maximum(last[1], 1)


def visit(stratum: Stratum, queries: Queries, bounds: np.ndarray, best: Best) -> None:
    """Score a stratum's documents for the queries whose bound there reaches their best."""
    sizes = np.diff(np.append(queries.begins, len(queries.terms)))
    open_ = np.flatnonzero(bounds >= best.least)
    held = np.add.reduceat((stratum.ends - stratum.begins)[queries.terms], queries.begins)[open_]
    width = len(stratum.docs)
    for some in np.split(open_, np.flatnonzero(np.diff(np.cumsum(held + width) // SCORED)) + 1):
        if not len(some):
            continue
        at = np.repeat(queries.begins[some] - np.cumsum(sizes[some]) + sizes[some], sizes[some]) + np.arange(
            sizes[some].sum())
        terms, row = queries.terms[at], np.repeat(np.arange(len(some)), sizes[some])
        count = stratum.ends[terms] - stratum.begins[terms]
        posting = np.repeat(stratum.begins[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(row, count) * width + stratum.places[posting]
        scores = np.bincount(cell, stratum.worth[posting], len(some) * width)  # whole numbers below 2^53
        scores = scores.astype(np.int64).reshape(len(some), width)
        query, place = np.nonzero(scores >= best.least[some, None])
        best.add(some[query], scores[query, place], stratum.docs[place])


def search_strata(counted: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """``item_id, doc_id, score``: per task the ``k`` best of the documents ``doc_id, m, terms,
    tfs`` for each query. Rows come in the order of the normaliser ``m``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k)
        for batch in batches:
            if not len(batch):
                continue
            m, docs = batch["m"].to_numpy(), batch["doc_id"].to_numpy()
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            ends = np.cumsum(sizes)
            terms, tfs = batch["terms"].flatten().to_numpy(), batch["tfs"].flatten().to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(m, prepend=-1)), len(m))
            strata = []
            for first, last in zip(cuts[:-1], cuts[1:]):
                here = slice(ends[first] - sizes[first], ends[last - 1])
                places = np.repeat(np.arange(last - first), sizes[first:last])
                strata.append(build_stratum(int(m[first]), docs[first:last], places, terms[here], tfs[here], weights))
            bounds = [np.add.reduceat(s.highest[queries.terms], queries.begins) for s in strata]
            for s in np.argsort([-int(b.sum()) for b in bounds], kind="stable"):
                visit(strata[s], queries, bounds[s], best)
        query, score, doc = best.found
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(doc), pa.array(score)],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``):
    ``item_id, rank, doc_id, score`` with scores above 0, equal ones by ascending doc_id.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. Null
    and empty texts have no terms. Items without terms, or whose terms no document holds, have
    no rows. Items that repeat an item_id are one query with the terms of all; documents that
    repeat a doc_id are ranked each by itself. Documents without a doc_id count in the statistics
    but aren't listed, and items without an item_id are ignored. Items are searched for in blocks
    of about ``BLOCK_BYTES`` of text, so what is sent to the tasks is bounded.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, -(-size // BLOCK_BYTES)), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        found.append(_search_block(docs, prepare([tuple(r) for r in rows]), k))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    best = top_k_per_group(out, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    if not len(queries.ids):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    counted = StoredTable(count_query_terms(docs, queries.vocabulary)).rows.where("n > 0")
    total, length = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    normaliser = F.expr(f"50 + (50 * n * {total}L) div {length or 1}L").alias("m")
    strata = counted.where("doc_id is not null and size(terms) > 0").select("doc_id", normaliser, "terms", "tfs")
    strata = strata.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    return search_strata(strata, queries, weights, k)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
