"""From raw documents to token ids, in stages.

Each stage takes ``(spark, docs, sf_dir)``, works on every document its predecessor kept, and
returns a DataFrame that is stored before the next stage reads it. All stages but the last
return the columns of ``documents``. ``sf_dir`` is the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, simhash, toxicity, window_dedup
from strata.llm.documents import number_documents
from strata.operators.lineage import StoredTable
from strata.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity field, trained on ``labels``, does not reject."""
    scored = toxicity.score(docs, toxicity.fit_on_labels(spark, docs, sf_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies, and every document
    without an id. Different texts under one id are documents of their own."""
    numbered, ids_repeat = number_documents(docs)
    groups = simhash.near_duplicates(numbered.select(F.col("_doc").alias("doc_id"), "text").where("doc_id is not null"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_doc"))
    first = numbered.join(kept, "_doc", "left_semi")
    first = first.dropDuplicates(["_doc"]) if ids_repeat else first
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    kept = window_dedup.remove_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a ``benchmark`` item."""
    found = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("size(leaks) = 0").select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ids and their number for every document that is left."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        stored = StoredTable(stage(spark, docs, sf_dir))
        if before:
            before.drop()
        docs, before = stored.rows, stored
    return docs
