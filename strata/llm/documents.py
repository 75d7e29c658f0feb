"""Numbers that tell documents apart, also where ids repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable


def number_documents(docs: DataFrame, number: str = "_doc") -> tuple[DataFrame, bool]:
    """``docs`` (``doc_id, text``) with a ``number`` in the order of doc_id, and whether ids repeat.

    Usually the number is the doc_id. If ids repeat, equal rows share a number, and different
    texts under one id get numbers of their own. Rows without a doc_id have none.
    """
    docs = docs.withColumn(number, F.col("doc_id").cast("long"))
    if not docs.where(F.col(number).isNotNull()).groupBy(number).count().where("count > 1").limit(1).count():
        return docs, False
    docs = docs.drop(number).withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    order = docs.where("doc_id is not null").select("doc_id", "_digest").distinct().orderBy("doc_id", "_digest")
    numbers = StoredTable(order.withColumn(number, F.monotonically_increasing_id())).rows
    return docs.join(numbers, ["doc_id", "_digest"], "left").drop("_digest"), True
