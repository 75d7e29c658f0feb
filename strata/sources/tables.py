"""Declared schemas of the domain tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(
        ("imdb_id", _S), ("title", _S), ("year", _I), ("rating", _D),
        ("genres", _ARR), ("actors", _ARR), ("scraped_at", _TS),
    ),
    "text_lines": _schema(("line_id", _L), ("value", _S)),
    "ngrams": _schema(("ngram", _S), ("year", _I), ("match_count", _L), ("volume_count", _L)),
    "businesses": _schema(
        ("business_id", _S), ("name", _S), ("city", _S), ("state", _S),
        ("neighborhoods", _ARR), ("categories", _ARR), ("review_count", _L),
        ("stars", _D), ("is_open", _I), ("updated_at", _TS),
    ),
    "reviews": _schema(
        ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _I),
        ("date", _TS), ("text", _S), ("useful", _I),
    ),
    "plays": _schema(
        ("GameID", _L), ("Date", _TS), ("qtr", _I), ("down", _I), ("posteam", _S),
        ("DefensiveTeam", _S), ("PlayType", _S), ("YardsGained", _L), ("Passer", _S),
        ("PassOutcome", _S), ("Rusher", _S), ("Touchdown", _I), ("PenalizedTeam", _S),
        ("PenalizedPlayer", _S), ("desc", _S),
    ),
    "posts": _schema(
        ("post_id", _S), ("pagename", _S), ("created_time", _TS), ("message", _S),
        ("reactions", _S), ("shares", _L),
    ),
    "comment_pages": _schema(("page_id", _L), ("post_id", _S), ("fetched_at", _TS), ("payload", _S)),
    "judgments": _schema(
        ("assignment_id", _S), ("hit_id", _S), ("worker_id", _S), ("pagename", _S),
        ("post_id", _S), ("comment_id", _S), ("answer", _S), ("accept_time", _TS),
        ("submit_time", _TS), ("work_time_s", _I),
    ),
    "web_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("status", _I), ("html", _S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    A declared schema keeps jobs independent of what a writer happened to infer and lets the
    scan prune columns and push filters down.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
