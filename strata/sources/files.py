"""Readers for the raw formats the jobs receive: JSON lines, plain text, TSV, CSV and
saved ``(year, value)`` result lines.

All readers take a declared schema where the format allows one: schema inference costs a
full pass over the input and changes with the data.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import is_json_object
from strata.operators.lineage import StoredTable


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None,
               mode: str = "FAILFAST", timestamp_format: str | None = None) -> DataFrame:
    """One JSON object per line. A missing key reads as null. ``timestamp_format`` is the
    pattern of timestamp fields without zone (Spark's default reads ISO-8601)."""
    reader = spark.read.option("mode", mode)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


@contextmanager
def scan_jsonl_quarantined(spark: SparkSession, path: str, schema: T.StructType,
                           timestamp_format: str | None = None):
    """JSON lines with a declared schema, split into ``(records, rejected)`` for the
    duration of a ``with`` block: lines that are not one whole JSON object with values of the
    declared types go to ``rejected`` (column ``line``) instead of failing the job; blank lines
    are skipped. The parsed input is stored for the duration of the block, so the text is
    parsed once and each use reads only the columns it needs."""
    corrupt = "_corrupt_line"
    options = {"columnNameOfCorruptRecord": corrupt}
    if timestamp_format:
        options["timestampNTZFormat"] = timestamp_format
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    line, record = F.col("value"), F.col("record")
    parsed = spark.read.text(path).where(line.rlike(r"\S")).select(
        line, F.when(is_json_object(line), F.from_json(line, with_corrupt, options)).alias("record"))
    stored = StoredTable(parsed.select(
        *[record[name].alias(name) for name in schema.names],
        F.when(record.isNull() | record[corrupt].isNotNull(), line).alias(corrupt)))
    try:
        records = stored.rows.where(F.col(corrupt).isNull()).drop(corrupt)
        rejected = stored.rows.where(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("line"))
        yield records, rejected
    finally:
        stored.drop()


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``; the line break is removed."""
    return spark.read.text(path)


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless tab-separated fields by position, without quoting.

    Fields beyond the schema are ignored; missing trailing fields read as null.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header row and quoted (possibly multi-line) fields.

    ``encoding`` accepts ``UTF-8`` or ``ISO-8859-1`` (``latin-1`` is mapped to the latter).
    Column names with dots are kept; select them with backticks or rename them. Only files with
    line breaks inside quotes are read as a whole, one per task; all others are split. Which they
    are shows in the number of quotes on each line, for which the text is read once more.
    """
    if encoding.lower().replace("_", "-") in ("latin-1", "latin1", "iso-8859-1"):
        encoding = "ISO-8859-1"
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = spark.read.text(path).where(quotes % 2 == 1).limit(1).count() > 0
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", str(broken).lower())
        .option("escape", '"')
        .option("encoding", encoding)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


YEAR_VALUE_PATTERN = r"^\((-?\d+), (None|-?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|nan|inf|-inf)\)$"


def scan_tuple_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``(year, value)`` lines back as typed rows, never evaluating the text.

    Returns ``(rows, rejected)``: ``rows`` has ``year int, avg_length double`` (``None`` reads
    as null); ``rejected`` holds the lines that do not have that form.
    """
    lines = spark.read.text(path)
    stripped = F.regexp_replace(F.col("value"), r"\r$", "")
    parsed = lines.select(
        stripped.alias("line"),
        F.regexp_extract(stripped, YEAR_VALUE_PATTERN, 1).alias("y"),
        F.regexp_extract(stripped, YEAR_VALUE_PATTERN, 2).alias("v"),
        stripped.rlike(YEAR_VALUE_PATTERN).alias("ok"),
    )
    good = parsed.where("ok").select(
        F.col("y").cast("int").alias("year"),
        F.when(F.col("v") == "None", F.lit(None).cast("double"))
        .otherwise(F.col("v").cast("double"))
        .alias("avg_length"),
    )
    rejected = parsed.where(~F.col("ok")).select(F.col("line").alias("value"))
    return good, rejected
