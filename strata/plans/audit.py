"""A check of stored tables before other jobs run: missing values, distinct values and
references to absent records, for every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.lineage import StoredTable
from strata.sources.tables import SCHEMAS, read_table

# (table, column) and the (table, column) whose values it refers to
REFERENCES = {
    ("reviews", "business_id"): ("businesses", "business_id"),
    ("comment_pages", "post_id"): ("posts", "post_id"),
    ("judgments", "post_id"): ("posts", "post_id"),
}

COLUMN = ["table_name", "column_name"]


def value_key(name: str, kind: T.DataType) -> Column:
    """A short text that is equal for equal values only; long ones are replaced by their SHA-256."""
    text = F.to_json(name) if isinstance(kind, T.ArrayType) else F.col(name).cast("string")
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))


def data_audit(tables: dict[str, DataFrame], references: dict[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """One row per column of ``tables``: ``table_name, column_name, row_count, null_count,
    distinct_count, orphan_count``.

    ``orphan_count`` counts rows whose value is missing from the column that ``references`` names,
    and is null for other columns. All columns are counted in one pass: equal values are added up
    in every task, and only these counts are shuffled and stored.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = []
    for table, rows in tables.items():
        keys = [F.struct(F.lit(f.name).alias("column_name"), value_key(f.name, f.dataType).alias("value")) for f in rows.schema]
        cells.append(rows.select(F.lit(table).alias("table_name"), F.inline(F.array(*keys))))
    values = StoredTable(reduce(DataFrame.union, cells).groupBy(*COLUMN, "value").agg(F.count("*").alias("n"))).rows
    counts = values.groupBy(*COLUMN).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))

    links = spark.createDataFrame([(*a, *b) for a, b in references.items()],
                                  "table_name string, column_name string, to_table string, to_column string")
    present = values.select(F.col("table_name").alias("to_table"), F.col("column_name").alias("to_column"), "value")
    orphans = values.where("value is not null").join(F.broadcast(links), COLUMN).join(
        present, ["to_table", "to_column", "value"], "left_anti").groupBy(*COLUMN).agg(F.sum("n").alias("orphans"))

    columns = spark.createDataFrame([(t, c, (t, c) in references) for t, rows in tables.items() for c in rows.columns],
                                    "table_name string, column_name string, refers boolean")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return columns.join(counts, COLUMN, "left").join(orphans, COLUMN, "left").select(
        *COLUMN, *[zero(c).alias(c) for c in ("row_count", "null_count", "distinct_count")],
        F.when(F.col("refers"), zero("orphans")).alias("orphan_count"))


def run_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every declared table."""
    return data_audit({name: read_table(spark, tables_dir, name) for name in SCHEMAS}, REFERENCES)


def _column_sql(table: str, column: str) -> str:
    orphans = "NULL"
    if (table, column) in REFERENCES:
        to_table, to_column = REFERENCES[table, column]
        orphans = f'count(*) FILTER ("{column}" IS NOT NULL AND "{column}" NOT IN (SELECT "{to_column}" FROM {to_table} WHERE "{to_column}" IS NOT NULL))'
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f'count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count, '
            f"{orphans}::BIGINT AS orphan_count FROM {table}")


DATA_AUDIT_SQL = "\nUNION ALL ".join(_column_sql(t, c) for t, schema in SCHEMAS.items() for c in schema.names)
