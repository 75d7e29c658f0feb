"""Parameterised SQL over named tables and intermediate results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, args: dict[str, Any] | None = None,
                   **tables: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temporary view under its name, then run ``query``
    with named parameters (``:name`` markers bound from ``args``).

    Parameters are bound as literals by the parser, never spliced into the text, so user
    values cannot change the statement.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
