"""Writers: Parquet tables, ordered TSV, CSV with header, and formatted text lines.

Every writer takes a mode; jobs use ``overwrite`` so that a rerun leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sink_table(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> None:
    """Persist a typed table as Parquet for a later job to reopen."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_writer(df: DataFrame, mode: str, sep: str, header: bool, quoted: bool = False):
    return (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .option("escape", '"')
        .option("quoteAll", "true" if quoted else "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def sink_tsv(df: DataFrame, path: str, order: list[Column] | None = None,
             mode: str = "overwrite") -> None:
    """Headerless tab-separated rows. With ``order`` the rows are globally sorted: the part
    files are range partitions written in key order, so reading them in name order gives
    the sorted sequence without funnelling the data through one task."""
    if order:
        df = df.orderBy(*order)
    _csv_writer(df, mode, "\t", header=False).csv(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True,
             single_file: bool = False) -> None:
    """CSV with a header row and quoted text. ``single_file`` is for small results only
    (a report, a sample); it coalesces to one writer task."""
    if single_file:
        df = df.coalesce(1)
    _csv_writer(df, mode, ",", header=header, quoted=True).csv(path)


def sink_text(df: DataFrame, line: Column, path: str, mode: str = "overwrite",
              single_file: bool = False) -> None:
    """One formatted line per row; ``line`` is a string column expression."""
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)
