"""Readers, writers and SQL entry points."""

from strata.sources.tables import SCHEMAS, read_table
from strata.sources.files import scan_csv, scan_jsonl, scan_jsonl_quarantined, scan_text, scan_tsv, scan_tuple_text
from strata.sources.sinks import sink_csv, sink_table, sink_text, sink_tsv
from strata.sources.sql import sql_over_views

__all__ = [
    "SCHEMAS",
    "read_table",
    "scan_csv",
    "scan_jsonl",
    "scan_jsonl_quarantined",
    "scan_text",
    "scan_tsv",
    "scan_tuple_text",
    "sink_csv",
    "sink_table",
    "sink_text",
    "sink_tsv",
    "sql_over_views",
]
