"""Numeric, JSON and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_MAP = "map<string,bigint>"


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (no array, scalar or broken text, and
    nothing behind the object); never null."""
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def _as_count_map(json_text: Column) -> Column:
    # A JSON object whose values are all integers; anything else gives null.
    counts = F.from_json(json_text, _COUNT_MAP)
    return F.when(is_json_object(json_text) & ~F.exists(F.map_values(counts), lambda n: n.isNull()), counts)


def json_map_sum(json_text: Column) -> Column:
    """Sum of the values of a JSON object of integers; 0 for ``{}``, null otherwise."""
    m = _as_count_map(json_text)
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def json_map_size(json_text: Column) -> Column:
    """Number of keys of a JSON object of integers; null when it is not one."""
    m = _as_count_map(json_text)
    return F.when(m.isNotNull(), F.size(m))


def json_quote(text: Column) -> Column:
    """The JSON string literal of ``text`` (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def log_ratio(n: Column, total: Column, base_n: Column, base_total: Column) -> Column:
    """ln(n / total) - ln(base_n / base_total), all as doubles."""
    return F.log(n.cast("double") / total) - F.log(base_n.cast("double") / base_total)
