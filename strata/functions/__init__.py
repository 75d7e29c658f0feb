"""Column expressions. Everything here except :mod:`strata.functions.html` runs in the JVM
inside whole-stage code generation; the HTML parse is one Arrow-batched Python pass."""

from strata.functions.text import (
    BIGRAM_TOKEN,
    EMOJI_CLASS,
    SENTIMENT_TOKEN,
    WHITE_SPACE_CLASS,
    WORD_TOKEN,
    adjacent_pairs,
    is_blank,
    parse_utc_timestamp,
    strip_emoji,
    strip_whitespace,
    tokenize,
)
from strata.functions.values import json_map_size, json_map_sum, json_quote, log_ratio

__all__ = [
    "BIGRAM_TOKEN",
    "EMOJI_CLASS",
    "SENTIMENT_TOKEN",
    "WHITE_SPACE_CLASS",
    "WORD_TOKEN",
    "adjacent_pairs",
    "is_blank",
    "parse_utc_timestamp",
    "strip_emoji",
    "strip_whitespace",
    "tokenize",
    "json_map_size",
    "json_map_sum",
    "json_quote",
    "log_ratio",
]
