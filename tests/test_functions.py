"""Column functions on hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    adjacent_pairs, is_blank, json_map_size, json_map_sum, json_quote, parse_utc_timestamp,
    strip_emoji, strip_whitespace, tokenize,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_word_tokens_keep_apostrophes_and_accents(spark):
    got = _one(spark, lambda c: tokenize(c, "words"), "It's ' '' Café\rDON'T rock'n'roll_x 42")
    assert got == ["it's", "'", "''", "café", "don't", "rock'n'roll_x", "42"]


def test_bigram_tokens_take_one_apostrophe_run(spark):
    got = _one(spark, lambda c: tokenize(c, "bigrams"), "rock'n'roll don't ' o''clock")
    assert got == ["rock'n", "roll", "don't", "o''clock"]


def test_sentiment_tokens_keep_case_and_split_contractions(spark):
    assert _one(spark, lambda c: tokenize(c, "sentiment"), "Don't STOP") == ["Don", "t", "STOP"]


def test_null_text_has_no_tokens(spark):
    assert _one(spark, lambda c: tokenize(c, "words"), None) is None


def test_adjacent_pairs_count(spark):
    for n in range(0, 5):
        toks = [f"w{i}" for i in range(n)]
        df = spark.createDataFrame([(toks,)], "t array<string>")
        pairs = df.select(adjacent_pairs(F.col("t")).alias("p")).first()["p"]
        assert len(pairs) == max(n - 1, 0)
        assert pairs == [f"w{i} w{i + 1}" for i in range(n - 1)]


def test_strip_emoji_keeps_variation_selector_and_newer_symbols(spark):
    # made-up comment text with emoji inside and outside the stripped blocks
    text = "ok \U0001F600 ❤️ \U0001F970 \U0001F1FA\U0001F1F8 ‼!"
    assert _one(spark, strip_emoji, text) == "ok  ️ \U0001F970  !"


def test_blank_covers_unicode_white_space_and_separators(spark):
    for text, blank in [("", True), (" \t\n", True), (" 　\u001c", True), (" x ", False), ("️", False)]:
        assert _one(spark, is_blank, text) is blank


def test_strip_whitespace(spark):
    assert _one(spark, strip_whitespace, "  a b\n\t") == "a b"


def test_parse_utc_timestamp(spark):
    assert _one(spark, parse_utc_timestamp, "2017-06-03T00:05:02+0000") == dt.datetime(2017, 6, 3, 0, 5, 2)
    assert _one(spark, parse_utc_timestamp, "2017-06-03T02:05:02+0200") == dt.datetime(2017, 6, 3, 0, 5, 2)
    assert _one(spark, parse_utc_timestamp, "yesterday") is None
    assert _one(spark, parse_utc_timestamp, None) is None


def test_json_maps(spark):
    cases = [
        ('{"like": 3, "sad": 1}', 4, 2), ("{}", 0, 0), (None, None, None), ("[1, 2]", None, None),
        ('{"like": 1.5}', None, None), ('{"like": "x"}', None, None), ("{broken", None, None),
    ]
    for text, total, kinds in cases:
        assert _one(spark, json_map_sum, text) == total
        assert _one(spark, json_map_size, text) == kinds


def test_json_quote(spark):
    assert _one(spark, json_quote, 'a "q" \\ b') == '"a \\"q\\" \\\\ b"'
