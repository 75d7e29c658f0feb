"""Text expressions: the three tokenizers, adjacent pairs, emoji and white-space handling,
and UTC timestamp parsing. All are built-in Spark functions, so they stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, digits and underscore: the same set as Python 3's \w, spelled out so that
# Java and other regex engines agree on it.
_W = r"[\p{L}\p{N}_]"

# Tokenizer patterns, one per profile.
# words:     runs of word characters and apostrophes (a lone apostrophe is a word)
# bigrams:   a word, optionally joined to a second word by one run of apostrophes
# sentiment: runs of word characters only ("don't" gives "don", "t")
WORD_TOKEN = r"[\p{L}\p{N}_']+"
BIGRAM_TOKEN = _W + r"+(?:'+" + _W + r"+)?"
SENTIMENT_TOKEN = _W + r"+"

_PROFILES = {
    "words": (WORD_TOKEN, True),
    "bigrams": (BIGRAM_TOKEN, True),
    "sentiment": (SENTIMENT_TOKEN, False),
}

# Code points deleted by comment cleaning: regional indicators, the main pictograph and
# emoticon blocks, transport symbols, a few supplemental symbols, miscellaneous symbols and
# dingbats, the watch and the double exclamation mark.
EMOJI_CLASS = (
    r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F910}-\x{1F91E}"
    r"\x{1F920}-\x{1F927}\x{1F937}\x{1F9C0}\x{2600}-\x{27BF}\x{231A}\x{203C}]"
)

# Unicode White_Space plus the information separators U+001C-001F (what Python's
# str.isspace accepts).
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def tokenize(text: Column, profile: str = "words") -> Column:
    """Array of the tokens of ``text`` for one of the profiles ``words``, ``bigrams`` or
    ``sentiment``; the first two are lowercased after matching. Null text gives null."""
    pattern, lower = _PROFILES[profile]
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    if lower:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    return tokens


def adjacent_pairs(tokens: Column, sep: str = " ") -> Column:
    """Neighbouring tokens joined by ``sep``: n tokens give max(n - 1, 0) pairs."""
    m = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, m), F.slice(tokens, 2, m), lambda a, b: F.concat_ws(sep, a, b)
    )


def strip_emoji(text: Column) -> Column:
    """Delete the code points of :data:`EMOJI_CLASS`; everything else is kept."""
    return F.regexp_replace(text, EMOJI_CLASS + "+", "")


def strip_whitespace(text: Column) -> Column:
    """Trim Unicode white space (tabs and line breaks included) at both ends."""
    return F.regexp_replace(
        text, r"^" + WHITE_SPACE_CLASS + r"+|" + WHITE_SPACE_CLASS + r"+$", ""
    )


def is_blank(text: Column) -> Column:
    """True when ``text`` holds nothing but white space (or nothing); null stays null."""
    return text.rlike(r"\A" + WHITE_SPACE_CLASS + r"*\z")


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_utc_timestamp(text: Column, fmt: str = "yyyy-MM-dd'T'HH:mm:ssZ") -> Column:
    """Parse an offset-bearing timestamp string to a UTC wall-clock ``timestamp_ntz``.

    The conversion is arithmetic on epoch microseconds, so it does not depend on the
    session time zone. Offsets may be written as +0000, +00:00 or Z. Unreadable or missing text
    gives null.
    """
    instant = F.coalesce(*(F.try_to_timestamp(text, F.lit(f)) for f in (fmt, fmt.replace("Z", "XXX"))))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))
