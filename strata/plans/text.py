"""Plain text corpus: word and bigram frequencies, the most used word, word pairs that belong
together, approximate distinct words and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import adjacent_pairs, tokenize
from strata.functions.values import json_quote
from strata.operators.joins import attach_totals
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k
from strata.operators.sketches import approx_distinct, heavy_hitters
from strata.session import input_key, job_dir
from strata.sources.files import scan_text
from strata.sources.sinks import sink_text
from strata.sources.tables import read_table


def words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word occurrence (``word``), lowercased, apostrophes kept."""
    return lines.select(F.explode(tokenize(F.col(value), "words")).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every lowercased word: ``word, n``."""
    return words(lines, value).groupBy("word").agg(F.count("*").alias("n"))


WORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[\\p{L}\\p{N}_'']+')) AS w FROM text_lines)
GROUP BY 1
"""


def count_words_in_text(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Job: read a corpus as plain text lines, count words, write one line per word."""
    counts = StoredTable(word_count(scan_text(spark, text_path))).rows
    sink_text(counts, F.format_string("%s\t%d", json_quote(F.col("word")), F.col("n")), out_dir)
    return counts


def most_used_word(lines: DataFrame, value: str = "value") -> DataFrame:
    """The word with the greatest count, ties to the greatest word: ``n, word``."""
    return top_k(word_count(lines, value), [F.desc("n"), F.desc("word")], 1).select("n", "word")


MOST_USED_WORD_SQL = "SELECT n, word FROM (" + WORD_COUNT_SQL + ") ORDER BY n DESC, word DESC LIMIT 1"


def run_most_used_word(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most used word of the corpus, written as one line: count, tab, JSON word."""
    top = StoredTable(most_used_word(read_table(spark, tables_dir, "text_lines"))).rows
    sink_text(top, F.format_string("%d\t%s", F.col("n"), json_quote(F.col("word"))),
              out_dir or job_dir(spark, "most_used_word", input_key(tables_dir)), single_file=True)
    return top


def bigram_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of adjacent token pairs within a line: ``bigram, n``."""
    pairs = lines.select(F.explode(adjacent_pairs(tokenize(F.col(value), "bigrams"))).alias("bigram"))
    return pairs.groupBy("bigram").agg(F.count("*").alias("n"))


BIGRAM_COUNT_SQL = """
WITH t AS (
  SELECT line_id, list_transform(regexp_extract_all(value, '[\\p{L}\\p{N}_]+(?:''+[\\p{L}\\p{N}_]+)?'), lambda x: lower(x)) AS toks
  FROM text_lines
), p AS (
  SELECT toks[i] || ' ' || toks[i + 1] AS bigram
  FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM t WHERE len(toks) > 1)
)
SELECT bigram, count(*)::BIGINT AS n FROM p GROUP BY bigram
"""


def collocations(lines: DataFrame, value: str = "value", least: int = 2, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand together more often than chance explains: ``bigram, n, expected,
    score``, strongest first.

    ``score`` is the log-likelihood ratio of the pair's four-way table (both words, one of them,
    neither); 10.83 leaves a chance of one in a thousand. Pairs seen fewer than ``least`` times
    are dropped only after the totals of their words are taken.
    """
    pairs = StoredTable(bigram_count(lines, value).select(
        "*", F.substring_index("bigram", " ", 1).alias("_a"), F.substring_index("bigram", " ", -1).alias("_b"))).rows
    firsts = pairs.groupBy("_a").agg(F.sum("n").alias("_first"))
    seconds = pairs.groupBy("_b").agg(F.sum("n").alias("_second"))
    counted = pairs.where(F.col("n") >= least).join(firsts, "_a").join(seconds, "_b")
    counted = attach_totals(counted, pairs.agg(F.sum("n").alias("_all")))
    n, a, b, total = (F.col(c).cast("double") for c in ("n", "_first", "_second", "_all"))
    term = lambda seen, chance: F.when(seen > 0, seen * F.ln(seen / chance)).otherwise(0.0)
    one_word = term(a - n, a * (total - b) / total) + term(b - n, b * (total - a) / total)
    score = 2 * (term(n, a * b / total) + one_word + term(total - a - b + n, (total - a) * (total - b) / total))
    scored = counted.select("bigram", "n", (a * b / total).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score)).orderBy(F.desc("score"), "bigram")


COLLOCATIONS_SQL = "WITH c AS (" + BIGRAM_COUNT_SQL + """),
t AS (SELECT bigram, n::DOUBLE AS n, sum(n) OVER (PARTITION BY split_part(bigram, ' ', 1))::DOUBLE AS a,
             sum(n) OVER (PARTITION BY split_part(bigram, ' ', 2))::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS z FROM c),
o AS (SELECT bigram, n, a * b / z AS expected,
             unnest([n, a - n, b - n, z - a - b + n]) AS seen,
             unnest([a * b / z, a * (z - b) / z, b * (z - a) / z, (z - a) * (z - b) / z]) AS chance FROM t)
SELECT bigram, n::BIGINT AS n, expected, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / chance) ELSE 0 END) AS score
FROM o WHERE n >= 2 AND n > expected GROUP BY bigram, n, expected HAVING score >= 10.83
"""


def approx_distinct_words(lines: DataFrame, value: str = "value", lg_k: int = 16) -> DataFrame:
    """One row: ``distinct_words`` (HLL estimate, 0.4% standard error) and the exact
    ``tokens``. Each task builds a sketch; only sketches are merged."""
    w = words(lines, value)
    return w.agg(
        approx_distinct(F.col("word"), lg_k).alias("distinct_words"),
        F.count("*").alias("tokens"),
    )


def heavy_hitter_words(lines: DataFrame, value: str = "value", support: float = 0.005,
                       eps: float = 0.0008) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with estimates within
    ``eps`` of the total (see :func:`strata.operators.sketches.heavy_hitters`)."""
    toks = lines.select(tokenize(F.col(value), "words").alias("tokens"))
    return heavy_hitters(toks, support, eps).select(F.col("item").alias("word"), "n_estimate")


def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "text_lines"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the text_lines table in ``tables_dir``."
    return run


run_word_count = _run(word_count)
run_bigram_count = _run(bigram_count)
run_collocations = _run(collocations)
run_approx_distinct_words = _run(approx_distinct_words)
run_heavy_hitter_words = _run(heavy_hitter_words)
