"""N-gram counts per year: weighted word length, yearly totals and top n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.aggregates import weighted_mean
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k_per_group
from strata.session import input_key, job_dir
from strata.sources.files import scan_tsv, scan_tuple_text
from strata.sources.sinks import sink_text
from strata.sources.tables import read_table

# Field order of the tab-separated source files; later fields are ignored.
NGRAM_TSV_SCHEMA = T.StructType([
    T.StructField("ngram", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("match_count", T.LongType()),
])


def avg_word_length_by_year(ngrams: DataFrame) -> DataFrame:
    """Per year: sum(length(ngram) * match_count) / sum(match_count), null for zero weight."""
    return ngrams.groupBy("year").agg(
        weighted_mean(F.length("ngram"), F.col("match_count")).alias("avg_length")
    )


AVG_WORD_LENGTH_BY_YEAR_SQL = """
SELECT year, sum(length(ngram) * match_count)::DOUBLE / nullif(sum(match_count), 0) AS avg_length
FROM ngrams GROUP BY year
"""


def year_value_line(year: str = "year", value: str = "avg_length"):
    """``(YEAR, VALUE)`` with VALUE in shortest round-trip form, or ``None``."""
    return F.format_string(
        "(%s, %s)", F.col(year).cast("string"),
        F.coalesce(F.col(value).cast("string"), F.lit("None")),
    )


def write_year_values(df: DataFrame, path: str) -> None:
    sink_text(df, year_value_line(), path)


def average_length_job(spark: SparkSession, tsv_path: str, out_dir: str) -> DataFrame:
    """Job: read headerless tab-separated n-gram files with the declared schema, compute the
    weighted average length per year and write one ``(year, avg_length)`` line per year."""
    result = StoredTable(avg_word_length_by_year(scan_tsv(spark, tsv_path, NGRAM_TSV_SCHEMA))).rows
    write_year_values(result, out_dir)
    return result


def year_series_parse(spark: SparkSession, ngrams: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-year averages as ``(year, value)`` lines, read them back as typed rows
    and store the lines that do not parse in ``<out_dir>/rejected`` with their number in
    ``<out_dir>/rejected_count``."""
    write_year_values(avg_word_length_by_year(ngrams), f"{out_dir}/lines")
    rows, rejected = scan_tuple_text(spark, f"{out_dir}/lines")
    rejected.write.mode("overwrite").text(f"{out_dir}/rejected")
    stored = spark.read.text(f"{out_dir}/rejected")
    sink_text(stored.agg(F.count("*").alias("n")), F.col("n").cast("string"), f"{out_dir}/rejected_count",
              single_file=True)
    return rows


def run_year_series_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return year_series_parse(spark, read_table(spark, tables_dir, "ngrams"),
                             out_dir or job_dir(spark, "year_series_parse", input_key(tables_dir)))


def ngram_top_per_year(ngrams: DataFrame, k: int = 10) -> DataFrame:
    """The k n-grams with the largest summed match count in each year, ranked 1..k."""
    per = ngrams.groupBy("year", "ngram").agg(F.sum("match_count").alias("matches"))
    ranked = top_k_per_group(per, ["year"], [F.desc("matches"), F.asc("ngram")], k)
    return ranked.select("year", F.col("rank").cast("int"), "ngram", F.col("matches").cast("bigint"))


NGRAM_TOP_PER_YEAR_SQL = """
SELECT year, rank::INTEGER AS rank, ngram, matches FROM (
  SELECT year, ngram, sum(match_count)::BIGINT AS matches,
         row_number() OVER (PARTITION BY year ORDER BY sum(match_count) DESC, ngram ASC) AS rank
  FROM ngrams GROUP BY year, ngram
) WHERE rank <= 10
"""


def ngram_year_totals(ngrams: DataFrame) -> DataFrame:
    """Per year: rows, distinct n-grams, summed match and volume counts."""
    return ngrams.groupBy("year").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ngram").alias("ngrams"),
        F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("volume_count").cast("bigint").alias("volumes"),
    )


NGRAM_YEAR_TOTALS_SQL = """
SELECT year, count(*)::BIGINT AS rows, count(DISTINCT ngram)::BIGINT AS ngrams,
       sum(match_count)::BIGINT AS matches, sum(volume_count)::BIGINT AS volumes
FROM ngrams GROUP BY year
"""


def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "ngrams"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the ngrams table in ``tables_dir``."
    return run


run_avg_word_length_by_year = _run(avg_word_length_by_year)
run_ngram_top_per_year = _run(ngram_top_per_year)
run_ngram_year_totals = _run(ngram_year_totals)


def ngram_shares(ngrams: DataFrame, smoothing: int = 3) -> DataFrame:
    """Each n-gram's share of all matches per year: ``ngram, year, matches, share, smoothed``.

    ``smoothed`` is the mean share over the years up to ``smoothing`` before and after that have
    matches at all; in those without a row of the n-gram its share counts as 0. Shares of a year
    without matches are null. Repeated rows add up.
    """
    rows = ngrams.groupBy("ngram", "year").agg(F.sum("match_count").alias("matches"))
    totals = ngrams.groupBy("year").agg(F.sum("match_count").alias("total"))
    near = F.explode(F.sequence(F.col("year") - smoothing, F.col("year") + smoothing))
    years = totals.where("total > 0").select(near.alias("year")).groupBy("year").agg(F.count("*").alias("years"))
    shares = rows.join(totals.join(years, "year", "left"), "year").withColumn(
        "share", F.when(F.col("total") > 0, F.col("matches") / F.col("total")))
    around = Window.partitionBy("ngram").orderBy("year").rangeBetween(-smoothing, smoothing)
    mean = F.coalesce(F.sum("share").over(around), F.lit(0.0)) / F.col("years")
    return shares.select("ngram", "year", "matches", "share", mean.alias("smoothed"))


def run_ngram_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngram_shares(read_table(spark, tables_dir, "ngrams"))


NGRAM_SHARES_SQL = """
WITH g AS (SELECT ngram, year, sum(match_count)::BIGINT AS matches FROM ngrams GROUP BY 1, 2),
t AS (SELECT year, sum(match_count) AS total FROM ngrams GROUP BY 1),
s AS (SELECT ngram, g.year, matches, CASE WHEN total > 0 THEN matches / total::DOUBLE END AS share FROM g JOIN t USING (year)),
y AS (SELECT a.year, count(b.year) AS years FROM t a LEFT JOIN t b ON b.total > 0 AND b.year BETWEEN a.year - 3 AND a.year + 3 GROUP BY 1)
SELECT s.ngram, s.year, s.matches, s.share,
       (SELECT coalesce(sum(o.share), 0) FROM s o WHERE o.ngram = s.ngram AND o.year BETWEEN s.year - 3 AND s.year + 3) / nullif(years, 0) AS smoothed
FROM s JOIN y USING (year)
"""
