"""Reviews joined to businesses: city histograms, per-business and per-user summaries,
category ratings, approximate statistics, sentiment vocabularies and ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import tokenize
from strata.functions.values import json_quote, log_ratio
from strata.operators.aggregates import histogram_dense, histogram_sparse
from strata.operators.joins import attach_totals
from strata.operators.ordering import top_k_per_group
from strata.operators.reshape import non_null_set
from strata.operators.sketches import approx_quantiles, hll_estimate, hll_merge, hll_sketch
from strata.operators.lineage import StoredTable, partitions_for, shuffle_partitions
from strata.plans.businesses import current_businesses
from strata.session import input_key, job_dir
from strata.sources.files import scan_jsonl_quarantined
from strata.sources.sinks import sink_csv, sink_table, sink_text
from strata.sources.tables import SCHEMAS, read_table

CURRENT_BUSINESSES_CTE = """cur AS (
  SELECT * FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1
)"""

UNIQUE_REVIEWS_CTE = """ur AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date) = 1
)"""


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id. Re-deliveries are identical copies, so a hash-based
    ``distinct`` over the columns the caller kept removes them (callers project first, so
    only the needed columns are shuffled)."""
    return reviews.distinct()


def _valid_stars(stars: Column) -> Column:
    return stars.between(1, 5)


# --- distinct cities per user ---------------------------------------------------------

def cities_per_user(reviews: DataFrame, businesses: DataFrame, condition: Column | None = None) -> DataFrame:
    """``user_id, cities``: distinct non-null cities (as is) of the current records of the
    businesses each user reviewed, over reviews meeting ``condition``. Reviews of unknown
    businesses add nothing, so a user can have 0 cities.

    The (user, business) pairs are reduced before the join, so a heavily reviewed business
    contributes one row per reviewer instead of one per review.
    """
    r = reviews if condition is None else reviews.where(condition)
    visits = r.select("user_id", "business_id").distinct()
    cities = current_businesses(businesses.select("business_id", "updated_at", "city")).select("business_id", "city")
    user_city = visits.join(cities, "business_id", "left").select("user_id", "city").distinct()
    return user_city.groupBy("user_id").agg(F.count("city").cast("int").alias("cities"))


def cities_per_user_all(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Dense histogram of distinct cities per user, 1 to the maximum, zeros for gaps."""
    per_user = cities_per_user(reviews, businesses)
    return histogram_dense(histogram_sparse(per_user, "cities", "users"), "cities", "users", start=1).orderBy("cities")


def cities_per_user_good(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Histogram (observed values, 0 included) over reviews with stars > 3."""
    return histogram_sparse(cities_per_user(reviews, businesses, F.col("stars") > 3), "cities", "users")


def cities_per_user_bad(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Histogram (observed values, 0 included) over reviews with stars < 3."""
    return histogram_sparse(cities_per_user(reviews, businesses, F.col("stars") < 3), "cities", "users")


_CITIES_PER_USER_SQL = """
WITH """ + CURRENT_BUSINESSES_CTE + """,
per_user AS (
  SELECT r.user_id, count(DISTINCT c.city)::INTEGER AS cities
  FROM reviews r LEFT JOIN cur c ON r.business_id = c.business_id
  WHERE {where}
  GROUP BY r.user_id
)"""

CITIES_PER_USER_ALL_SQL = _CITIES_PER_USER_SQL.format(where="TRUE") + """,
hist AS (SELECT cities, count(*)::BIGINT AS users FROM per_user WHERE cities >= 1 GROUP BY cities)
SELECT g.cities::INTEGER AS cities, coalesce(h.users, 0)::BIGINT AS users
FROM (SELECT unnest(range(1, (SELECT max(cities) FROM hist) + 1)) AS cities) g
LEFT JOIN hist h ON g.cities = h.cities
"""

CITIES_PER_USER_GOOD_SQL = _CITIES_PER_USER_SQL.format(where="r.stars > 3") + """
SELECT cities, count(*)::BIGINT AS users FROM per_user GROUP BY cities
"""

CITIES_PER_USER_BAD_SQL = _CITIES_PER_USER_SQL.format(where="r.stars < 3") + """
SELECT cities, count(*)::BIGINT AS users FROM per_user GROUP BY cities
"""


def user_city_histograms(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """The three histograms in one table: ``kind`` ('all', 'good', 'bad'), cities, users.

    Reviews are read and joined once: each (user, city) carries whether a good and whether a
    bad review led there. The counts are stored, so the result is cheap to use repeatedly.
    """
    good, bad = F.bool_or("good").alias("good"), F.bool_or("bad").alias("bad")
    visits = reviews.select("user_id", "business_id", (F.col("stars") > 3).alias("good"), (F.col("stars") < 3).alias("bad"))
    cities = current_businesses(businesses.select("business_id", "updated_at", "city")).select("business_id", "city")
    user_city = visits.groupBy("user_id", "business_id").agg(good, bad).join(cities, "business_id", "left") \
        .groupBy("user_id", "city").agg(good, bad)
    per_user = user_city.groupBy("user_id").agg(
        good, bad, F.count("city").alias("all_cities"),
        F.count(F.when(F.col("good"), F.col("city"))).alias("good_cities"),
        F.count(F.when(F.col("bad"), F.col("city"))).alias("bad_cities"))
    entries = [F.when(present, F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_cities").cast("int").alias("cities")))
               for kind, present in (("all", F.lit(True)), ("good", F.col("good")), ("bad", F.col("bad")))]
    counts = StoredTable(per_user.select(F.inline(F.array_compact(F.array(*entries))))
                         .groupBy("kind", "cities").agg(F.count("*").alias("users"))).rows
    dense = histogram_dense(counts.where("kind = 'all'").drop("kind"), "cities", "users", start=1)
    return dense.select(F.lit("all").alias("kind"), "cities", "users").unionByName(counts.where("kind <> 'all'"))


USER_CITY_HISTOGRAMS_SQL = (
    "SELECT 'all' AS kind, * FROM (" + CITIES_PER_USER_ALL_SQL + ") UNION ALL "
    "SELECT 'good' AS kind, * FROM (" + CITIES_PER_USER_GOOD_SQL + ") UNION ALL "
    "SELECT 'bad' AS kind, * FROM (" + CITIES_PER_USER_BAD_SQL + ")"
)


def write_city_histogram(hist: DataFrame, path: str) -> None:
    """CSV headed ``cities,yelp users`` in ascending cities order (one small file). The task that
    writes it also sorts it; a global sort would compute the histogram twice."""
    rows = hist.select("cities", F.col("users").alias("yelp users")).coalesce(1).sortWithinPartitions("cities")
    sink_csv(rows, path, single_file=True)


def _run_histogram(spark, tables_dir, fn, name, out_dir):
    hist = StoredTable(fn(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))).rows
    write_city_histogram(hist, out_dir or job_dir(spark, name, input_key(tables_dir)))
    return hist.orderBy("cities")


def run_cities_per_user_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_histogram(spark, tables_dir, cities_per_user_all, "cities_per_user_all", out_dir)


def run_cities_per_user_good(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_histogram(spark, tables_dir, cities_per_user_good, "cities_per_user_good", out_dir)


def run_cities_per_user_bad(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_histogram(spark, tables_dir, cities_per_user_bad, "cities_per_user_bad", out_dir)


def write_user_city_histograms(reviews: DataFrame, businesses: DataFrame, out_dir: str) -> DataFrame:
    """All three histograms, each written as its own CSV file, returned as one table."""
    combined = user_city_histograms(reviews, businesses)
    for kind in ("all", "good", "bad"):
        write_city_histogram(combined.where(F.col("kind") == kind), f"{out_dir}/{kind}")
    return combined


def run_user_city_histograms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_user_city_histograms(
        read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"),
        out_dir or job_dir(spark, "user_city_histograms", input_key(tables_dir)))


# --- per business, per user, per city/category -----------------------------------------

def business_review_summary(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per known business: rated reviews (stars 1-5), their distinct users and mean stars,
    and the date range over all its reviews."""
    r = unique_reviews(reviews.select("review_id", "business_id", "user_id", "stars", "date"))
    ok = _valid_stars(F.col("stars"))
    per_b = r.groupBy("business_id").agg(
        F.count_if(ok).alias("reviews"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("users"),
        F.avg(F.when(ok, F.col("stars"))).alias("avg_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ids = businesses.select("business_id").distinct()
    return ids.join(per_b, "business_id", "left").select(
        "business_id",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "avg_stars", "first_date", "last_date",
    )


BUSINESS_REVIEW_SUMMARY_SQL = "WITH " + UNIQUE_REVIEWS_CTE + """,
ids AS (SELECT DISTINCT business_id FROM businesses),
per_b AS (
  SELECT business_id,
         count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS reviews,
         count(DISTINCT user_id) FILTER (WHERE stars BETWEEN 1 AND 5) AS users,
         avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS avg_stars,
         min(date) AS first_date, max(date) AS last_date
  FROM ur GROUP BY business_id
)
SELECT i.business_id, coalesce(p.reviews, 0)::BIGINT AS reviews, coalesce(p.users, 0)::BIGINT AS users,
       p.avg_stars, p.first_date, p.last_date
FROM ids i LEFT JOIN per_b p ON i.business_id = p.business_id
"""


def user_activity(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per user: reviews, businesses, cities of those businesses' current records, mean
    rated stars and date range. Reviews are first reduced per (user, business); they are shuffled
    once by these two, which also brings the copies of a review together."""
    by_pair = reviews.select("review_id", "user_id", "business_id", "stars", "date").repartition("user_id", "business_id")
    r = unique_reviews(by_pair)
    ok = _valid_stars(F.col("stars"))
    per_ub = r.groupBy("user_id", "business_id").agg(
        F.count("*").alias("n"),
        F.sum(F.when(ok, F.col("stars"))).alias("s"),
        F.count_if(ok).alias("k"),
        F.min("date").alias("d0"),
        F.max("date").alias("d1"),
    )
    cities = current_businesses(businesses.select("business_id", "updated_at", "city")).select("business_id", "city")
    j = per_ub.join(cities, "business_id", "left")
    return j.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count("*").cast("bigint").alias("businesses"),
        F.count_distinct("city").cast("bigint").alias("cities"),
        F.try_divide(F.sum("s").cast("double"), F.sum("k").cast("double")).alias("avg_stars"),
        F.min("d0").alias("first_date"),
        F.max("d1").alias("last_date"),
    )


USER_ACTIVITY_SQL = "WITH " + UNIQUE_REVIEWS_CTE + ", " + CURRENT_BUSINESSES_CTE + """
SELECT r.user_id, count(DISTINCT r.review_id)::BIGINT AS reviews,
       count(DISTINCT r.business_id)::BIGINT AS businesses,
       count(DISTINCT c.city)::BIGINT AS cities,
       avg(r.stars) FILTER (WHERE r.stars BETWEEN 1 AND 5) AS avg_stars,
       min(r.date) AS first_date, max(r.date) AS last_date
FROM ur r LEFT JOIN cur c ON r.business_id = c.business_id
GROUP BY r.user_id
"""


def city_category_review_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rated reviews and their mean stars per (city, category) of the reviewed business's
    current record; reviews are summed per business before the join."""
    r = unique_reviews(reviews.select("review_id", "business_id", "stars")).where(_valid_stars(F.col("stars")))
    per_b = r.groupBy("business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    cur = current_businesses(businesses.select("business_id", "updated_at", "city", "categories"))
    cats = cur.select("business_id", "city", F.explode(non_null_set(F.col("categories"))).alias("category"))
    j = per_b.join(cats, "business_id")
    return j.groupBy("city", "category").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        (F.sum("s").cast("double") / F.sum("n")).alias("avg_stars"),
    )


CITY_CATEGORY_REVIEW_STARS_SQL = "WITH " + UNIQUE_REVIEWS_CTE + ", " + CURRENT_BUSINESSES_CTE + """,
cats AS (SELECT DISTINCT business_id, city, unnest(categories) AS category FROM cur)
SELECT c.city, c.category, count(*)::BIGINT AS reviews, avg(r.stars) AS avg_stars
FROM ur r JOIN cats c ON r.business_id = c.business_id
WHERE r.stars BETWEEN 1 AND 5 AND c.category IS NOT NULL
GROUP BY c.city, c.category
"""


def approx_users_per_city(reviews: DataFrame, businesses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per city: one HLL sketch per business, unioned per city
    after the join, so only sketches (not reviewer ids) cross the join."""
    sketches = reviews.groupBy("business_id").agg(hll_sketch(F.col("user_id"), lg_k).alias("sk"))
    cities = current_businesses(businesses.select("business_id", "updated_at", "city")).select("business_id", "city")
    merged = sketches.join(cities, "business_id").groupBy("city").agg(hll_merge(F.col("sk")).alias("sk"))
    return merged.select("city", hll_estimate(F.col("sk")).alias("users"))


APPROX_USERS_PER_CITY_SQL = "WITH " + CURRENT_BUSINESSES_CTE + """
SELECT c.city, count(DISTINCT r.user_id)::DOUBLE AS users
FROM reviews r JOIN cur c ON r.business_id = c.business_id GROUP BY c.city
"""


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of text length (code points) per star value
    1-5, with the exact number of texts."""
    # copies are identical, so de-duplicating on the length (not the text) is exact and
    # keeps the text out of the shuffle
    lengths = reviews.where(_valid_stars(F.col("stars")) & F.col("text").isNotNull()).select(
        "review_id", "stars", F.length("text").alias("len")
    )
    q = unique_reviews(lengths).groupBy("stars").agg(
        approx_quantiles(F.col("len"), [0.5, 0.9], accuracy).alias("q"),
        F.count("*").alias("texts"),
    )
    return q.select(
        F.col("stars").cast("int").alias("stars"),
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        "texts",
    )


# --- sentiment vocabularies -----------------------------------------------------------

def word_class_counts(reviews: DataFrame) -> DataFrame:
    """Per token (case kept): occurrences over all reviews, in five-star reviews and in
    reviews rated 2 or less. The text is tokenized once for all three counts."""
    r = unique_reviews(reviews.select("review_id", "stars", "text"))
    tokens = r.select("stars", F.explode(tokenize(F.col("text"), "sentiment")).alias("word"))
    return tokens.groupBy("word").agg(
        F.count("*").alias("all_n"),
        F.count_if(F.col("stars") >= 5).alias("pos_n"),
        F.count_if(F.col("stars") <= 2).alias("neg_n"),
    )


def _scored(counts: DataFrame, classes: dict[str, str], more_than: int) -> DataFrame:
    """``polarity, word, score`` of words with more than ``more_than`` occurrences. ``classes`` has
    the count column of each polarity; all are scored in the same pass over ``counts``."""
    totals = counts.agg(F.sum("all_n").alias("t_all"), *[F.sum(n).alias(f"t_{n}") for n in classes.values()])
    kept = attach_totals(counts.where(F.col("all_n") > more_than), totals)
    score = lambda n: F.when(F.col(n) > 0, log_ratio(F.col(n), F.col(f"t_{n}"), F.col("all_n"), F.col("t_all")))
    scores = kept.select("word", *[score(n).alias(polarity) for polarity, n in classes.items()])
    return scores.unpivot("word", list(classes), "polarity", "score").where(F.col("score").isNotNull()).select(
        "polarity", "word", "score")


def positive_words(reviews: DataFrame, more_than: int = 1000) -> DataFrame:
    """Words over-represented in five-star reviews, by log frequency ratio, best first."""
    scored = _scored(word_class_counts(reviews), {"positive": "pos_n"}, more_than)
    return scored.select("word", "score").orderBy(F.desc("score"), F.asc("word"))


def negative_words(reviews: DataFrame, more_than: int = 1000) -> DataFrame:
    """Words over-represented in reviews rated 2 or less, by log frequency ratio."""
    scored = _scored(word_class_counts(reviews), {"negative": "neg_n"}, more_than)
    return scored.select("word", "score").orderBy(F.desc("score"), F.asc("word"))


def sentiment_vocabulary(reviews: DataFrame, more_than: int = 1000) -> DataFrame:
    """Both word lists from one tokenization: ``polarity, word, score``."""
    counts = StoredTable(word_class_counts(reviews)).rows
    return _scored(counts, {"positive": "pos_n", "negative": "neg_n"}, more_than)


_SENTIMENT_SQL = "WITH " + UNIQUE_REVIEWS_CTE + """,
tok AS (SELECT stars, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_]+')) AS word FROM ur),
c AS (
  SELECT word, count(*) AS all_n,
         count(*) FILTER (WHERE stars >= 5) AS pos_n,
         count(*) FILTER (WHERE stars <= 2) AS neg_n
  FROM tok GROUP BY word
),
t AS (SELECT sum(all_n) AS t_all, sum(pos_n) AS t_pos, sum(neg_n) AS t_neg FROM c)
SELECT word, ln({cls}::DOUBLE / {tcls}) - ln(all_n::DOUBLE / t_all) AS score
FROM c, t WHERE all_n > 1000 AND {cls} > 0
ORDER BY score DESC, word ASC
"""

POSITIVE_WORDS_SQL = _SENTIMENT_SQL.format(cls="pos_n", tcls="t_pos")
NEGATIVE_WORDS_SQL = _SENTIMENT_SQL.format(cls="neg_n", tcls="t_neg")
SENTIMENT_VOCABULARY_SQL = (
    "SELECT 'positive' AS polarity, word, score FROM (" + POSITIVE_WORDS_SQL + ") UNION ALL "
    "SELECT 'negative' AS polarity, word, score FROM (" + NEGATIVE_WORDS_SQL + ")"
)


def write_sentiment_vocabulary(reviews: DataFrame, out_dir: str, more_than: int = 1000) -> DataFrame:
    """Both word lists, each written as ``(word, score)`` text lines, best first."""
    vocab = StoredTable(sentiment_vocabulary(reviews, more_than)).rows
    for polarity in ("positive", "negative"):
        part = vocab.where(F.col("polarity") == polarity).orderBy(F.desc("score"), F.asc("word"))
        line = F.format_string("(%s, %s)", json_quote(F.col("word")), F.col("score").cast("string"))
        sink_text(part, line, f"{out_dir}/{polarity}")
    return vocab


def run_sentiment_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_sentiment_vocabulary(
        read_table(spark, tables_dir, "reviews"),
        out_dir or job_dir(spark, "sentiment_vocabulary", input_key(tables_dir)))


# --- from raw dumps ---------------------------------------------------------------------

def review_dump_job(spark: SparkSession, reviews_path: str, businesses_path: str, out_dir: str,
                    timestamp_format: str | None = None, more_than: int = 1000) -> DataFrame:
    """Job: read review and business dumps as JSON lines; write the city histograms and the
    sentiment words, and lines that are not records to ``<out_dir>/rejected``.

    Returns all of it as ``section, item, value``: cities and users for 'all', 'good' and
    'bad', words and scores for 'positive' and 'negative'.
    """
    with (scan_jsonl_quarantined(spark, reviews_path, SCHEMAS["reviews"], timestamp_format) as (reviews, bad_reviews),
          scan_jsonl_quarantined(spark, businesses_path, SCHEMAS["businesses"], timestamp_format) as (businesses, bad_businesses)):
        bad_reviews.write.mode("overwrite").text(f"{out_dir}/rejected/reviews")
        bad_businesses.write.mode("overwrite").text(f"{out_dir}/rejected/businesses")
        histograms = write_user_city_histograms(reviews, businesses, f"{out_dir}/cities")
        words = write_sentiment_vocabulary(reviews, f"{out_dir}/words", more_than)
    return histograms.select(
        F.col("kind").alias("section"), F.col("cities").cast("string").alias("item"), F.col("users").cast("double").alias("value")
    ).union(words.select("polarity", "word", "score"))


# --- ingestion ------------------------------------------------------------------------

def validate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into ``(valid, quarantine)``; quarantined rows carry a ``reason``."""
    reason = (
        F.when(F.col("review_id").isNull(), "missing review_id")
        .when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("business_id").isNull(), "missing business_id")
        .when(F.col("date").isNull(), "missing date")
        .when(F.col("stars").isNull(), "missing stars")
        .when(~_valid_stars(F.col("stars")), "stars outside 1-5")
    )
    tagged = reviews.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def ingest_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: valid rows, one per review_id, with ``year`` of ``date``."""
    valid, quarantine = validate_reviews(reviews)
    clean = unique_reviews(valid).withColumn("year", F.year("date"))
    return clean, quarantine


def run_review_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, deduplicate and store reviews partitioned by year; invalid rows go to a
    quarantine folder. Both outputs are overwritten, so reruns add no duplicates."""
    reviews = read_table(spark, tables_dir, "reviews")
    out = out_dir or job_dir(spark, "review_ingest", input_key(tables_dir))
    clean, quarantine = ingest_reviews(reviews)
    spark_conf_mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        sink_table(clean.hint("rebalance", "year"), f"{out}/clean", partition_by=["year"])
        sink_table(quarantine, f"{out}/quarantine")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", spark_conf_mode)
    stored = spark.read.parquet(f"{out}/clean")
    return stored.select("review_id", "user_id", "business_id", "stars", "date", "text", "useful",
                         F.col("year").cast("int").alias("year"))


REVIEW_INGEST_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, date, text, useful,
       year(date)::INTEGER AS year
FROM reviews
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND date IS NOT NULL AND stars BETWEEN 1 AND 5
"""


def run_city_category_review_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_category_review_stars(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def run_business_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_review_summary(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def run_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def run_approx_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_users_per_city(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def run_approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_review_length_quantiles(read_table(spark, tables_dir, "reviews"))


def run_positive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positive_words(read_table(spark, tables_dir, "reviews"))


def run_negative_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_words(read_table(spark, tables_dir, "reviews"))


# --- per star rating and per category-year ------------------------------------------------

def review_votes_by_stars(reviews: DataFrame) -> DataFrame:
    """Per star rating 1-5 over unique reviews: reviews, total useful votes, mean text
    length in code points (null texts skipped)."""
    r = unique_reviews(
        reviews.where(_valid_stars(F.col("stars")))
        .select("review_id", "stars", "useful", F.length("text").alias("len"))
    )
    return r.groupBy("stars").agg(
        F.count("*").alias("reviews"),
        F.sum("useful").cast("bigint").alias("useful_votes"),
        F.avg(F.col("len").cast("double")).alias("mean_length"),
    )


REVIEW_VOTES_BY_STARS_SQL = "WITH " + UNIQUE_REVIEWS_CTE + """
SELECT stars, count(*)::BIGINT AS reviews, sum(useful)::BIGINT AS useful_votes, avg(length(text)) AS mean_length
FROM ur WHERE stars BETWEEN 1 AND 5 GROUP BY stars
"""


def category_year_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rated reviews and mean stars per (category, review year), over each reviewed
    business's current record and its distinct categories. Reviews are summed per
    (business, year) before the join."""
    r = unique_reviews(reviews.select("review_id", "business_id", "stars", "date")).where(_valid_stars(F.col("stars")))
    per_by = r.groupBy("business_id", F.year("date").alias("year")).agg(
        F.count("*").alias("n"), F.sum("stars").alias("s")
    )
    cur = current_businesses(businesses.select("business_id", "updated_at", "categories"))
    cats = cur.select("business_id", F.explode(non_null_set(F.col("categories"))).alias("category"))
    return per_by.join(cats, "business_id").groupBy("category", "year").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        (F.sum("s").cast("double") / F.sum("n")).alias("avg_stars"),
    )


CATEGORY_YEAR_RATINGS_SQL = "WITH " + UNIQUE_REVIEWS_CTE + ", " + CURRENT_BUSINESSES_CTE + """,
cats AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM cur)
SELECT c.category, year(r.date)::INTEGER AS year, count(*)::BIGINT AS reviews, avg(r.stars) AS avg_stars
FROM ur r JOIN cats c ON r.business_id = c.business_id
WHERE r.stars BETWEEN 1 AND 5 AND c.category IS NOT NULL
GROUP BY 1, 2
"""


def run_review_votes_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_votes_by_stars(read_table(spark, tables_dir, "reviews"))


def run_category_year_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_year_ratings(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def business_rating_drift(reviews: DataFrame, businesses: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per business with at least ``min_reviews`` rated reviews: its listed stars (current
    record), the mean stars of its reviews, and drift = listed minus mean. Reviews are
    reduced per business before the join."""
    r = unique_reviews(reviews.select("review_id", "business_id", "stars")).where(_valid_stars(F.col("stars")))
    per_b = r.groupBy("business_id").agg(F.count("*").alias("reviews"), F.avg("stars").alias("review_stars"))
    cur = current_businesses(businesses.select("business_id", "updated_at", "stars")).select(
        "business_id", F.col("stars").alias("listed_stars")
    )
    return per_b.where(F.col("reviews") >= min_reviews).join(cur, "business_id").select(
        "business_id", "listed_stars", "review_stars", "reviews",
        (F.col("listed_stars") - F.col("review_stars")).alias("drift"),
    )


BUSINESS_RATING_DRIFT_SQL = "WITH " + UNIQUE_REVIEWS_CTE + ", " + CURRENT_BUSINESSES_CTE + """,
per_b AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_stars FROM ur
          WHERE stars BETWEEN 1 AND 5 GROUP BY business_id HAVING count(*) >= 20)
SELECT p.business_id, c.stars AS listed_stars, p.review_stars, p.reviews::BIGINT AS reviews,
       c.stars - p.review_stars AS drift
FROM per_b p JOIN cur c ON p.business_id = c.business_id
"""


def run_business_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_rating_drift(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


TEXT_PER_PARTITION = 16 * 1024 * 1024  # bytes


def business_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each business's reviews apart: ``business_id, rank, word, n, score``.

    A word's score is its number of occurrences times the logarithm of how many businesses there
    are (with any word) for each that has it, rounded to 6 decimals; ties go by word. The reviews
    of a business are brought together before their words are counted, so that a task holds few
    counts for much text; a business with very many reviews is spread out over several tasks.
    The number of shuffle partitions grows with the text, so that the memory of a task does not.
    """
    spark = reviews.sparkSession
    size = reviews.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, partitions_for(size, TEXT_PER_PARTITION))
    with shuffle_partitions(spark, parts):
        by_business = reviews.select("review_id", "business_id", "text").repartitionByRange(parts, "business_id", "review_id")
        texts = unique_reviews(by_business).where(F.col("text").isNotNull())
        words = texts.select("business_id", F.explode(tokenize(F.col("text"))).alias("word"))
        counts = StoredTable(words.groupBy("business_id", "word").agg(F.count("*").alias("n"))).rows
        # one row for each word, so a task can hold its share of them and needn't sort the counts
        spread = counts.groupBy("word").agg(F.count("*").alias("holding")).hint("shuffle_hash")
        scored = attach_totals(counts.join(spread, "word"), counts.agg(F.count_distinct("business_id").alias("all")))
        scored = scored.withColumn("score", F.round(F.col("n") * F.ln(F.col("all") / F.col("holding")), 6))
        return StoredTable(top_k_per_group(scored, ["business_id"], [F.desc("score"), F.asc("word")], k).select(
            "business_id", "rank", "word", "n", "score")).rows


def run_business_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_keywords(read_table(spark, tables_dir, "reviews"))


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """How many reviewers stay active after their first review: ``cohort, age, users, share``.

    A user's cohort is the year of their earliest review. ``users`` of it have a review ``age``
    calendar years later, which is ``share`` of the cohort. Ages without any have no row.
    """
    active = reviews.select("user_id", F.year("date").alias("year")).distinct()
    first = active.groupBy("user_id").agg(F.min("year").alias("cohort"), F.collect_list("year").alias("years"))
    users = first.select("cohort", F.explode("years").alias("year")).groupBy(
        "cohort", (F.col("year") - F.col("cohort")).alias("age")).agg(F.count("*").alias("users"))
    size = users.where("age = 0").select("cohort", F.col("users").alias("size"))
    return users.join(size, "cohort").select("cohort", "age", "users", (F.col("users") / F.col("size")).alias("share"))


def run_reviewer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_cohorts(read_table(spark, tables_dir, "reviews"))


BUSINESS_KEYWORDS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, text FROM reviews),
w AS (SELECT business_id, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+'))) AS word FROM r),
c AS (SELECT business_id, word, count(*)::BIGINT AS n FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS holding FROM c GROUP BY 1),
s AS (SELECT business_id, word, n, round(n * ln((SELECT count(DISTINCT business_id) FROM c) / holding::DOUBLE), 6) AS score
      FROM c JOIN d USING (word))
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word)::INTEGER AS rank, word, n, score
FROM s QUALIFY rank <= 10
"""

REVIEWER_COHORTS_SQL = """
WITH f AS (SELECT user_id, min(year(date)) AS cohort FROM reviews GROUP BY 1),
u AS (SELECT cohort, year(date) - cohort AS age, count(DISTINCT user_id) AS users FROM reviews JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort::INTEGER, age::INTEGER, users::BIGINT, users / (SELECT sum(users) FROM u z WHERE z.age = 0 AND z.cohort = u.cohort)::DOUBLE AS share FROM u
"""
