"""What to visit and what to look into: the best businesses of every city, businesses for each
reviewer, and months with suspiciously many reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import attach_totals, cooccurring_pairs
from strata.operators.lineage import StoredTable, partitions_for
from strata.operators.ordering import top_k, top_k_per_group, with_position
from strata.operators.reshape import non_null_set
from strata.plans.businesses import current_businesses
from strata.plans.reviews import CURRENT_BUSINESSES_CTE, unique_reviews
from strata.sources.tables import read_table


def rated_open_businesses(reviews: DataFrame, businesses: DataFrame, weight: float = 10) -> DataFrame:
    """Open businesses with a valid rating: ``business_id, name, city, categories, reviews, score``.

    ``score`` is the mean of a business's stars after ``weight`` more reviews with the mean stars
    of all of them, so that a few lucky reviews don't make it the best.
    """
    stars = unique_reviews(reviews.select("review_id", "business_id", "stars")).where(F.col("stars").between(1, 5))
    per_business = stars.groupBy("business_id").agg(F.count("*").alias("reviews"), F.sum("stars").alias("_sum"))
    fields = ["business_id", "updated_at", "name", "city", "categories", "is_open"]
    is_open = current_businesses(businesses.select(*fields)).where("is_open = 1")
    rated = StoredTable(is_open.join(per_business, "business_id")).rows
    rated = attach_totals(rated, rated.agg(F.try_divide(F.sum("_sum"), F.sum("reviews")).alias("_mean")))
    score = F.round((F.col("_sum") + weight * F.col("_mean")) / (F.col("reviews") + weight), 6)
    return rated.select("business_id", "name", "city", "categories", "reviews", score.alias("score"))


def city_guide(reviews: DataFrame, businesses: DataFrame, k: int = 10, weight: float = 10) -> DataFrame:
    """The ``k`` best open businesses per city and category: ``city, category, rank, business_id,
    name, reviews, score``. Ties go to more reviews, then to the smaller id."""
    listed = rated_open_businesses(reviews, businesses, weight).withColumn(
        "category", F.explode(non_null_set(F.col("categories"))))
    order = [F.desc("score"), F.desc("reviews"), F.asc("business_id")]
    return top_k_per_group(listed, ["city", "category"], order, k).select(
        "city", "category", "rank", "business_id", "name", "reviews", "score")


CITY_GUIDE_SQL = "WITH " + CURRENT_BUSINESSES_CTE + """,
r AS (SELECT DISTINCT review_id, business_id, stars FROM reviews WHERE stars BETWEEN 1 AND 5),
b AS (SELECT business_id, count(*) AS n, sum(r.stars)::DOUBLE AS s FROM r JOIN cur USING (business_id) WHERE is_open = 1 GROUP BY 1),
g AS (SELECT business_id, n, round((s + 10 * (SELECT sum(s) / sum(n) FROM b)) / (n + 10), 6) AS score FROM b),
c AS (SELECT DISTINCT business_id, name, city, unnest(categories) AS category FROM cur)
SELECT city, category, row_number() OVER (PARTITION BY city, category ORDER BY score DESC, n DESC, business_id)::INTEGER AS rank,
       business_id, name, n::BIGINT AS reviews, score
FROM g JOIN c USING (business_id) WHERE category IS NOT NULL QUALIFY rank <= 10
"""


def run_city_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_guide(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


def review_bursts(reviews: DataFrame, factor: int = 3, least: int = 3) -> DataFrame:
    """Months with at least ``least`` reviews of a business and more than ``factor`` times its usual
    number: ``business_id, month, reviews, usual, stars, usual_stars``.

    ``usual`` is the monthly mean of the 12 months before, months without reviews included. Only
    businesses whose first review is at least 12 months older are judged. Reviews are counted per
    month in every task, so the window sees one row per month however busy a business is.
    """
    r = unique_reviews(reviews.select("review_id", "business_id", "date", "stars"))
    rated = F.when(F.col("stars").between(1, 5), F.col("stars"))
    months = r.groupBy("business_id", (F.year("date") * 12 + F.month("date") - 1).alias("_m")).agg(
        F.count("*").alias("reviews"), F.sum(rated).alias("_sum"), F.count(rated).alias("_rated"))
    every = Window.partitionBy("business_id")
    year_before = every.orderBy("_m").rangeBetween(-12, -1)
    before = lambda c: F.coalesce(F.sum(c).over(year_before), F.lit(0))
    compared = months.select(
        "*", before("reviews").alias("_before"), before("_sum").alias("_sum_before"),
        before("_rated").alias("_rated_before"), F.min("_m").over(every).alias("_first"))
    burst = (F.col("reviews") >= least) & (12 * F.col("reviews") > factor * F.col("_before")) & (F.col("_first") <= F.col("_m") - 12)
    return compared.where(burst).select(
        "business_id", F.make_date(F.floor(F.col("_m") / 12).cast("int"), F.col("_m") % 12 + 1, F.lit(1)).alias("month"),
        "reviews", (F.col("_before") / 12).alias("usual"), F.try_divide("_sum", "_rated").alias("stars"),
        F.try_divide("_sum_before", "_rated_before").alias("usual_stars"))


REVIEW_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, date_trunc('month', date)::DATE AS month, stars FROM reviews),
p AS (SELECT business_id, month, count(*) AS n, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS stars FROM r GROUP BY 1, 2)
SELECT p.business_id, p.month, p.n::BIGINT AS reviews, count(r.review_id) / 12 AS usual, p.stars,
       avg(r.stars) FILTER (r.stars BETWEEN 1 AND 5) AS usual_stars
FROM p LEFT JOIN r ON r.business_id = p.business_id AND r.month < p.month AND r.month >= p.month - INTERVAL 12 MONTH
WHERE p.n >= 3 AND (SELECT min(month) FROM p q WHERE q.business_id = p.business_id) <= p.month - INTERVAL 12 MONTH
GROUP BY p.business_id, p.month, p.n, p.stars HAVING 4 * p.n > count(r.review_id)
"""


def run_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_bursts(read_table(spark, tables_dir, "reviews"))


def business_recommendations(reviews: DataFrame, businesses: DataFrame, k: int = 10, similar: int = 50) -> DataFrame:
    """Up to ``k`` open businesses per reviewer that they haven't reviewed and would probably rate
    highly: ``user_id, rank, business_id, name, expected_stars, likeness``.

    Two businesses are alike when at least two people gave both four stars or more; their likeness
    is that number over the root of the product of their admirers. Each business keeps its
    ``similar`` most alike ones. ``likeness`` adds up over what the reviewer liked and lifts the
    business's score (see :func:`rated_open_businesses`) towards five stars. The best of the city
    that the reviewer knows best, and of all cities, fill the list.
    """
    rated = rated_open_businesses(reviews, businesses).drop("categories")
    rated = StoredTable(with_position(rated, [F.asc("business_id")], "number")).rows
    unique = unique_reviews(reviews.select("review_id", "user_id", "business_id", "stars"))
    visits = StoredTable(unique.groupBy("user_id", "business_id").agg(
        F.avg(F.when(F.col("stars").between(1, 5), F.col("stars"))).alias("stars"))).rows

    # candidates travel as lists of (number, score, likeness), and only once: to their reviewer
    candidate = lambda likeness: F.struct("number", "score", likeness.cast("double").alias("likeness"))
    liked = visits.where("stars >= 4").select("user_id", "business_id")
    pairs = cooccurring_pairs(liked, "user_id", "business_id", 2, "a", "b", "both")
    traits = liked.groupBy("business_id").agg(F.count("*").alias("n")).join(
        rated.select("business_id", "number", "score"), "business_id", "left")
    traits = StoredTable(traits.select("business_id", F.struct("business_id", "n", "number", "score").alias("traits"))).rows
    alike = pairs.join(traits.toDF("a", "one"), "a").join(traits.toDF("b", "two"), "b").select("both", F.inline(F.array(
        F.struct(F.col("one").alias("one"), F.col("two").alias("two")), F.struct(F.col("two").alias("one"), F.col("one").alias("two")))))
    alike = alike.where("two.number is not null").select(
        F.col("one.business_id").alias("business_id"), "two.number", "two.score",
        (F.col("both") / F.sqrt(F.col("one.n").cast("double") * F.col("two.n"))).alias("likeness"))
    nearest = top_k_per_group(alike, ["business_id"], [F.desc("likeness"), F.asc("number")], similar)
    itself = rated.select("business_id", candidate(F.lit(None)).alias("c"))  # without likeness: visited
    offers = nearest.select("business_id", candidate(F.col("likeness")).alias("c")).union(itself).groupBy(
        "business_id").agg(F.collect_list("c").alias("found"))
    by_taste = visits.join(offers, "business_id").select("user_id", F.when(F.col("stars") >= 4, F.col("found")).otherwise(
        F.filter("found", lambda c: c.likeness.isNull())).alias("found"))

    cities = current_businesses(businesses.select("business_id", "updated_at", "city")).select("business_id", "city")
    known = visits.select("user_id", "business_id").join(cities, "business_id", "left").groupBy("user_id", "city").count()
    home = known.groupBy("user_id").agg(F.max_by("city", F.when(F.col("city").isNotNull(), F.struct("count", "city"))).alias("city"))
    best = [F.desc("score"), F.desc("reviews"), F.asc("business_id")]
    listed = F.collect_list(candidate(F.lit(0)))
    by_city = top_k_per_group(rated, ["city"], best, 2 * k).groupBy("city").agg(listed.alias("near"))
    overall = top_k(rated, best, 2 * k).agg(listed.alias("anywhere"))
    by_rating = attach_totals(home.join(by_city, "city", "left"), overall).select(
        "user_id", F.concat(F.coalesce("near", F.array()), "anywhere").alias("found"))

    tasks = partitions_for(visits.count(), 50_000)  # lists shuffle small but unpack to some 50 rows a visit
    found = by_taste.union(by_rating).repartition(tasks, "user_id").select("user_id", F.inline("found"))
    new = found.groupBy("user_id", "number", "score").agg(
        F.coalesce(F.sum("likeness"), F.lit(0.0)).alias("likeness"), F.count_if(F.col("likeness").isNull()).alias("visits")).where("visits = 0")
    likeness, score = F.col("likeness"), F.col("score")
    expected = F.round(score + (5 - score) * likeness / (1 + likeness), 6)
    first = top_k_per_group(new.withColumn("expected_stars", expected), ["user_id"], [F.desc("expected_stars"), F.asc("number")], k)
    return first.join(rated.select("number", "business_id", "name"), "number").select(
        "user_id", "rank", "business_id", "name", "expected_stars", F.round("likeness", 6).alias("likeness"))


def run_business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_recommendations(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))
