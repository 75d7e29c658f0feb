"""User SQL with named parameters over the domain tables and named intermediate results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from strata.plans.businesses import current_businesses
from strata.plans.comments import current_comments, flatten_comment_pages
from strata.plans.labels import vote_tally
from strata.plans.reviews import unique_reviews
from strata.sources.sql import sql_over_views
from strata.sources.tables import SCHEMAS, read_table


def domain_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables under their own names plus the named intermediate results:
    ``current_businesses``, ``unique_reviews``, ``comment_occurrences``,
    ``current_comments`` and ``vote_tally``. All are lazy; a query pays only for the views it
    reads."""
    tables = {name: read_table(spark, tables_dir, name) for name in SCHEMAS}
    occ, _ = flatten_comment_pages(tables["comment_pages"])
    tables.update(
        current_businesses=current_businesses(tables["businesses"]),
        unique_reviews=unique_reviews(tables["reviews"]),
        comment_occurrences=occ,
        current_comments=current_comments(occ),
        vote_tally=vote_tally(tables["judgments"]),
    )
    return tables


# Default statement: rated reviews and mean stars per business city since a date, for
# cities with enough reviews.
CITY_REVIEWS_QUERY = """
SELECT c.city, count(*) AS reviews, avg(r.stars) AS avg_stars
FROM unique_reviews r JOIN current_businesses c ON r.business_id = c.business_id
WHERE r.stars BETWEEN :min_stars AND 5 AND r.date >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY c.city
HAVING count(*) >= :min_reviews
"""

CITY_REVIEWS_ARGS: dict[str, Any] = {"min_stars": 1, "since": "2010-01-01", "min_reviews": 5}


def parameterized_sql(spark: SparkSession, tables_dir: str, query: str = CITY_REVIEWS_QUERY,
                      args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``query`` with named parameters (``:name``) over :func:`domain_views`."""
    bound = dict(CITY_REVIEWS_ARGS if args is None and query is CITY_REVIEWS_QUERY else (args or {}))
    return sql_over_views(spark, query, bound, **domain_views(spark, tables_dir))


def run_parameterized_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parameterized_sql(spark, tables_dir)


PARAMETERIZED_SQL_SQL = """
WITH ur AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date) = 1),
cur AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1)
SELECT c.city, count(*)::BIGINT AS reviews, avg(r.stars) AS avg_stars
FROM ur r JOIN cur c ON r.business_id = c.business_id
WHERE r.stars BETWEEN 1 AND 5 AND r.date >= TIMESTAMP '2010-01-01'
GROUP BY c.city HAVING count(*) >= 5
"""
