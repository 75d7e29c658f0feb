"""Business records: current snapshots, category and neighbourhood statistics, category
pairs and snapshot merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import cooccurring_pairs
from strata.operators.lineage import StoredTable
from strata.operators.reshape import explode_with_default, latest_per_key, non_null_set
from strata.operators.upsert import VersionedTable, content_tag
from strata.session import input_key, job_dir
from strata.sources.sinks import sink_tsv
from strata.sources.tables import SCHEMAS, read_table


def current_businesses(businesses: DataFrame) -> DataFrame:
    """The current record of each business: its row with the latest ``updated_at``."""
    return latest_per_key(businesses, ["business_id"], [F.col("updated_at")])


# --- category ratings ------------------------------------------------------------------

def avg_stars_by_category(businesses: DataFrame) -> DataFrame:
    """Unweighted mean rating per category over current records: each category entry
    contributes its business's stars once (a repeated entry twice). Records with null stars
    or no categories contribute nothing."""
    cur = current_businesses(businesses.select("business_id", "updated_at", "stars", "categories"))
    rated = cur.where(F.col("stars").isNotNull() & (F.size("categories") > 0))
    entries = rated.select(F.explode("categories").alias("category"), "stars").where(
        F.col("category").isNotNull()
    )
    return entries.groupBy("category").agg(F.avg("stars").alias("avg_stars"))


AVG_STARS_BY_CATEGORY_SQL = """
WITH cur AS (
  SELECT * FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1
), entries AS (
  SELECT unnest(categories) AS category, stars FROM cur
  WHERE stars IS NOT NULL AND len(categories) > 0
)
SELECT category, avg(stars) AS avg_stars FROM entries WHERE category IS NOT NULL GROUP BY category
"""


# --- neighbourhoods -------------------------------------------------------------------

def neighborhood_stats(businesses: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """Businesses, summed review counts and highly rated businesses per (city,
    neighbourhood), in report order. A business counts once per neighbourhood entry; no
    neighbourhoods means the single neighbourhood ``Unknown``. Cities are kept as is."""
    cur = current_businesses(
        businesses.select("business_id", "updated_at", "city", "neighborhoods", "review_count", "stars")
    )
    rows = cur.select("city", explode_with_default(F.col("neighborhoods")).alias("neighborhood"),
                      "review_count", "stars")
    stats = rows.groupBy("city", "neighborhood").agg(
        F.count("*").alias("businesses"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.count_if(F.col("stars") >= min_stars).alias("high_rated"),
    )
    return stats.orderBy(*neighborhood_order())


def neighborhood_order():
    """Report order: city (nulls first), the three measures descending, neighbourhood."""
    return [
        F.col("city").asc_nulls_first(),
        F.col("businesses").desc(),
        F.col("reviews").desc_nulls_last(),
        F.col("high_rated").desc(),
        F.col("neighborhood").asc_nulls_first(),
    ]

NEIGHBORHOOD_STATS_SQL = """
WITH cur AS (
  SELECT * FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1
), rows AS (
  SELECT city,
         unnest(CASE WHEN len(coalesce(neighborhoods, [])) > 0 THEN neighborhoods ELSE ['Unknown'] END) AS neighborhood,
         review_count, stars
  FROM cur
)
SELECT city, neighborhood, count(*)::BIGINT AS businesses, sum(review_count)::BIGINT AS reviews,
       count(*) FILTER (WHERE stars >= 4.0)::BIGINT AS high_rated
FROM rows GROUP BY city, neighborhood
ORDER BY city ASC NULLS FIRST, businesses DESC, reviews DESC, high_rated DESC, neighborhood ASC NULLS FIRST
"""


def run_neighborhood_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the neighbourhood report and write it as ordered headerless TSV."""
    stats = StoredTable(neighborhood_stats(read_table(spark, tables_dir, "businesses"))).rows.orderBy(*neighborhood_order())
    out = out_dir or job_dir(spark, "neighborhood_stats", input_key(tables_dir))
    sink_tsv(stats, out)
    return stats


# --- category pairs -------------------------------------------------------------------

def category_pairs(businesses: DataFrame, min_businesses: int = 10) -> DataFrame:
    """Unordered category pairs listed together by at least ``min_businesses`` distinct
    businesses (current records; categories as sets of exact strings)."""
    cur = current_businesses(businesses.select("business_id", "updated_at", "categories"))
    members = cur.select("business_id", F.explode(non_null_set(F.col("categories"))).alias("category"))
    return cooccurring_pairs(
        members, "business_id", "category", min_businesses,
        a="category_a", b="category_b", support="businesses",
    )


CATEGORY_PAIRS_SQL = """
WITH cur AS (
  SELECT * FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1
), m AS (
  SELECT DISTINCT business_id, unnest(categories) AS category FROM cur
)
SELECT a.category AS category_a, b.category AS category_b, count(*)::BIGINT AS businesses
FROM m a JOIN m b ON a.business_id = b.business_id AND a.category < b.category
WHERE a.category IS NOT NULL AND b.category IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
"""


# --- snapshot merge -------------------------------------------------------------------

def merge_business_snapshots(spark: SparkSession, table_path: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Upsert snapshot batches ``[(tag, frame), ...]`` into the stored business table and
    return its current contents. Re-applying a tag is a no-op."""
    table = VersionedTable(spark, table_path, SCHEMAS["businesses"], lambda rows: current_businesses(rows.drop("_version")))
    for tag, batch in batches:
        table.merge(batch, tag)
    return table.read()


def snapshot_batches(businesses: DataFrame, n_batches: int = 3) -> list[tuple[str, DataFrame]]:
    """Cut a table into ``n_batches`` consecutive slices of its row order."""
    numbered = businesses.withColumn("_pos", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) // n_batches + 1
    out = []
    for i in range(n_batches):
        part = numbered.where((F.col("_pos") >= lo + i * step) & (F.col("_pos") < lo + (i + 1) * step))
        part = part.drop("_pos")
        out.append((content_tag(part), part))
    return out


def run_business_snapshot_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the business table, in slices of its row order, into a stored keyed table."""
    businesses = read_table(spark, tables_dir, "businesses")
    path = table_path or job_dir(spark, "business_snapshot_merge", input_key(tables_dir), "table")
    return merge_business_snapshots(spark, path, snapshot_batches(businesses))


BUSINESS_SNAPSHOT_MERGE_SQL = """
SELECT * FROM businesses
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) = 1
"""


# --- history --------------------------------------------------------------------------

def business_versions(snapshots: DataFrame) -> DataFrame:
    """Every version of each business record with the time span in which it was valid.

    A version starts with a business's first snapshot, or with one that differs from the
    snapshot before it in anything but ``updated_at`` (nulls are equal, arrays compare in order).
    It lasts from ``valid_from`` until the next one starts, ``valid_to``, null for the last.
    Repeated rows count once.
    """
    by_time = Window.partitionBy("business_id").orderBy("updated_at")
    content = [c for c in SCHEMAS["businesses"].names if c not in ("business_id", "updated_at")]
    state = F.struct(*content)
    marked = snapshots.select(*SCHEMAS["businesses"].names).distinct().withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(by_time)))
    return marked.where(~F.col("_same")).select(
        "business_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"), *content)


def merge_business_history(spark: SparkSession, table_path: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add snapshot batches ``[(tag, frame), ...]`` to the stored history and return all versions.

    The snapshots themselves are stored and versions derived from them when read, so a snapshot
    that arrives late takes its place by time and may split or join versions. Re-applying a tag
    is a no-op."""
    table = VersionedTable(spark, table_path, SCHEMAS["businesses"], business_versions,
                           condense=lambda rows: rows.drop("_version").distinct())
    for tag, batch in batches:
        table.merge(batch, tag)
    return table.read()


def run_business_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the business table, in slices of its row order, into a stored history."""
    path = table_path or job_dir(spark, "business_history", input_key(tables_dir), "table")
    return merge_business_history(spark, path, snapshot_batches(read_table(spark, tables_dir, "businesses")))


BUSINESS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM businesses),
m AS (SELECT *, row_number() OVER w AS k,
             lag({'a': name, 'b': city, 'c': state, 'd': neighborhoods, 'e': categories, 'f': review_count, 'g': stars, 'h': is_open}) OVER w
               IS DISTINCT FROM {'a': name, 'b': city, 'c': state, 'd': neighborhoods, 'e': categories, 'f': review_count, 'g': stars, 'h': is_open} AS changed
      FROM s WINDOW w AS (PARTITION BY business_id ORDER BY updated_at))
SELECT business_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY business_id ORDER BY updated_at) AS valid_to,
       name, city, state, neighborhoods, categories, review_count, stars, is_open
FROM m WHERE changed OR k = 1
"""


def run_avg_stars_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_stars_by_category(read_table(spark, tables_dir, "businesses"))


def run_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_pairs(read_table(spark, tables_dir, "businesses"))
