"""Scraped movie records: catalog tables, genre and actor rankings, co-star pairs, the
combined report, and co-star graph analyses.

Two views of the records are used. *Counted* records are all records with non-null genres
(a re-scraped movie is still one imdb_id, counted once per distinct value). *Kept* records
are one per movie: the latest scrape (ties: larger rating, nulls last, then smaller title),
dropped when its genres are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import bfs_hops, connected_components
from strata.operators.joins import cooccurring_pairs
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k, with_position
from strata.operators.reshape import first_per_key, non_null_set
from strata.session import input_key, job_dir
from strata.sources.files import scan_jsonl_quarantined
from strata.sources.sinks import sink_table, sink_text
from strata.sources.tables import SCHEMAS, read_table

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def counted_records(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("genres").isNotNull())


def _members(records: DataFrame, array_col: str, name: str) -> DataFrame:
    """Distinct (imdb_id, element) rows over non-null elements."""
    return records.select("imdb_id", F.explode(non_null_set(F.col(array_col))).alias(name)).distinct()


def kept_records(movies: DataFrame) -> DataFrame:
    """One record per movie (latest scrape, ties: larger rating nulls last, smaller title),
    without movies whose kept record has null genres. Planned as a ``min_by`` aggregate, so
    a movie scraped many times is reduced inside each task first."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.col("scraped_at"))
    order = [-micros, F.col("rating").isNull(), -F.col("rating"), F.col("title")]
    kept = first_per_key(movies, ["imdb_id"], order)
    return kept.where(F.col("genres").isNotNull())


KEPT_CTE = """kept AS (
  SELECT * FROM movies
  QUALIFY row_number() OVER (PARTITION BY imdb_id
                             ORDER BY scraped_at DESC, rating DESC NULLS LAST, title ASC NULLS FIRST) = 1
)"""


# --- rankings ---------------------------------------------------------------------------

def top_genres(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k genres with the most distinct movies (ties by genre)."""
    per_genre = _members(counted_records(movies), "genres", "genre").groupBy("genre").agg(
        F.count("*").alias("movies")
    )
    return top_k(per_genre, [F.desc("movies"), F.asc("genre")], k)


TOP_GENRES_SQL = """
SELECT genre, count(DISTINCT imdb_id)::BIGINT AS movies
FROM (SELECT imdb_id, unnest(genres) AS genre FROM movies WHERE genres IS NOT NULL)
WHERE genre IS NOT NULL GROUP BY genre ORDER BY movies DESC, genre ASC LIMIT 10
"""


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Distinct movies per release year (null year is its own row), by year."""
    per_year = counted_records(movies).groupBy("year").agg(F.count_distinct("imdb_id").alias("movies"))
    return per_year.orderBy(F.col("year").asc_nulls_first())


MOVIES_PER_YEAR_SQL = """
SELECT year, count(DISTINCT imdb_id)::BIGINT AS movies FROM movies WHERE genres IS NOT NULL
GROUP BY year ORDER BY year ASC NULLS FIRST
"""


def movies_in_genre(movies: DataFrame, genre: str = "Sci-Fi") -> DataFrame:
    """Distinct (title, year, rating) of records listing ``genre`` exactly, best rated first."""
    rows = movies.where(F.array_contains("genres", genre)).select("title", "year", "rating").distinct()
    return rows.orderBy(*movies_in_genre_order())


def movies_in_genre_order():
    return [F.col("rating").desc_nulls_last(), F.col("year").desc_nulls_last(), F.col("title").asc_nulls_last()]


MOVIES_IN_GENRE_SQL = """
SELECT DISTINCT title, year, rating FROM movies WHERE list_contains(genres, 'Sci-Fi')
ORDER BY rating DESC NULLS LAST, year DESC NULLS LAST, title ASC NULLS LAST
"""


def top_actors_since(movies: DataFrame, year: int = 2000, k: int = 10) -> DataFrame:
    """The k actors with the most distinct movies released in or after ``year``."""
    recent = counted_records(movies).where(F.col("year") >= year)
    per_actor = _members(recent, "actors", "actor").groupBy("actor").agg(F.count("*").alias("movies"))
    return top_k(per_actor, [F.desc("movies"), F.asc("actor")], k)


TOP_ACTORS_SINCE_SQL = """
SELECT actor, count(DISTINCT imdb_id)::BIGINT AS movies
FROM (SELECT imdb_id, unnest(actors) AS actor FROM movies WHERE genres IS NOT NULL AND year >= 2000)
WHERE actor IS NOT NULL GROUP BY actor ORDER BY movies DESC, actor ASC LIMIT 10
"""


def costar_pairs(movies: DataFrame, min_movies: int = 3) -> DataFrame:
    """Actor pairs (a < b) listed together by a record of at least ``min_movies`` distinct
    movies, most first. Actors that only different scrapes of a movie list are no pair."""
    casts = counted_records(movies).select("imdb_id", non_null_set(F.col("actors")).alias("cast")).distinct()
    members = casts.select("imdb_id", F.xxhash64("imdb_id", "cast").alias("record"), F.explode("cast").alias("actor"))
    pairs = cooccurring_pairs(members, "record", "actor", min_movies, a="actor_a", b="actor_b", support="movies",
                              counted="imdb_id")
    return pairs.orderBy(*costar_order())


def costar_order():
    return [F.desc("movies"), F.asc("actor_a"), F.asc("actor_b")]


COSTAR_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS record, imdb_id, actors FROM movies WHERE genres IS NOT NULL),
m AS (SELECT DISTINCT record, imdb_id, actor FROM (SELECT record, imdb_id, unnest(actors) AS actor FROM r)
      WHERE actor IS NOT NULL)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(DISTINCT a.imdb_id)::BIGINT AS movies
FROM m a JOIN m b ON a.record = b.record AND a.actor < b.actor
GROUP BY 1, 2 HAVING count(DISTINCT a.imdb_id) >= 3 ORDER BY movies DESC, actor_a, actor_b
"""


# --- catalog ----------------------------------------------------------------------------

def movie_catalog(movies: DataFrame) -> dict[str, DataFrame]:
    """The catalog: ``movie`` (one row per kept movie with distinct genre and actor counts)
    and the bridge tables ``movie_genre`` and ``movie_actor``."""
    kept = kept_records(movies)
    movie = kept.select(
        "imdb_id", "title", "year", "rating",
        F.size(non_null_set(F.col("genres"))).cast("bigint").alias("genre_count"),
        F.coalesce(F.size(non_null_set(F.col("actors"))), F.lit(0)).cast("bigint").alias("actor_count"),
    )
    return {
        "movie": movie,
        "movie_genre": _members(kept, "genres", "genre"),
        "movie_actor": _members(kept, "actors", "actor"),
    }


MOVIE_CATALOG_BUILD_SQL = "WITH " + KEPT_CTE + """
SELECT imdb_id, title, year, rating,
       len(list_distinct(list_filter(genres, lambda x: x IS NOT NULL)))::BIGINT AS genre_count,
       coalesce(len(list_distinct(list_filter(actors, lambda x: x IS NOT NULL))), 0)::BIGINT AS actor_count
FROM kept WHERE genres IS NOT NULL
"""


def write_catalog(catalog: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in catalog.items():
        sink_table(df, f"{out_dir}/{name}")


def read_catalog(spark: SparkSession, catalog_dir: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{catalog_dir}/{n}") for n in ("movie", "movie_genre", "movie_actor")}


def build_movie_catalog(spark: SparkSession, jsonl_path: str, out_dir: str,
                        timestamp_format: str | None = None) -> DataFrame:
    """Read JSON-lines movie records with the declared schema, write the three catalog
    tables (overwriting) and return the stored movie table. Lines that are not records go
    to ``<out_dir>/rejected``."""
    with scan_jsonl_quarantined(spark, jsonl_path, SCHEMAS["movies"], timestamp_format) as (movies, rejected):
        write_catalog(movie_catalog(movies), out_dir)
        rejected.write.mode("overwrite").text(f"{out_dir}/rejected")
    return read_catalog(spark, out_dir)["movie"]


def run_movie_catalog_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalog from the movie table and return the stored movie table."""
    out = out_dir or job_dir(spark, "movie_catalog", input_key(tables_dir))
    write_catalog(movie_catalog(read_table(spark, tables_dir, "movies")), out)
    return read_catalog(spark, out)["movie"]


def top_actors_in_genre(catalog: dict[str, DataFrame], genre: str = "Sci-Fi", k: int = 10) -> DataFrame:
    """From the stored catalog: the k actors with most kept movies in ``genre``."""
    in_genre = catalog["movie_genre"].where(F.col("genre") == genre).select("imdb_id")
    per_actor = catalog["movie_actor"].join(in_genre, "imdb_id", "left_semi").groupBy("actor").agg(
        F.count("*").alias("movies")
    )
    return top_k(per_actor, [F.desc("movies"), F.asc("actor")], k)


TOP_ACTORS_IN_GENRE_SQL = "WITH " + KEPT_CTE + """,
ma AS (SELECT DISTINCT imdb_id, unnest(actors) AS actor FROM kept WHERE genres IS NOT NULL AND list_contains(genres, 'Sci-Fi'))
SELECT actor, count(*)::BIGINT AS movies FROM ma WHERE actor IS NOT NULL
GROUP BY actor ORDER BY movies DESC, actor ASC LIMIT 10
"""


def run_top_actors_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Sci-Fi", k: int = 10,
                            catalog_dir: str | None = None) -> DataFrame:
    """Entry point with job arguments ``genre`` and ``k``, reading the stored catalog (built
    first from the movie table when ``catalog_dir`` is not given)."""
    if catalog_dir is None:
        catalog_dir = job_dir(spark, "movie_catalog", input_key(tables_dir))
        write_catalog(movie_catalog(read_table(spark, tables_dir, "movies")), catalog_dir)
    return top_actors_in_genre(read_catalog(spark, catalog_dir), genre, k)


# --- report -----------------------------------------------------------------------------

REPORT_SECTIONS = ["top_genres", "movies_per_year", "movies_in_genre", "top_actors_since", "costar_pairs"]


def movie_report(movies: DataFrame) -> DataFrame:
    """All five movie results as one long table
    ``section, position, name_a, name_b, year, value``, positions in each result's order."""
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    parts = [
        with_position(top_genres(movies), [F.desc("movies"), F.asc("genre")], at_most=10).select(
            F.lit("top_genres").alias("section"), "position", F.col("genre").alias("name_a"),
            null_s.alias("name_b"), null_i.alias("year"), F.col("movies").cast("double").alias("value")),
        with_position(movies_per_year(movies), [F.col("year").asc_nulls_first()]).select(
            F.lit("movies_per_year").alias("section"), "position", null_s.alias("name_a"),
            null_s.alias("name_b"), "year", F.col("movies").cast("double").alias("value")),
        with_position(movies_in_genre(movies), movies_in_genre_order()).select(
            F.lit("movies_in_genre").alias("section"), "position", F.col("title").alias("name_a"),
            null_s.alias("name_b"), "year", F.col("rating").alias("value")),
        with_position(top_actors_since(movies), [F.desc("movies"), F.asc("actor")], at_most=10).select(
            F.lit("top_actors_since").alias("section"), "position", F.col("actor").alias("name_a"),
            null_s.alias("name_b"), null_i.alias("year"), F.col("movies").cast("double").alias("value")),
        with_position(costar_pairs(movies), costar_order()).select(
            F.lit("costar_pairs").alias("section"), "position", F.col("actor_a").alias("name_a"),
            F.col("actor_b").alias("name_b"), null_i.alias("year"), F.col("movies").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_movie_report(report: DataFrame, path: str) -> None:
    """The report as text: five titled sections of comma-separated rows, in section and
    position order across the folder's part files (no single writer task)."""
    section_no = F.array_position(F.array(*[F.lit(s) for s in REPORT_SECTIONS]), F.col("section"))
    fields = F.concat_ws(
        ",",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("name_a", "name_b", "year", "value")],
    )
    body = report.select(section_no.alias("s"), F.col("position").alias("p"), fields.alias("line"))
    titles = report.select("section").distinct().select(
        section_no.alias("s"), F.lit(0).alias("p"), F.concat(F.lit("== "), F.col("section"), F.lit(" ==")).alias("line")
    )
    # range-partitioned and sorted: the part files, read in name order, are the report
    lines = titles.unionByName(body).orderBy("s", "p")
    sink_text(lines, F.col("line"), path)


def run_movie_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog tables and the report file; return the report rows."""
    movies = read_table(spark, tables_dir, "movies")
    out = out_dir or job_dir(spark, "movie_report", input_key(tables_dir))
    write_catalog(movie_catalog(movies), f"{out}/catalog")
    report = StoredTable(movie_report(movies)).rows
    write_movie_report(report, f"{out}/report")
    return report


# --- per genre and year, per actor and genre ----------------------------------------------

def genre_year_ratings(movies: DataFrame) -> DataFrame:
    """Kept movies and their mean rating per (genre, year)."""
    kept = kept_records(movies).where(F.col("year").isNotNull())
    rows = kept.select("imdb_id", "year", "rating", F.explode(non_null_set(F.col("genres"))).alias("genre"))
    return rows.groupBy("genre", "year").agg(
        F.count("*").cast("bigint").alias("movies"), F.avg("rating").alias("avg_rating")
    )


GENRE_YEAR_RATINGS_SQL = "WITH " + KEPT_CTE + """,
g AS (SELECT DISTINCT imdb_id, year, rating, unnest(genres) AS genre FROM kept
      WHERE genres IS NOT NULL AND year IS NOT NULL)
SELECT genre, year, count(*)::BIGINT AS movies, avg(rating) AS avg_rating
FROM g WHERE genre IS NOT NULL GROUP BY genre, year
"""


def actor_genre_counts(movies: DataFrame) -> DataFrame:
    """Distinct movies per (actor, genre) listed in the same counted record, with the first
    and last year of those movies (over all their counted records)."""
    counted = counted_records(movies)
    pairs = counted.select(
        "imdb_id",
        F.explode(non_null_set(F.col("actors"))).alias("actor"),
        non_null_set(F.col("genres")).alias("gs"),
    ).select("imdb_id", "actor", F.explode("gs").alias("genre")).distinct()
    years = counted.groupBy("imdb_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    return pairs.join(years, "imdb_id").groupBy("actor", "genre").agg(
        F.count("*").cast("bigint").alias("movies"),
        F.min("y0").alias("first_year"),
        F.max("y1").alias("last_year"),
    )


ACTOR_GENRE_COUNTS_SQL = """
WITH c AS (SELECT * FROM movies WHERE genres IS NOT NULL),
a AS (SELECT imdb_id, unnest(actors) AS actor, genres FROM c),
p AS (SELECT DISTINCT imdb_id, actor, unnest(genres) AS genre FROM a WHERE actor IS NOT NULL),
y AS (SELECT imdb_id, min(year) AS y0, max(year) AS y1 FROM c GROUP BY imdb_id)
SELECT actor, genre, count(*)::BIGINT AS movies, min(y0) AS first_year, max(y1) AS last_year
FROM p JOIN y USING (imdb_id) WHERE genre IS NOT NULL GROUP BY actor, genre
"""


# --- co-star graph ------------------------------------------------------------------------

def costar_components(movies: DataFrame) -> DataFrame:
    """Each actor's connected group over shared movies: ``actor, component`` (smallest actor
    of the group) and ``size``."""
    members = _members(counted_records(movies), "actors", "actor")
    labels = connected_components(members, node="actor", group="imdb_id")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("actor", "component", F.col("size").cast("bigint"))


def most_prolific_actor(movies: DataFrame) -> DataFrame:
    """One row ``actor``: most distinct movies among counted records, ties to the smallest."""
    per_actor = _members(counted_records(movies), "actors", "actor").groupBy("actor").agg(F.count("*").alias("n"))
    return top_k(per_actor, [F.desc("n"), F.asc("actor")], 1).select("actor")


def actor_separation(movies: DataFrame) -> DataFrame:
    """Fewest co-star links from the most prolific actor to every reachable actor."""
    members = _members(counted_records(movies), "actors", "actor")
    return bfs_hops(members, most_prolific_actor(movies), node="actor", group="imdb_id")


def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "movies"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the movie table in ``tables_dir``."
    return run


run_top_genres = _run(top_genres)
run_movies_per_year = _run(movies_per_year)
run_movies_in_genre = _run(movies_in_genre)
run_top_actors_since = _run(top_actors_since)
run_costar_pairs = _run(costar_pairs)
run_genre_year_ratings = _run(genre_year_ratings)
run_actor_genre_counts = _run(actor_genre_counts)
run_costar_components = _run(costar_components)
run_actor_separation = _run(actor_separation)
