"""Streaming jobs. Each ``*_stream*`` function starts (or resumes) one streaming query over a
source folder, processes every file available now, stops, and returns the stored result.

Stateful parts (running counts, de-duplication of re-delivered rows) live in Spark's state
store inside the checkpoint, split into ``state_partitions`` parts (fixed when a query first
starts; by default the session's shuffle partition count); each micro-batch's changed keys are merged into a stored table
as one version tagged with the batch id. If the job stops between writing a version and
committing the batch, the restarted job replays the batch, finds the tag, and skips it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import is_blank
from strata.operators.lineage import shuffle_partitions
from strata.operators.reshape import latest_per_key
from strata.operators.upsert import VersionedTable, newest_batch
from strata.plans.comments import chosen_posts, clean_text, flatten_comment_pages, DEFAULT_SINCE, DEFAULT_UNTIL
from strata.plans.labels import ANSWER_COLUMNS, CODES, vote_codes, votes_for
from strata.plans.text import words
from strata.sources.sinks import sink_table
from strata.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads and keeps its data, and how it is triggered.

    With ``interval`` unset a job processes every file available now, stops and returns the
    stored result (suited to scheduled runs). With ``interval`` set (e.g. ``"1 minute"``) it
    keeps running with that processing-time trigger and returns the running
    ``StreamingQuery``; read the result with :func:`read_store` or the job's reader.
    """

    source: str        # folder receiving Parquet files
    store: str         # versioned result table
    checkpoint: str    # streaming checkpoint (offsets, commits, state)
    quarantine: str | None = None
    interval: str | None = None


def _start(writer, paths: StreamPaths, name: str):
    writer = writer.option("checkpointLocation", paths.checkpoint).queryName(name)
    if paths.interval:
        return writer.trigger(processingTime=paths.interval).start()
    return writer.trigger(availableNow=True).start()


def _run_update_stream(spark: SparkSession, updates: DataFrame, paths: StreamPaths, key: list[str],
                       schema: T.StructType, name: str, state_partitions: int | None = None) -> DataFrame:
    table = VersionedTable(spark, paths.store, schema, newest_batch(key))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"epoch-{batch_id}")

    with shuffle_partitions(spark, state_partitions):
        query = _start(updates.writeStream.outputMode("update").foreachBatch(merge), paths, name)
    if paths.interval:
        return query
    query.awaitTermination()
    return table.read()


def read_store(spark: SparkSession, store: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The current rows of a running count that a job keeps in ``store``."""
    return VersionedTable(spark, store, schema, newest_batch(key)).read()


def _source(spark: SparkSession, paths: StreamPaths, table: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(paths.source)
    )


# --- word counts ------------------------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def word_count_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1000,
                      state_partitions: int | None = None) -> DataFrame:
    """Running word counts (as in :func:`strata.plans.text.word_count`) over text lines
    arriving as Parquet files with ``line_id, value``."""
    lines = _source(spark, paths, "text_lines", files_per_batch)
    counts = words(lines).groupBy("word").agg(F.count("*").alias("n"))
    return _run_update_stream(spark, counts, paths, ["word"], WORD_COUNT_SCHEMA, "word_count_stream",
                              state_partitions)


# --- vote tally ---------------------------------------------------------------------------

TALLY_SCHEMA = T.StructType(
    [T.StructField("pagename", T.StringType()), T.StructField("post_id", T.StringType()),
     T.StructField("comment_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ANSWER_COLUMNS]
)


def judgment_stream_tally(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1000,
                          state_partitions: int | None = None) -> DataFrame:
    """The vote tally kept current from arriving crowd results. Assignments are
    de-duplicated in the state store, so a repeat is never counted twice, also after a
    restart."""
    rows = _source(spark, paths, "judgments", files_per_batch).dropDuplicates(["assignment_id"])
    votes = rows.select(
        "pagename", "post_id", "comment_id",
        *[votes_for(vote_codes(F.col("answer")), c).alias(f"v{c}") for c in CODES],
    )
    tally = votes.groupBy("post_id", "comment_id").agg(
        F.min("pagename").alias("pagename"),
        *[F.sum(f"v{c}").cast("bigint").alias(f"answer_{c}") for c in CODES],
    )
    return _run_update_stream(spark, tally, paths, ["post_id", "comment_id"], TALLY_SCHEMA, "judgment_stream_tally",
                              state_partitions)


# --- team yards -------------------------------------------------------------------------

TEAM_YARDS_SCHEMA = T.StructType([
    T.StructField("GameID", T.LongType()), T.StructField("team", T.StringType()),
    T.StructField("plays", T.LongType()), T.StructField("yards", T.LongType()),
])


def play_stream_team_yards(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1000,
                           state_partitions: int | None = None) -> DataFrame:
    """Plays and yards per (game, offense) kept current from the play feed; every row counts
    as given."""
    plays = _source(spark, paths, "plays", files_per_batch).where(F.col("posteam").isNotNull())
    totals = plays.groupBy("GameID", F.col("posteam").alias("team")).agg(
        F.count("*").alias("plays"), F.sum("YardsGained").cast("bigint").alias("yards")
    )
    return _run_update_stream(spark, totals, paths, ["GameID", "team"], TEAM_YARDS_SCHEMA, "play_stream_team_yards",
                              state_partitions)


# --- daily review counts ------------------------------------------------------------------

DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("reviews", T.LongType()),
])


def review_stream_daily_counts(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1000,
                               state_partitions: int | None = None) -> DataFrame:
    """Distinct reviews per (business, calendar day) from the review stream. Late rows of
    any age count in their own day; re-delivered reviews are dropped in the state store."""
    reviews = _source(spark, paths, "reviews", files_per_batch).where(F.col("date").isNotNull())
    unique = reviews.dropDuplicates(["review_id"])
    counts = unique.groupBy("business_id", F.to_date("date").alias("day")).agg(F.count("*").alias("reviews"))
    return _run_update_stream(spark, counts, paths, ["business_id", "day"], DAILY_COUNTS_SCHEMA,
                              "review_stream_daily_counts", state_partitions)


# --- cleaned comments ---------------------------------------------------------------------

COMMENT_RESULT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("pagename", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("comment", T.StringType()),
    T.StructField("kept", T.BooleanType()),
])


def comment_stream_clean(spark: SparkSession, paths: StreamPaths, posts: DataFrame, pagename: str | None = None,
                         since=DEFAULT_SINCE, until=DEFAULT_UNTIL, files_per_batch: int = 1000,
                         state_partitions: int | None = None) -> DataFrame:
    """Cleaned comments kept current while comment pages arrive. Each micro-batch is
    flattened (invalid pages to the quarantine), reduced to its newest occurrence per
    comment and merged into the stored result, where a newer occurrence replaces an older
    one whatever the arrival order. Returns the current cleaned comments."""
    chosen = chosen_posts(posts, pagename, since, until)
    table = VersionedTable(
        spark, paths.store, COMMENT_RESULT_SCHEMA,
        lambda rows: latest_per_key(rows, ["comment_id"], [F.col("fetched_at"), F.col("page_id")]))

    def merge(pages: DataFrame, batch_id: int) -> None:
        tag = f"epoch-{batch_id}"
        if tag in table.applied_tags():
            return
        occ, quarantine = flatten_comment_pages(pages)
        if paths.quarantine:
            sink_table(quarantine, f"{paths.quarantine}/{tag}")
        newest = latest_per_key(
            occ.select("comment_id", "post_id", "page_id", "fetched_at", "message"),
            ["comment_id"], [F.col("fetched_at"), F.col("page_id")],
        )
        cleaned = newest.join(chosen, "post_id", "left").select(
            "comment_id", "post_id", "pagename", "page_id", "fetched_at",
            clean_text(F.col("message")).alias("comment"),
        ).withColumn(
            "kept",
            F.col("pagename").isNotNull() & F.col("comment").isNotNull()
            & ~F.coalesce(is_blank(F.col("comment")), F.lit(True)),
        )
        table.merge(cleaned, tag)

    pages = _source(spark, paths, "comment_pages", files_per_batch)
    with shuffle_partitions(spark, state_partitions):
        query = _start(pages.writeStream.foreachBatch(merge), paths, "comment_stream_clean")
    if paths.interval:
        return query
    query.awaitTermination()
    return current_clean_comments(table.read())


def current_clean_comments(stored: DataFrame) -> DataFrame:
    """The cleaned comments held in the stored result of :func:`comment_stream_clean`."""
    return stored.where("kept").select("pagename", "post_id", "comment_id", "comment")
