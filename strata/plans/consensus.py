"""Crowd answers weighed by how reliable each worker is, the dataset labelled with them, workers
who answer suspiciously fast, and the comments to hand to the crowd next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_blank
from strata.operators.joins import attach_totals
from strata.operators.lineage import StoredTable, partitions_for, shuffle_partitions
from strata.operators.ordering import with_position
from strata.plans.comments import CLEAN_COMMENTS_SQL, clean_comments, clean_text, current_comments, flatten_comment_pages
from strata.plans.labels import ATTACK_CODES, assignments, majority_labels
from strata.session import input_key, job_dir
from strata.sources.sinks import sink_csv, sink_table
from strata.sources.tables import read_table

COMMENT = ["post_id", "comment_id"]
COMMENTS_PER_PARTITION = 500_000


def attack_votes(judgments: DataFrame) -> DataFrame:
    """Assignments with a valid code, counted per comment, worker and whether they say attack:
    ``post_id, comment_id, worker_id, attack, n``, and ``raters`` and ``attacks`` of the comment."""
    usable = assignments(judgments.select("assignment_id", "worker_id", *COMMENT, "answer")).where(F.size("codes") > 0)
    attack = F.arrays_overlap("codes", F.array(*[F.lit(c) for c in ATTACK_CODES]))
    votes = usable.groupBy(*COMMENT, "worker_id", attack.alias("attack")).agg(F.count("*").alias("n"))
    comments = votes.groupBy(*COMMENT).agg(
        F.sum("n").alias("raters"), F.sum(F.when(F.col("attack"), F.col("n")).otherwise(0)).alias("attacks"))
    return votes.join(comments.hint("merge"), COMMENT)


def rate_workers(votes: DataFrame) -> DataFrame:
    """``worker_id, h, f``: how often each worker says attack when ``p`` holds it for one, and when
    not; ``mass`` adds up to the sum of ``p`` over all comments."""
    p, n, says = F.col("p"), F.col("n"), F.col("attack")
    total = lambda x: F.sum(n * x)
    return votes.groupBy("worker_id").agg(
        ((4 + total(F.when(says, p).otherwise(0))) / (5 + total(p))).alias("h"),
        ((1 + total(F.when(says, 1 - p).otherwise(0))) / (5 + total(1 - p))).alias("f"),
        F.sum(n * p / F.col("raters")).alias("mass"))


def weigh_comments(votes: DataFrame, workers: DataFrame, comments: int) -> DataFrame:
    """``post_id, comment_id, p``: each comment's attack probability given the workers' rates."""
    prior = F.col("prior")
    evidence = lambda rate: F.sum(F.col("n") * F.ln(F.when(F.col("attack"), F.col(rate)).otherwise(1 - F.col(rate))))
    weighed = votes.join(workers.select("worker_id", "h", "f").hint("merge"), "worker_id").groupBy(*COMMENT).agg(
        (evidence("f") - evidence("h")).alias("against"))
    weighed = attach_totals(weighed, workers.agg((F.sum("mass") / comments).alias("prior")))
    odds = F.exp(F.ln(1 - prior) - F.ln(prior) + F.col("against"))
    return weighed.select(*COMMENT, F.when(prior <= 0, 0.0).when(prior >= 1, 1.0).otherwise(1 / (1 + odds)).alias("p"))


def crowd_consensus(judgments: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Attack probability per judged comment, and the workers' rates behind it.

    Expectation-maximisation: every comment starts from the share of its assignments that say
    attack. Each round rates the workers by the comments' probabilities, with mild prior counts,
    and then the comments by their workers' rates. Only the rates, one row per worker, are stored
    between rounds. Products over assignments are sums of logarithms, so any number of raters works.
    The joins ask for a sort-merge join: broadcasts of all comments, once a round, would add up on
    the driver.

    Returns ``post_id, comment_id, raters, attack_votes, attack_probability, attack`` for every
    comment with a usable assignment, and ``worker_id, h, f`` of the last round.
    """
    votes = StoredTable(attack_votes(judgments)).rows
    comments = votes.select(*COMMENT).distinct().count()
    with shuffle_partitions(judgments.sparkSession, partitions_for(comments, COMMENTS_PER_PARTITION)):
        workers = StoredTable(rate_workers(votes.withColumn("p", F.col("attacks") / F.col("raters"))))
        for _ in range(rounds - 1):
            p = weigh_comments(votes, workers.rows, comments)
            before, workers = workers, StoredTable(rate_workers(votes.join(p.hint("merge"), COMMENT)))
            before.drop()
    p = weigh_comments(votes, workers.rows, comments)
    result = votes.select(*COMMENT, "raters", F.col("attacks").alias("attack_votes")).distinct().join(
        p.hint("merge"), COMMENT)
    return result.select(*COMMENT, "raters", "attack_votes", F.col("p").alias("attack_probability"),
                         (F.col("p") > 0.5).alias("attack")), workers.rows.select("worker_id", "h", "f")


def run_crowd_consensus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weigh the answers and store every worker's rates under ``workers``."""
    consensus, workers = crowd_consensus(read_table(spark, tables_dir, "judgments"))
    sink_table(workers, f"{out_dir or job_dir(spark, 'crowd_consensus', input_key(tables_dir))}/workers")
    return consensus.drop("attack_votes")


def annotated_comments(consensus: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged comments with their emoji-free current text, and those without a text, with the
    ``reason``: not stored, no text, or nothing but white space once cleaned."""
    texts = current_comments(flatten_comment_pages(pages)[0]).select(
        "comment_id", F.lit(True).alias("stored"), clean_text(F.col("message")).alias("comment"))
    joined = consensus.join(texts.hint("merge"), "comment_id", "left").withColumn(
        "reason", F.when(F.col("stored").isNull(), "comment is not stored").when(
            F.col("comment").isNull(), "comment has no text").when(is_blank(F.col("comment")), "comment is blank"))
    labelled = joined.where("reason is null").select(
        *COMMENT, "comment", "raters", "attack_votes", "attack_probability", "attack")
    return labelled, joined.where("reason is not null").select(*COMMENT, "raters", "reason")


def run_annotated_comments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled dataset to ``labelled`` and judged comments without text to ``set_aside``."""
    out = out_dir or job_dir(spark, "annotated_comments", input_key(tables_dir))
    consensus, _ = crowd_consensus(read_table(spark, tables_dir, "judgments"))
    labelled, aside = annotated_comments(StoredTable(consensus).rows, read_table(spark, tables_dir, "comment_pages"))
    sink_table(labelled, f"{out}/labelled")
    sink_table(aside, f"{out}/set_aside")
    return spark.read.schema(labelled.schema).parquet(f"{out}/labelled")


def worker_speed_outliers(judgments: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Workers whose median work time is below ``ratio`` times the median of all workers'
    medians: ``worker_id, assignments, median_seconds, typical_seconds, agree``.

    ``agree`` is the share of the worker's assignments with votes that include the comment's
    majority code, null without any. The medians are exact and come from counts of equal times,
    which every task adds up for itself, so no worker's rows meet in one task.
    """
    judgments = judgments.select("assignment_id", "worker_id", *COMMENT, "work_time_s", "answer")
    single = assignments(judgments)
    voted = F.size("codes") > 0
    times = StoredTable(single.groupBy("worker_id").agg(
        F.count("*").alias("assignments"), F.median("work_time_s").alias("median_seconds"))).rows
    fast = attach_totals(times, times.agg(F.median("median_seconds").alias("typical_seconds"))).where(
        F.col("median_seconds") < ratio * F.col("typical_seconds"))
    majority = majority_labels(judgments.withColumn("pagename", F.lit(None).cast("string"))).select(*COMMENT, "top_code")
    agree = single.where(voted).join(fast.select("worker_id"), "worker_id", "left_semi").join(majority, COMMENT).groupBy(
        "worker_id").agg(F.avg(F.array_contains("codes", F.col("top_code")).cast("double")).alias("agree"))
    return fast.join(agree, "worker_id", "left")


def run_worker_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worker_speed_outliers(read_table(spark, tables_dir, "judgments"))


WORKER_SPEED_OUTLIERS_SQL = """
WITH a AS (
  SELECT DISTINCT assignment_id, worker_id, post_id, comment_id, work_time_s,
         list_filter(list_transform(list_filter(string_split(coalesce(answer, ''), '|'), lambda p: regexp_full_match(p, '[0-9]+')),
                                    lambda p: TRY_CAST(p AS INTEGER)), lambda c: c BETWEEN 1 AND 6) AS codes
  FROM judgments
), w AS (SELECT worker_id, count(*) AS assignments, median(work_time_s) AS median_seconds FROM a GROUP BY 1),
t AS (SELECT median(median_seconds) AS typical_seconds FROM w),
top AS (SELECT post_id, comment_id, code FROM (SELECT post_id, comment_id, unnest(codes) AS code FROM a)
        GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY post_id, comment_id ORDER BY count(*) DESC, code) = 1),
g AS (SELECT worker_id, avg(list_contains(codes, code)::INTEGER) AS agree
      FROM a JOIN top USING (post_id, comment_id) WHERE len(codes) > 0 GROUP BY 1)
SELECT w.worker_id, assignments, median_seconds, typical_seconds, agree
FROM w CROSS JOIN t LEFT JOIN g ON w.worker_id = g.worker_id WHERE median_seconds < 0.5 * typical_seconds
"""


def annotation_batches(comments: DataFrame, judgments: DataFrame, raters: int = 3, size: int = 100,
                       seed: int = 12345) -> DataFrame:
    """Clean comments with fewer than ``raters`` usable assignments, in batches of ``size``:
    ``batch, pagename, post_id, comment_id, comment, missing``.

    The order is that of the annotation sample, by a seeded digest of the id, so the same input
    gives the same batches.
    """
    usable = assignments(judgments.select("assignment_id", "comment_id", "answer")).where(F.size("codes") > 0)
    answered = usable.groupBy("comment_id").agg(F.count("*").alias("answers"))
    missing = (raters - F.coalesce("answers", F.lit(0))).cast("int")
    open_comments = comments.join(answered, "comment_id", "left").withColumn("missing", missing).where("missing > 0")
    order = [F.md5(F.concat(F.lit(f"{seed}:"), "comment_id")), F.col("comment_id")]
    placed = with_position(open_comments, order, "place", kind="bigint")
    return placed.select(F.expr(f"(place - 1) div {size} + 1").alias("batch"), "pagename", "post_id", "comment_id",
                         "comment", "missing")


def run_annotation_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the batches as CSV with header and quoted text. No batch is split over two files."""
    comments = clean_comments(read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "comment_pages"))
    batches = StoredTable(annotation_batches(comments, read_table(spark, tables_dir, "judgments"))).rows
    sink_csv(batches.repartitionByRange("batch").sortWithinPartitions("batch"),
             out_dir or job_dir(spark, "annotation_batches", input_key(tables_dir)))
    return batches


ANNOTATION_BATCHES_SQL = """
WITH a AS (
  SELECT comment_id, count(DISTINCT assignment_id) AS answers FROM (
    SELECT assignment_id, comment_id, unnest(string_split(answer, '|')) AS code FROM judgments)
  WHERE regexp_full_match(code, '[0-9]+') AND TRY_CAST(code AS INTEGER) BETWEEN 1 AND 6 GROUP BY 1
), m AS (SELECT c.*, 3 - coalesce(answers, 0) AS missing FROM (""" + CLEAN_COMMENTS_SQL + """) c LEFT JOIN a USING (comment_id))
SELECT (row_number() OVER (ORDER BY md5('12345:' || comment_id), comment_id) - 1) // 100 + 1 AS batch,
       pagename, post_id, comment_id, comment, missing::INTEGER AS missing
FROM m WHERE missing > 0
"""
