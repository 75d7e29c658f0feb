"""Crowd-work judgments on comments: vote tallies, agreement rates, majority labels and
per-worker agreement.

An answer is a ``|``-joined list of codes: 1 attack on the recipient, 2 attack on a third
party, 3 quoted attack, 4 other attack, 5 no attack, 6 not English. Each piece that is an
integer from 1 to 6 is one vote; anything else is ignored. Each assignment counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable
from strata.operators.reshape import project_rename
from strata.session import input_key, job_dir
from strata.sources.files import scan_csv
from strata.sources.sinks import sink_csv, sink_text
from strata.sources.tables import read_table

CODES = range(1, 7)
ATTACK_CODES = (1, 2, 3, 4)
ANSWER_COLUMNS = [f"answer_{c}" for c in CODES]

# Column names of a crowd-work result file and their names here.
RESULT_FILE_COLUMNS = {
    "AssignmentId": "assignment_id",
    "HITId": "hit_id",
    "WorkerId": "worker_id",
    "Input.pagename": "pagename",
    "Input.post_id": "post_id",
    "Input.comment_id": "comment_id",
    "Answer.question": "answer",
    "AcceptTime": "accept_time",
    "SubmitTime": "submit_time",
    "WorkTimeInSeconds": "work_time_s",
}


def vote_codes(answer: Column) -> Column:
    """Array of the valid codes (1-6) in an answer, repeats kept; empty for null."""
    pieces = F.split(F.coalesce(answer, F.lit("")), r"\|")
    valid = F.filter(pieces, lambda p: p.rlike(r"^[0-9]+$"))
    codes = F.transform(valid, lambda p: p.try_cast("int"))
    return F.filter(codes, lambda c: c.between(1, 6))


def votes_for(codes: Column, code: int) -> Column:
    """Number of votes for ``code`` in an array of codes."""
    return F.size(F.filter(codes, lambda x: x == F.lit(code)))


def assignments(judgments: DataFrame) -> DataFrame:
    """One row per assignment with its ``codes`` array. Repeated rows of an assignment are
    identical copies, so a hash-based ``distinct`` removes them; callers select the columns
    they need first, with ``assignment_id`` among them."""
    return judgments.distinct().withColumn("codes", vote_codes(F.col("answer")))


def vote_tally(judgments: DataFrame) -> DataFrame:
    """Votes per judged comment for each code: ``pagename, post_id, comment_id,
    answer_1 .. answer_6`` (pagename is the smallest of the comment's rows)."""
    needed = judgments.select("assignment_id", "pagename", "post_id", "comment_id", "answer")
    a = assignments(needed).select(
        "pagename", "post_id", "comment_id",
        *[votes_for(F.col("codes"), c).alias(f"v{c}") for c in CODES],
    )
    return a.groupBy("post_id", "comment_id").agg(
        F.min("pagename").alias("pagename"),
        *[F.sum(f"v{c}").cast("bigint").alias(f"answer_{c}") for c in CODES],
    ).select("pagename", "post_id", "comment_id", *ANSWER_COLUMNS)


_ASSIGNMENTS_CTE = """a AS (
  SELECT * FROM judgments QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY submit_time) = 1
), v AS (
  SELECT a.*, list_filter(list_transform(list_filter(string_split(coalesce(answer, ''), '|'), lambda p: regexp_full_match(p, '[0-9]+')),
                                         lambda p: TRY_CAST(p AS INTEGER)), lambda c: c BETWEEN 1 AND 6) AS codes
  FROM a
)"""

VOTE_TALLY_SQL = "WITH " + _ASSIGNMENTS_CTE + """
SELECT min(pagename) AS pagename, post_id, comment_id,
""" + ",\n".join(
    f"       sum(len(list_filter(codes, lambda x: x = {c})))::BIGINT AS answer_{c}" for c in CODES
) + """
FROM v GROUP BY post_id, comment_id
"""


def agreement_rates(tally: DataFrame, raters: int = 3, attack_codes=(1, 2)) -> DataFrame:
    """One row of cell-based rates over the tally: cells equal to ``raters`` across all
    codes, and cells of the attack codes at >= 2 and >= 1 votes, each over the number of
    comments (so a rate can exceed 1). All null for an empty tally."""
    c = F.count("*").cast("double")
    unanimous = sum(F.count_if(F.col(f"answer_{k}") == raters) for k in CODES)
    two = sum(F.count_if(F.col(f"answer_{k}") >= 2) for k in attack_codes)
    one = sum(F.count_if(F.col(f"answer_{k}") >= 1) for k in attack_codes)
    return tally.agg(
        F.try_divide(unanimous.cast("double"), c).alias("unanimous"),
        F.try_divide(two.cast("double"), c).alias("attack_two_plus"),
        F.try_divide(one.cast("double"), c).alias("attack_one_plus"),
    )


AGREEMENT_RATES_SQL = "WITH t AS (" + VOTE_TALLY_SQL + """)
SELECT (""" + " + ".join(f"count(*) FILTER (WHERE answer_{k} = 3)" for k in CODES) + """)::DOUBLE / nullif(count(*), 0) AS unanimous,
       (count(*) FILTER (WHERE answer_1 >= 2) + count(*) FILTER (WHERE answer_2 >= 2))::DOUBLE / nullif(count(*), 0) AS attack_two_plus,
       (count(*) FILTER (WHERE answer_1 >= 1) + count(*) FILTER (WHERE answer_2 >= 1))::DOUBLE / nullif(count(*), 0) AS attack_one_plus
FROM t
"""


def majority_labels(judgments: DataFrame) -> DataFrame:
    """Per comment with votes: total votes, the most voted code (ties to the smaller code),
    its votes, and whether it is an attack code."""
    tally = vote_tally(judgments)
    cells = F.array(*[F.col(c) for c in ANSWER_COLUMNS])
    top_votes = F.greatest(*[F.col(c) for c in ANSWER_COLUMNS])
    votes = sum(F.col(c) for c in ANSWER_COLUMNS)
    out = tally.select(
        "post_id", "comment_id",
        votes.cast("bigint").alias("votes"),
        F.array_position(cells, top_votes).cast("int").alias("top_code"),
        top_votes.cast("bigint").alias("top_votes"),
    ).where(F.col("votes") > 0)
    return out.withColumn("attack", F.col("top_code").isin(*ATTACK_CODES))


MAJORITY_LABELS_SQL = "WITH t AS (" + VOTE_TALLY_SQL + """),
m AS (SELECT post_id, comment_id, answer_1 + answer_2 + answer_3 + answer_4 + answer_5 + answer_6 AS votes,
             greatest(answer_1, answer_2, answer_3, answer_4, answer_5, answer_6) AS top_votes,
             [answer_1, answer_2, answer_3, answer_4, answer_5, answer_6] AS cells FROM t)
SELECT post_id, comment_id, votes::BIGINT AS votes, list_position(cells, top_votes)::INTEGER AS top_code,
       top_votes::BIGINT AS top_votes, list_position(cells, top_votes) <= 4 AS attack
FROM m WHERE votes > 0
"""


def worker_agreement(judgments: DataFrame) -> DataFrame:
    """Per worker: assignments, those with votes, the share of voted assignments whose votes
    include the comment's majority code, and mean work time."""
    a = assignments(judgments.select("assignment_id", "worker_id", "post_id", "comment_id", "work_time_s", "answer"))
    maj = majority_labels(judgments).select("post_id", "comment_id", "top_code")
    j = a.join(maj, ["post_id", "comment_id"], "left")
    voted = F.size("codes") > 0
    agree = voted & F.coalesce(F.array_contains("codes", F.col("top_code")), F.lit(False))
    return j.groupBy("worker_id").agg(
        F.count("*").alias("assignments"),
        F.count_if(voted).alias("voted"),
        F.try_divide(F.count_if(agree).cast("double"), F.count_if(voted).cast("double")).alias("agree"),
        F.avg(F.col("work_time_s").cast("double")).alias("mean_seconds"),
    )


WORKER_AGREEMENT_SQL = "WITH " + _ASSIGNMENTS_CTE + """,
m AS (""" + MAJORITY_LABELS_SQL.replace("WITH t AS (", "WITH t0 AS (", 1).replace("FROM t)", "FROM t0)", 1) + """)
SELECT v.worker_id, count(*)::BIGINT AS assignments,
       count(*) FILTER (WHERE len(v.codes) > 0)::BIGINT AS voted,
       (count(*) FILTER (WHERE len(v.codes) > 0 AND list_contains(v.codes, m.top_code)))::DOUBLE
         / nullif(count(*) FILTER (WHERE len(v.codes) > 0), 0) AS agree,
       avg(v.work_time_s::DOUBLE) AS mean_seconds
FROM v LEFT JOIN m ON v.post_id = m.post_id AND v.comment_id = m.comment_id
GROUP BY v.worker_id
"""


def read_result_file(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a crowd-work result CSV (header, dotted column names, UTF-8 or ISO-8859-1) and
    rename its columns to the judgment schema."""
    raw = scan_csv(spark, path, encoding=encoding)
    present = {k: v for k, v in RESULT_FILE_COLUMNS.items() if k in raw.columns}
    renamed = project_rename(raw, present)
    casts = {
        "accept_time": "timestamp_ntz", "submit_time": "timestamp_ntz", "work_time_s": "int",
    }
    return renamed.select(*[
        F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in renamed.columns
    ])


def write_rates(rates: DataFrame, path: str) -> None:
    """Three text lines, one per rate, with two decimals."""
    lines = rates.select(F.explode(F.array(
        F.format_string("unanimous: %.2f", F.col("unanimous")),
        F.format_string("attack_two_plus: %.2f", F.col("attack_two_plus")),
        F.format_string("attack_one_plus: %.2f", F.col("attack_one_plus")),
    )).alias("line"))
    sink_text(lines, F.col("line"), path, single_file=True)


def crowd_label_job(spark: SparkSession, result_csv: str, out_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """The whole crowd-label job: read the result file, write the vote tally as CSV with
    header, then the three agreement-rate lines; returns the rates row."""
    judgments = read_result_file(spark, result_csv, encoding)
    sink_csv(vote_tally(judgments), f"{out_dir}/tally")
    tally = spark.read.option("header", "true").schema(
        "pagename string, post_id string, comment_id string, "
        + ", ".join(f"{c} bigint" for c in ANSWER_COLUMNS)
    ).csv(f"{out_dir}/tally")
    rates = StoredTable(agreement_rates(tally)).rows
    write_rates(rates, f"{out_dir}/rates")
    return rates


def vote_tally_job(spark: SparkSession, result_csv: str, out_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the crowd-work result file with its header and write the tally as CSV."""
    tally = StoredTable(vote_tally(read_result_file(spark, result_csv, encoding))).rows
    sink_csv(tally, out_dir)
    return tally


def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "judgments"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the judgments table in ``tables_dir``."
    return run


run_vote_tally = _run(vote_tally)
run_majority_labels = _run(majority_labels)
run_worker_agreement = _run(worker_agreement)


def run_agreement_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Agreement rates over the tally, written as three lines with two decimals."""
    rates = StoredTable(agreement_rates(vote_tally(read_table(spark, tables_dir, "judgments")))).rows
    write_rates(rates, out_dir or job_dir(spark, "agreement_rates", input_key(tables_dir)))
    return rates
