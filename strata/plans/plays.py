"""Football play-by-play: yard margins, run/pass ratios, penalties, passer rates and
per-game totals. Every row counts as given, repeated rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import count_ratio, rate
from strata.operators.graph import solve_differences
from strata.operators.joins import opponent_pairs
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k, with_position
from strata.session import input_key, job_dir
from strata.sources.files import scan_jsonl_quarantined
from strata.sources.sinks import sink_tsv
from strata.sources.tables import SCHEMAS, read_table


def yard_margins(plays: DataFrame) -> DataFrame:
    """``a_posteam, b_posteam, a_GameID, delta``: a team's yards minus its opponent's in a game.

    Yards are summed per (game, offense, defense); each such row is paired with the rows of
    the same game whose offense differs; differences are summed per (team, opponent, game).
    The self-join is on the game key, whose groups are tiny.
    """
    tot = plays.where(F.col("posteam").isNotNull()).groupBy("GameID", "posteam", "DefensiveTeam").agg(
        F.sum("YardsGained").alias("tot")
    )
    pairs = opponent_pairs(tot, "GameID", "posteam")
    return pairs.groupBy("a_posteam", "b_posteam", "a_GameID").agg(
        F.sum(F.col("a_tot") - F.col("b_tot")).alias("delta")
    )


def mean_yard_margin(plays: DataFrame) -> DataFrame:
    """Per team: mean over games of its yards minus its opponents' yards (see yard_margins)."""
    per_team = yard_margins(plays).groupBy(F.col("a_posteam").alias("team")).agg(F.avg("delta").alias("mean_delta"))
    return per_team.orderBy(*mean_yard_margin_order())


def mean_yard_margin_order():
    return [F.col("mean_delta").desc(), F.col("team").asc()]


MEAN_YARD_MARGIN_SQL = """
WITH t AS (SELECT GameID, posteam, DefensiveTeam, sum(YardsGained) AS tot FROM plays
           WHERE posteam IS NOT NULL GROUP BY GameID, posteam, DefensiveTeam),
d AS (SELECT a.posteam AS team, b.posteam AS opp, a.GameID, sum(a.tot - b.tot) AS delta
      FROM t a JOIN t b ON a.GameID = b.GameID AND a.posteam <> b.posteam GROUP BY 1, 2, 3)
SELECT team, avg(delta) AS mean_delta FROM d GROUP BY team ORDER BY mean_delta DESC, team
"""


def team_power_ratings(plays: DataFrame) -> DataFrame:
    """Yard margins corrected for the opponents met: ``team, rating, schedule, games``.

    A team's rating is the mean over its margins of the margin plus the opponent's rating;
    ``schedule`` is the mean of those opponents' ratings and ``games`` the number of games with a
    margin. Ratings are comparable, and add up to 0, among teams joined by games.
    """
    margins = StoredTable(yard_margins(plays).where(F.col("delta").isNotNull()).select(
        F.col("a_posteam").alias("team"), F.col("b_posteam").alias("opponent"), F.col("a_GameID").alias("game"), "delta")).rows
    ratings = solve_differences(margins.groupBy("team", "opponent").agg(
        F.count("*").alias("n"), F.sum("delta").alias("total")), "team", "opponent")
    teams = margins.groupBy("team").agg(F.avg("delta").alias("mean_delta"), F.count_distinct("game").alias("games"))
    return ratings.join(teams, "team").select(
        "team", F.col("value").alias("rating"), (F.col("value") - F.col("mean_delta")).alias("schedule"), "games",
    ).orderBy(F.desc("rating"), "team")


def yard_margin_job(spark: SparkSession, jsonl_path: str, out_dir: str,
                    timestamp_format: str | None = None) -> DataFrame:
    """Job: read JSON play records with the declared schema; write ``team<TAB>value`` lines
    to ``<out_dir>/margins`` and lines that are not records to ``<out_dir>/rejected``."""
    with scan_jsonl_quarantined(spark, jsonl_path, SCHEMAS["plays"], timestamp_format) as (records, rejected):
        sink_tsv(mean_yard_margin(records), f"{out_dir}/margins")
        rejected.write.mode("overwrite").text(f"{out_dir}/rejected")
    stored = spark.read.schema("team string, mean_delta double").option("sep", "\t").csv(f"{out_dir}/margins")
    return stored.orderBy(*mean_yard_margin_order())


def run_pass_ratio(plays: DataFrame) -> DataFrame:
    """Per offense with at least one run: runs / passes (null without passes)."""
    counts = plays.where(F.col("posteam").isNotNull()).groupBy(F.col("posteam").alias("team")).agg(
        F.count_if(F.col("PlayType") == "Run").alias("runs"),
        count_ratio(F.col("PlayType") == "Run", F.col("PlayType") == "Pass").alias("ratio"),
    )
    return counts.where(F.col("runs") > 0).select("team", "ratio").orderBy(*run_pass_order())


def run_pass_order():
    return [F.col("ratio").asc_nulls_last(), F.col("team").asc()]


RUN_PASS_RATIO_SQL = """
SELECT posteam AS team,
       count(*) FILTER (WHERE PlayType = 'Run')::DOUBLE / nullif(count(*) FILTER (WHERE PlayType = 'Pass'), 0) AS ratio
FROM plays WHERE posteam IS NOT NULL GROUP BY posteam
HAVING count(*) FILTER (WHERE PlayType = 'Run') > 0
ORDER BY ratio ASC NULLS LAST, team
"""


def top_penalized_players(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k (player, team) groups with most penalties; ties by team (nulls first), player."""
    per = plays.where(F.col("PenalizedPlayer").isNotNull()).groupBy(
        F.col("PenalizedPlayer").alias("player"), F.col("PenalizedTeam").alias("team")
    ).agg(F.count("*").alias("penalties"))
    return top_k(per, penalty_order(), k)


def penalty_order():
    return [F.col("penalties").desc(), F.col("team").asc_nulls_first(), F.col("player").asc()]


TOP_PENALIZED_PLAYERS_SQL = """
SELECT PenalizedPlayer AS player, PenalizedTeam AS team, count(*)::BIGINT AS penalties
FROM plays WHERE PenalizedPlayer IS NOT NULL GROUP BY 1, 2
ORDER BY penalties DESC, team ASC NULLS FIRST, player ASC LIMIT 10
"""


def _passes(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("PlayType") == "Pass")


def pass_attempts(plays: DataFrame) -> DataFrame:
    """Pass plays per passer (null passer is a group), fewest first."""
    per = _passes(plays).groupBy(F.col("Passer").alias("passer")).agg(F.count("*").alias("attempts"))
    return per.orderBy(F.col("attempts").asc(), F.col("passer").asc_nulls_first())


PASS_ATTEMPTS_SQL = """
SELECT Passer AS passer, count(*)::BIGINT AS attempts FROM plays WHERE PlayType = 'Pass'
GROUP BY Passer ORDER BY attempts ASC, passer ASC NULLS FIRST
"""


def _rate_by_passer(plays: DataFrame, measure, more_than: int | None) -> DataFrame:
    per = _passes(plays).groupBy(F.col("Passer").alias("passer")).agg(
        measure.alias("accuracy"), F.count("*").alias("attempts")
    )
    if more_than is not None:
        per = per.where(F.col("attempts") > more_than)
    return per.orderBy(F.col("accuracy").asc_nulls_first(), F.col("passer").asc_nulls_first())


def completion_rate(plays: DataFrame, more_than: int | None = 200) -> DataFrame:
    """Share of passes completed (null outcomes skipped) per passer with more than
    ``more_than`` attempts (all passers when None)."""
    return _rate_by_passer(plays, rate(F.col("PassOutcome") == "Complete"), more_than)


def touchdown_rate(plays: DataFrame, more_than: int | None = 200) -> DataFrame:
    """Mean Touchdown over passes per passer with more than ``more_than`` attempts."""
    return _rate_by_passer(plays, F.avg(F.col("Touchdown").cast("double")), more_than)


COMPLETION_RATE_SQL = """
SELECT Passer AS passer, avg(CASE WHEN PassOutcome IS NULL THEN NULL WHEN PassOutcome = 'Complete' THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*)::BIGINT AS attempts
FROM plays WHERE PlayType = 'Pass' GROUP BY Passer HAVING count(*) > 200
ORDER BY accuracy ASC NULLS FIRST, passer ASC NULLS FIRST
"""

TOUCHDOWN_RATE_SQL = """
SELECT Passer AS passer, avg(Touchdown::DOUBLE) AS accuracy, count(*)::BIGINT AS attempts
FROM plays WHERE PlayType = 'Pass' GROUP BY Passer HAVING count(*) > 200
ORDER BY accuracy ASC NULLS FIRST, passer ASC NULLS FIRST
"""


def plays_report(plays: DataFrame) -> DataFrame:
    """Yard margins, run/pass ratios and most penalized players in one table:
    ``section, position, name, team, value``."""
    null_s = F.lit(None).cast("string")
    margin = with_position(mean_yard_margin(plays), mean_yard_margin_order()).select(
        F.lit("mean_yard_margin").alias("section"), "position", F.col("team").alias("name"),
        null_s.alias("team"), F.col("mean_delta").alias("value"))
    ratio = with_position(run_pass_ratio(plays), run_pass_order()).select(
        F.lit("run_pass_ratio").alias("section"), "position", F.col("team").alias("name"),
        null_s.alias("team"), F.col("ratio").alias("value"))
    pen = with_position(top_penalized_players(plays), penalty_order(), at_most=10).select(
        F.lit("top_penalized_players").alias("section"), "position", F.col("player").alias("name"),
        "team", F.col("penalties").cast("double").alias("value"))
    return margin.unionByName(ratio).unionByName(pen)


def run_plays_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three results as tab-separated folders; return them as one table."""
    plays = read_table(spark, tables_dir, "plays")
    out = out_dir or job_dir(spark, "plays_report", input_key(tables_dir))
    report = StoredTable(plays_report(plays)).rows
    for section, cols in (
        ("mean_yard_margin", ["name", "value"]),
        ("run_pass_ratio", ["name", "value"]),
        ("top_penalized_players", ["name", "team", "value"]),
    ):
        part = report.where(F.col("section") == section).orderBy("position").select(*cols)
        sink_tsv(part, f"{out}/{section}")
    return report


def passer_report(plays: DataFrame, more_than: int | None = 200) -> DataFrame:
    """Attempts, completion and touchdown rates in one table:
    ``section, passer, accuracy, attempts``."""
    att = pass_attempts(plays).select(F.lit("pass_attempts").alias("section"), "passer",
                                      F.lit(None).cast("double").alias("accuracy"), "attempts")
    comp = completion_rate(plays, more_than).select(F.lit("completion_rate").alias("section"), "passer", "accuracy", "attempts")
    td = touchdown_rate(plays, more_than).select(F.lit("touchdown_rate").alias("section"), "passer", "accuracy", "attempts")
    return att.unionByName(comp).unionByName(td)


def run_passer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write attempts, completion and touchdown rates as tab-separated folders."""
    plays = read_table(spark, tables_dir, "plays")
    out = out_dir or job_dir(spark, "passer_report", input_key(tables_dir))
    report = StoredTable(passer_report(plays)).rows
    for section, order, cols in (
        ("pass_attempts", "attempts", ["passer", "attempts"]),
        ("completion_rate", "accuracy", ["passer", "accuracy", "attempts"]),
        ("touchdown_rate", "accuracy", ["passer", "accuracy", "attempts"]),
    ):
        sink_tsv(report.where(F.col("section") == section).orderBy(order, "passer").select(*cols), f"{out}/{section}")
    return report


def team_game_totals(plays: DataFrame) -> DataFrame:
    """Per (game, offense): plays, passes, runs, yards, touchdowns, and penalties against
    the team in that game whoever had the ball."""
    off = plays.where(F.col("posteam").isNotNull()).groupBy("GameID", F.col("posteam").alias("team")).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("PlayType") == "Pass").alias("passes"),
        F.count_if(F.col("PlayType") == "Run").alias("runs"),
        F.sum("YardsGained").cast("bigint").alias("yards"),
        F.sum("Touchdown").cast("bigint").alias("touchdowns"),
    )
    pen = plays.where(F.col("PenalizedTeam").isNotNull()).groupBy(
        "GameID", F.col("PenalizedTeam").alias("team")
    ).agg(F.count("*").alias("penalties"))
    return off.join(pen, ["GameID", "team"], "left").select(
        "GameID", "team", "plays", "passes", "runs", "yards", "touchdowns",
        F.coalesce("penalties", F.lit(0)).cast("bigint").alias("penalties"),
    )


TEAM_GAME_TOTALS_SQL = """
WITH o AS (SELECT GameID, posteam AS team, count(*) AS plays,
                  count(*) FILTER (WHERE PlayType = 'Pass') AS passes,
                  count(*) FILTER (WHERE PlayType = 'Run') AS runs,
                  sum(YardsGained) AS yards, sum(Touchdown) AS touchdowns
           FROM plays WHERE posteam IS NOT NULL GROUP BY 1, 2),
p AS (SELECT GameID, PenalizedTeam AS team, count(*) AS penalties FROM plays
      WHERE PenalizedTeam IS NOT NULL GROUP BY 1, 2)
SELECT o.GameID, o.team, o.plays::BIGINT AS plays, o.passes::BIGINT AS passes, o.runs::BIGINT AS runs,
       o.yards::BIGINT AS yards, o.touchdowns::BIGINT AS touchdowns, coalesce(p.penalties, 0)::BIGINT AS penalties
FROM o LEFT JOIN p ON o.GameID = p.GameID AND o.team = p.team
"""


def passer_game_stats(plays: DataFrame) -> DataFrame:
    """Per (passer, game): attempts, completions, yards on completions and touchdowns."""
    complete = F.col("PassOutcome") == "Complete"
    per = _passes(plays).where(F.col("Passer").isNotNull()).groupBy(F.col("Passer").alias("passer"), "GameID").agg(
        F.count("*").alias("attempts"),
        F.count_if(complete).alias("completions"),
        F.coalesce(F.sum(F.when(complete, F.col("YardsGained"))), F.lit(0)).cast("bigint").alias("yards"),
        F.sum("Touchdown").cast("bigint").alias("touchdowns"),
    )
    return per


PASSER_GAME_STATS_SQL = """
SELECT Passer AS passer, GameID, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE PassOutcome = 'Complete')::BIGINT AS completions,
       coalesce(sum(YardsGained) FILTER (WHERE PassOutcome = 'Complete'), 0)::BIGINT AS yards,
       sum(Touchdown)::BIGINT AS touchdowns
FROM plays WHERE PlayType = 'Pass' AND Passer IS NOT NULL GROUP BY 1, 2
"""


def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "plays"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the plays table in ``tables_dir``."
    return run


run_mean_yard_margin = _run(mean_yard_margin)
run_run_pass_ratio = _run(run_pass_ratio)
run_pass_attempts = _run(pass_attempts)
run_team_game_totals = _run(team_game_totals)
run_passer_game_stats = _run(passer_game_stats)


def run_top_penalized_players(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top penalized players, written as ``player<TAB>team<TAB>count`` lines."""
    top = StoredTable(top_penalized_players(read_table(spark, tables_dir, "plays"))).rows.orderBy(*penalty_order())
    sink_tsv(top, out_dir or job_dir(spark, "top_penalized_players", input_key(tables_dir)))
    return top


def run_completion_rate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    result = StoredTable(completion_rate(read_table(spark, tables_dir, "plays"))).rows.orderBy("accuracy", "passer")
    sink_tsv(result, out_dir or job_dir(spark, "completion_rate", input_key(tables_dir)))
    return result


def run_touchdown_rate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    result = StoredTable(touchdown_rate(read_table(spark, tables_dir, "plays"))).rows.orderBy("accuracy", "passer")
    sink_tsv(result, out_dir or job_dir(spark, "touchdown_rate", input_key(tables_dir)))
    return result


def run_run_pass_ratio_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run/pass ratios written as ``team<TAB>value`` lines."""
    result = StoredTable(run_pass_ratio(read_table(spark, tables_dir, "plays"))).rows.orderBy(*run_pass_order())
    sink_tsv(result, out_dir or job_dir(spark, "run_pass_ratio", input_key(tables_dir)))
    return result


def passer_season_stats(plays: DataFrame) -> DataFrame:
    """Per passer and calendar year of the game date: pass attempts, completion rate (null
    outcomes skipped) and touchdowns."""
    return _passes(plays).where(F.col("Passer").isNotNull()).groupBy(
        F.col("Passer").alias("passer"), F.year("Date").alias("season")
    ).agg(
        F.count("*").alias("attempts"),
        rate(F.col("PassOutcome") == "Complete").alias("completion_rate"),
        F.sum("Touchdown").cast("bigint").alias("touchdowns"),
    )


PASSER_SEASON_STATS_SQL = """
SELECT Passer AS passer, year(Date)::INTEGER AS season, count(*)::BIGINT AS attempts,
       avg(CASE WHEN PassOutcome IS NULL THEN NULL WHEN PassOutcome = 'Complete' THEN 1.0 ELSE 0.0 END) AS completion_rate,
       sum(Touchdown)::BIGINT AS touchdowns
FROM plays WHERE PlayType = 'Pass' AND Passer IS NOT NULL GROUP BY 1, 2
"""


run_passer_season_stats = _run(passer_season_stats)


def run_team_power_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_power_ratings(read_table(spark, tables_dir, "plays"))
