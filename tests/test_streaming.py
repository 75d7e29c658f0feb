"""Streaming jobs stopped and restarted over files that keep arriving; the final stored
result equals the batch computation over all rows, and a rerun with nothing new changes
nothing."""

from __future__ import annotations

from strata import streaming
from strata.plans import labels, text
from strata.sources.tables import SCHEMAS
from tests.conftest import rows_of


def _paths(scratch):
    return streaming.StreamPaths(source=f"{scratch}/in", store=f"{scratch}/store",
                                 checkpoint=f"{scratch}/ck", quarantine=f"{scratch}/q")


def _deliver(spark, rows, table, path):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)


def test_word_count_stream_survives_restart(spark, scratch):
    paths = _paths(scratch)
    first = [(1, "The cat's hat"), (2, "''"), (3, "the THE")]
    second = [(4, "Hat\r"), (5, ""), (3, "the THE")]
    _deliver(spark, first, "text_lines", paths.source)
    streaming.word_count_stream(spark, paths)
    _deliver(spark, second, "text_lines", paths.source)
    streaming.word_count_stream(spark, paths)
    result = streaming.word_count_stream(spark, paths)
    all_lines = spark.createDataFrame(first + second, SCHEMAS["text_lines"])
    assert sorted(rows_of(result)) == sorted(rows_of(text.word_count(all_lines)))


def test_judgment_stream_drops_repeated_assignments_across_restarts(spark, scratch):
    paths = _paths(scratch)
    def row(a, c, ans):
        # made-up crowd assignment
        return (a, "h", "w", "pg", "p", c, ans, None, None, 10)

    first = [row("a1", "c1", "1|2"), row("a2", "c1", "5"), row("a1", "c1", "1|2")]
    second = [row("a1", "c1", "1|2"), row("a3", "c2", "7"), row("a4", "c1", "2|2")]
    _deliver(spark, first, "judgments", paths.source)
    streaming.judgment_stream_tally(spark, paths)
    _deliver(spark, second, "judgments", paths.source)
    result = streaming.judgment_stream_tally(spark, paths)
    batch = labels.vote_tally(spark.createDataFrame(first + second, SCHEMAS["judgments"]))
    assert sorted(rows_of(result)) == sorted(rows_of(batch))


def test_team_yards_stream_counts_repeats(spark, scratch):
    paths = _paths(scratch)
    def row(g, t, y):
        return (g, None, 1, 1, t, "X", "Run", y, None, None, None, 0, None, None, "d")

    first = [row(1, "A", 5), row(1, "A", 5), row(1, None, 3)]
    second = [row(1, "B", -2), row(2, "A", 7), row(1, "A", 5)]
    _deliver(spark, first, "plays", paths.source)
    streaming.play_stream_team_yards(spark, paths)
    _deliver(spark, second, "plays", paths.source)
    result = streaming.play_stream_team_yards(spark, paths)
    assert sorted(rows_of(result)) == [(1, "A", 3, 15), (1, "B", 1, -2), (2, "A", 1, 7)]


def test_daily_counts_keep_late_rows_and_drop_redeliveries(spark, scratch):
    import datetime as dt

    paths = _paths(scratch)
    def row(r, b, d):
        # made-up review
        return (r, "u", b, 5, d, "t", 0)

    first = [row("r1", "b1", dt.datetime(2017, 5, 1, 10)), row("r2", "b1", dt.datetime(2017, 5, 1, 23))]
    second = [row("r3", "b1", dt.datetime(2016, 4, 1)), row("r1", "b1", dt.datetime(2017, 5, 1, 10)),
              row("r4", "b2", None)]
    _deliver(spark, first, "reviews", paths.source)
    streaming.review_stream_daily_counts(spark, paths)
    _deliver(spark, second, "reviews", paths.source)
    result = streaming.review_stream_daily_counts(spark, paths)
    assert sorted(rows_of(result)) == [("b1", dt.date(2016, 4, 1), 1), ("b1", dt.date(2017, 5, 1), 2)]


def test_comment_stream_replaces_older_text(spark, scratch):
    import datetime as dt
    import json

    paths = _paths(scratch)
    posts = spark.createDataFrame([("p1", "pg", dt.datetime(2017, 8, 1), None, None, None)], SCHEMAS["posts"])
    def page(pid, t, msgs):
        return (pid, "p1", dt.datetime(2017, 9, 1, t),
                json.dumps({"data": [{"id": cid, "message": m} for cid, m in msgs]}))

    # made-up comments: one later edited to emoji only, one edited back from blank
    _deliver(spark, [page(1, 5, [("c1", "hello"), ("c2", "  ")])], "comment_pages", paths.source)
    streaming.comment_stream_clean(spark, paths, posts)
    _deliver(spark, [page(2, 9, [("c1", "\U0001F600"), ("c2", "back")]), page(3, 1, [("c3", "old")]),
                     (4, "p1", dt.datetime(2017, 9, 2), "{trunc")], "comment_pages", paths.source)
    result = streaming.comment_stream_clean(spark, paths, posts)
    assert sorted(rows_of(result)) == [("pg", "p1", "c2", "back"), ("pg", "p1", "c3", "old")]


def test_running_stream_with_interval_trigger(spark, scratch):
    import dataclasses

    paths = dataclasses.replace(_paths(scratch), interval="1 second")
    _deliver(spark, [(1, "a b a")], "text_lines", paths.source)
    query = streaming.word_count_stream(spark, paths)
    try:
        query.processAllAvailable()
        _deliver(spark, [(2, "b c")], "text_lines", paths.source)
        query.processAllAvailable()
    finally:
        query.stop()
    result = streaming.read_store(spark, paths.store, streaming.jobs.WORD_COUNT_SCHEMA, ["word"])
    assert sorted(rows_of(result)) == [("a", 2), ("b", 2), ("c", 1)]
