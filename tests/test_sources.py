"""Write-then-read round trips for the readers and writers, each in a fresh folder."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from strata.plans import labels, ngrams
from strata.sources import (
    scan_csv, scan_jsonl, scan_text, scan_tsv, scan_tuple_text, sink_csv,
    sink_text, sink_tsv,
)
from strata.sources.tables import SCHEMAS


def test_tsv_round_trip_keeps_order_and_ignores_extra_fields(spark, scratch):
    rows = [(f"w{i}", 1800 + i % 7, i, i * 2) for i in range(50)]
    df = spark.createDataFrame(rows, "ngram string, year int, match_count bigint, volume_count bigint").repartition(4)
    sink_tsv(df, f"{scratch}/t", order=[F.col("match_count").desc()])
    back = scan_tsv(spark, f"{scratch}/t", ngrams.NGRAM_TSV_SCHEMA).collect()
    assert [tuple(r) for r in back] == [r[:3] for r in sorted(rows, key=lambda r: -r[2])]


def test_csv_round_trip_with_quotes_newlines_and_latin1(spark, scratch):
    # made-up comments with quotes, commas, line breaks and empty text
    rows = [("p", "1", "c1", 'said "hi", then\nleft'), ("p", "1", "c2", ""), ("p", "2", "c3", "  padded  ")]
    df = spark.createDataFrame(rows, "pagename string, post_id string, comment_id string, comment string")
    sink_csv(df, f"{scratch}/c")
    back = scan_csv(spark, f"{scratch}/c").collect()
    got = sorted((r["pagename"], r["post_id"], r["comment_id"], r["comment"] or "") for r in back)
    assert got == sorted(rows)
    path = os.path.join(scratch, "latin.csv")
    with open(path, "wb") as fh:
        fh.write('HITId,Input.comment_id,Answer.question\nh1,c1,"1|2"\nh2,c\xe9,5\n'.encode("latin-1"))
    raw = scan_csv(spark, path, encoding="latin-1")
    assert sorted(tuple(r) for r in raw.collect()) == [("h1", "c1", "1|2"), ("h2", "cé", "5")]


def test_result_file_renames_dotted_columns(spark, scratch):
    path = os.path.join(scratch, "results.csv")
    # made-up crowd-work results: a repeated assignment, a repeated code, an empty answer
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("AssignmentId,HITId,WorkerId,Input.pagename,Input.post_id,Input.comment_id,Answer.question,WorkTimeInSeconds\n")
        fh.write("a1,h1,w1,pg,p1,c1,1|2,30\na2,h1,w2,pg,p1,c1,2|2,40\na2,h1,w2,pg,p1,c1,2|2,40\na3,h2,w1,pg,p1,c2,,10\n")
    tally = labels.vote_tally(labels.read_result_file(spark, path))
    got = {r["comment_id"]: tuple(r[c] for c in labels.ANSWER_COLUMNS) for r in tally.collect()}
    assert got == {"c1": (1, 3, 0, 0, 0, 0), "c2": (0, 0, 0, 0, 0, 0)}


def test_jsonl_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "movies.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"imdb_id": "tt1", "title": "A \"q\"", "year": 2001, "genres": ["Drama"], "actors": []}) + "\n")
        fh.write(json.dumps({"imdb_id": "tt2", "scraped_at": "2017-01-02T03:04:05.123456"}) + "\n")
    df = scan_jsonl(spark, path, SCHEMAS["movies"])
    rows = {r["imdb_id"]: r for r in df.collect()}
    assert rows["tt1"]["title"] == 'A "q"' and rows["tt1"]["rating"] is None and rows["tt1"]["actors"] == []
    assert rows["tt2"]["scraped_at"].microsecond == 123456


def test_text_round_trip(spark, scratch):
    df = spark.createDataFrame([("a line",), ("",), ("x\r",)], "value string")
    sink_text(df, F.col("value"), f"{scratch}/t", single_file=True)
    assert [r[0] for r in scan_text(spark, f"{scratch}/t").collect()] == ["a line", "", "x"]


def test_tuple_text_rejects_malformed_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("(1800, 5.25)\n(1801, None)\n(1802, 1e-05)\n__import__('os')\n(1803 4.0)\n\n(1804, 3.5) \n")
    rows, rejected = scan_tuple_text(spark, path)
    assert sorted(tuple(r) for r in rows.collect()) == [(1800, 5.25), (1801, None), (1802, 1e-05)]
    assert rejected.count() == 4


def test_year_values_written_then_parsed_equal_the_rows(spark, scratch):
    df = spark.createDataFrame([(1900, 1 / 3), (1901, None), (1902, 123456.789e-10)], "year int, avg_length double")
    ngrams.write_year_values(df, f"{scratch}/y")
    rows, rejected = scan_tuple_text(spark, f"{scratch}/y")
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
    assert rejected.count() == 0


def test_jsonl_quarantine_keeps_good_records(spark, scratch):
    from strata.plans import movies

    path = os.path.join(scratch, "movies.jsonl")
    # made-up dump with a broken line and a line that is not an object
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"imdb_id": "tt1", "title": "A", "genres": ["Drama"], "actors": ["X"],
                             "scraped_at": "2017-01-02T03:04:05"}) + "\n")
        fh.write('{"imdb_id": "tt2", "title": "B", "genres": ["Dra\n')
        fh.write("[1, 2]\n")
    stored = movies.build_movie_catalog(spark, path, f"{scratch}/cat")
    assert [r["imdb_id"] for r in stored.collect()] == ["tt1"]
    assert spark.read.text(f"{scratch}/cat/rejected").count() == 2
