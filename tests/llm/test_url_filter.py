"""Rules against hand-made cases, and the models against a plain implementation. All addresses are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import url_filter
from strata.llm.url_filter import END, START, Rule, filter_urls


def verdicts(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in filter_urls(pages, **options).collect()}


def test_hosts_paths_and_rules(spark):
    got = verdicts(spark, [
        "http://www.Example.COM/en/x?q#f", "https://m.example.com/en/", "https://example.com/EN/", "http://notexample.com/en/1",
        "https://a.net/fr/1?x=://b.com/", "http://com", "ftp://Host.org", "no address", None, "://x.com/a#/b", ""])
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(11)] == [
        ("www.example.com", "/en/x", "www.example.com/en/"), ("m.example.com", "/en/", "example.com/en/"),
        ("example.com", "/EN/", "com/"), ("notexample.com", "/en/1", "com/"), ("a.net", "/fr/1", "net/fr/"),
        ("com", "", None), ("host.org", "", None), ("", "", None), ("", "", None), ("x.com", "/a", "com/"), ("", "", None)]
    assert [got[k].verdict for k in (0, 1, 2, 3, 4, 9)] == ["allow", "block", "allow", "allow", "block", "allow"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def plain_probability(examples: list[str], run: str, order: int) -> float:
    """Witten-Bell smoothing from its definition."""
    follow = defaultdict(Counter)
    for text in examples:
        padded = START * order + text + END
        for at in range(order, len(padded)):
            for k in range(order + 1):
                follow[padded[at - k:at]][padded[at]] += 1
    p = 1 / 256
    for k in range(order + 1):
        seen = follow[run[order - k:order]]
        if seen:
            p = (seen[run[-1]] + len(seen) * p) / (sum(seen.values()) + len(seen))
    return p


@pytest.mark.parametrize("order", [1, 3])
def test_log_ratios_equal_plain_smoothing(spark, order):
    good, bad = ["abab", "abc", "a\nb", ""], ["bbb", "cab", "é\U0001F600x"]
    examples = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "url string, allow boolean")
    wanted = spark.createDataFrame([(u,) for u in ["abab", "zz", "bébc", ""]], "url string")
    runs = wanted.select(F.explode(url_filter.runs(F.col("url"), order)).alias("run"))
    got = url_filter.log_ratios(runs, url_filter.count_strings(examples, order), order).collect()
    assert len(got) == len({r.run for r in got}) >= 8
    for run, ratio in got:
        expected = math.log(plain_probability(good, run, order) / plain_probability(bad, run, order))
        assert ratio == pytest.approx(expected, abs=1e-9)


def test_undecided_addresses_follow_the_examples(spark):
    rules = [Rule("yes.test", "/", True), Rule("no.test", "/", False)]
    good = [f"https://yes.test/garden/{k}-roses" for k in range(120)]
    bad = [f"https://no.test/casino/{k}-jackpot" for k in range(120)]
    new = [f"https://other.test/garden/{k}9-roses" for k in range(30)] + [f"https://other.test/casino/{k}9-jackpot" for k in range(30)]
    got = verdicts(spark, good + bad + new * 2, rules=rules)
    assert [got[k].verdict for k in range(240, 300)] == ["allow"] * 30 + ["block"] * 30
    assert all(got[k].log_odds == got[k + 60].log_odds for k in range(240, 300))


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "mine"), (2, None, "mine"), (2, None, "mine")],
                                  "page_id long, url string, rule string")
    assert [tuple(r) for r in filter_urls(pages).orderBy("page_id").select("page_id", "rule", "verdict").collect()] == [
        (1, None, "allow"), (2, None, "allow"), (2, None, "allow")]
    assert filter_urls(pages.limit(0)).collect() == []
    assert verdicts(spark, ["http://a.com/" + "x/" * 300_000, "y" * 300_000], rules=[])[1].verdict == "allow"


def test_no_table_is_broadcast(spark):
    pages = spark.createDataFrame([(k, f"http://a.{end}/en/{k}") for k in range(20) for end in ("com", "org")], "page_id long, url string")
    urls = pages.select(F.col("page_id").alias("id"), "url")
    counts = url_filter.count_strings(urls.select("url", F.lit(True).alias("allow")), 2)
    for df in (filter_urls(pages), url_filter.mean_ratios(urls, counts, 2)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
