"""Which web addresses to keep: rules on hosts and paths first, a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected addresses, give every
character a probability from the characters before it, long contexts resting on shorter ones
(Witten-Bell smoothing). An address is judged by the mean difference of their logarithms, which
does not depend on its length, and a logistic line fitted on addresses that the models have not
seen turns that difference into log odds. The addresses that a rule decides are the examples.

Everything runs as DataFrame operations. Characters with the same context are counted together,
and each distinct run of characters is scored once, however many addresses hold it. Addresses and
runs compress so well that stored ones look small enough to broadcast when they are not, so every
join asks for a sort-merge join and no table passes through the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import StoredTable
from strata.sources import read_table

ORDER = 4          # characters of context, at most
START, END = "\x02", "\x03"
HELD_BACK = 5      # one labelled address in so many calibrates the models instead of training them
BINS_PER_UNIT = 200  # of the mean log ratio, which is clipped to LIMIT
LIMIT = 10
CLASSES = ("good", "bad")


class Rule(NamedTuple):
    """Addresses on ``host`` or its subdomains whose path begins with ``path`` are allowed or not."""

    host: str
    path: str
    allow: bool


DEFAULT_RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)


def lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` that fits, as ``struct<host, path, allow>``; null if none does."""
    if not rules:
        return F.lit(None).cast("struct<host: string, path: string, allow: boolean>")
    ordered = sorted(rules, key=lambda r: (-len(r.host) - len(r.path), -len(r.host), r))
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in r._asdict().items()]) for r in ordered])
    fits = F.filter(table, lambda r: path.startswith(r["path"]) & (
        (host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))))
    return F.get(fits, F.lit(0))


def runs(text: Column, order: int) -> Column:
    """Every character of ``text`` and its end, each behind the ``order`` characters before it."""
    padded = F.concat(F.lit(START * order), text, F.lit(END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), F.lit(1))


def count_strings(urls: DataFrame, order: int) -> DataFrame:
    """Counts behind both models, from ``url, allow``: for every string of up to ``order`` + 1
    characters how often it occurs (``n``), how often any character follows it (``total``) and
    how many different ones do (``kinds``), each for good and for bad addresses."""
    whole = urls.select("allow", F.explode(runs(F.col("url"), order)).alias("run")).groupBy("run").agg(
        F.count_if("allow").alias("n_good"), F.count_if(~F.col("allow")).alias("n_bad"))
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(order + 1)), lambda k: F.right(F.col("run"), k)))
    seen = whole.select(ends.alias("string"), "n_good", "n_bad").groupBy("string").agg(
        F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
    both = F.explode(F.array(
        F.struct("string", *[F.col(f"n_{c}") for c in CLASSES], *[F.lit(0).cast("long").alias(f"{x}_{c}")
                                                                  for x in ("total", "kinds") for c in CLASSES]),
        F.struct(F.expr("left(string, length(string) - 1)").alias("string"),
                 *[F.lit(0).cast("long").alias(f"n_{c}") for c in CLASSES],
                 *[F.col(f"n_{c}").alias(f"total_{c}") for c in CLASSES],
                 *[(F.col(f"n_{c}") > 0).cast("long").alias(f"kinds_{c}") for c in CLASSES])))
    numbers = [f"{x}_{c}" for x in ("n", "total", "kinds") for c in CLASSES]
    return seen.select(both.alias("s")).select("s.*").groupBy("string").agg(*[F.sum(n).alias(n) for n in numbers])


def log_ratios(runs_: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """``run, ratio``: for every distinct ``run``, the log probability of its last character
    behind the others as a good address less that as a bad one."""
    wanted = F.explode(F.expr(
        f"flatten(transform(sequence(0, {order}), k -> array(struct(k, true as whole, right(run, k + 1) as string), "
        f"struct(k, false as whole, left(right(run, k + 1), k) as string))))"))
    found = runs_.select("run").distinct().select("run", wanted.alias("w")).select("run", "w.*").join(
        counts.hint("merge"), "string", "left")
    pick = lambda name, k, whole: F.coalesce(
        F.sum(F.when((F.col("k") == k) & (F.col("whole") == whole), F.col(name))), F.lit(0)).alias(f"{name}_{k}")
    rows = found.groupBy("run").agg(*[pick(f"{x}_{c}", k, x == "n") for k in range(order + 1) for c in CLASSES
                                      for x in ("n", "total", "kinds")])
    for c in CLASSES:  # from the shortest context on, each probability rests on the one before
        rows = rows.withColumn(f"p_{c}", F.lit(1 / 256))
        for k in range(order + 1):
            n, total, kinds = (F.col(f"{x}_{c}_{k}") for x in ("n", "total", "kinds"))
            rows = rows.withColumn(f"p_{c}", F.when(
                total > 0, (n + kinds * F.col(f"p_{c}")) / (total + kinds)).otherwise(F.col(f"p_{c}")))
    return rows.select("run", (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def mean_ratios(urls: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """``id, mean_ratio`` for every row of ``urls`` (``id, url``)."""
    held = urls.select("id", F.explode(runs(F.col("url"), order)).alias("run"))
    return held.join(log_ratios(held, counts, order).hint("merge"), "run").groupBy("id").agg(F.avg("ratio").alias("mean_ratio"))


def calibrate(scored: DataFrame, rounds: int = 30) -> tuple[float, float]:
    """Intercept and slope of the log odds of a good address, from ``allow, mean_ratio``.

    Both classes weigh the same. Only counts per bin of ``mean_ratio`` reach the driver, a few
    thousand at most. Without examples of both classes the difference itself decides.
    """
    place = F.round(F.greatest(F.least("mean_ratio", F.lit(LIMIT)), F.lit(-LIMIT)) * BINS_PER_UNIT).cast("int")
    bins = [tuple(r) for r in scored.groupBy(place.alias("bin")).agg(
        F.count_if("allow"), F.count_if(~F.col("allow"))).collect()]
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0.0, 1.0
    a, b = 0.0, 1.0
    for _ in range(rounds):  # Newton's method; a weak pull to slope 1 keeps separable examples finite
        ga, gb, haa, hab, hbb = -1e-3 * a, -1e-3 * (b - 1), 1e-3, 0.0, 1e-3
        for place_, yes, no in bins:
            x, yes, no = place_ / BINS_PER_UNIT, yes / good, no / bad
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x))))
            slope, curve = yes - (yes + no) * p, (yes + no) * p * (1 - p)
            ga, gb = ga + slope, gb + slope * x
            haa, hab, hbb = haa + curve, hab + curve * x, hbb + curve * x * x
        det = haa * hbb - hab * hab
        a, b = a + (hbb * ga - hab * gb) / det, b + (haa * gb - hab * ga) / det
    return a, b


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, order: int = ORDER) -> DataFrame:
    """``pages`` (with a column ``url``) and ``host, path, rule, verdict, log_odds``.

    ``rule`` is the longest rule that fits, written as host and path, else null. ``verdict`` is
    ``allow`` or ``block``: the rule's, else that of the models, which allow from even odds on.
    ``log_odds`` is null where a rule decides. Every distinct address counts once as an example.
    A null address is an empty text. If no rule decides anything, or all decide alike, the models
    have no say and the rest is allowed. Columns of those five names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "log_odds", "_url", "_rule")
    columns = [*pages.columns, "host", "path"]
    host, path = host_and_path(F.col("_url"))
    pages = pages.withColumn("_url", F.coalesce("url", F.lit(""))).withColumn("host", host).withColumn(
        "path", path).withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls = pages.select(F.col("_url").alias("url"), F.col("_rule.allow").alias("allow")).distinct()
    urls = StoredTable(urls.withColumn("id", F.monotonically_increasing_id())).rows
    held_back = F.pmod(F.xxhash64("url"), F.lit(HELD_BACK)) == 0
    trained, judged = F.col("allow").isNotNull() & ~held_back, F.col("allow").isNull() | held_back
    text = lower(F.col("url")).alias("url")
    counts = StoredTable(count_strings(urls.where(trained).select("allow", text), order)).rows
    ratios = mean_ratios(urls.where(judged).select("id", text), counts, order)
    scored = StoredTable(urls.join(ratios.hint("merge"), "id")).rows
    intercept, slope = calibrate(scored.where("allow is not null"))
    odds = scored.where("allow is null").select(
        F.col("url").alias("_url"), (F.lit(intercept) + F.lit(slope) * F.col("mean_ratio")).alias("log_odds"))
    allowed = F.coalesce(F.col("_rule.allow"), F.col("log_odds") >= 0)
    return pages.join(odds.hint("merge"), "_url", "left").select(
        *columns, F.concat("_rule.host", "_rule.path").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "log_odds")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
