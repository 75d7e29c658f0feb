"""Stored web pages: titles, headings, tables, links, followed links, the extracted page
table, inbound link counts and PageRank.

Every job starts from :func:`strata.functions.html.parse_pages`, one parse per page on the
executors; the rest is DataFrame work on the extracted arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.html import page_texts, parse_pages
from strata.functions.text import tokenize
from strata.functions.urls import resolve
from strata.operators.graph import pagerank
from strata.operators.joins import attach_totals
from strata.operators.lineage import StoredTable
from strata.operators.ordering import top_k, with_position
from strata.session import input_key, job_dir, ship_by_value
from strata.sources.sinks import sink_table, sink_text
from strata.sources.tables import read_table


def page_titles(parsed: DataFrame) -> DataFrame:
    """``page_id, title`` (text of the first title element, null when none)."""
    return parsed.select("page_id", "title")


def scoped_headings(parsed: DataFrame) -> DataFrame:
    """Text of each h2 inside the page's first ordered list: ``page_id, position, text``."""
    inside = parsed.select("page_id", F.filter("h2", lambda h: h["in_first_ol"]).alias("hs"))
    return inside.select("page_id", F.posexplode("hs").alias("position", "h")).select(
        "page_id", F.col("position").cast("int"), F.col("h.text").alias("text")
    )


def headings_after_skip(parsed: DataFrame, skip: int = 3) -> DataFrame:
    """Text of the page's h2 headings numbered ``skip`` and later (from 0, document order)."""
    rows = parsed.select("page_id", F.posexplode("h2").alias("position", "h"))
    return rows.where(F.col("position") >= skip).select(
        "page_id", F.col("position").cast("int"), F.col("h.text").alias("text")
    )


def table_rows(parsed: DataFrame, skip_rows: int = 1) -> DataFrame:
    """Body rows of every table: ``page_id, table_index, row_index, cells``."""
    tables = parsed.select("page_id", F.posexplode("tables").alias("table_index", "rows"))
    rows = tables.select("page_id", "table_index", F.posexplode("rows").alias("row_index", "cells"))
    return rows.where(F.col("row_index") >= skip_rows).select(
        "page_id", F.col("table_index").cast("int"), F.col("row_index").cast("int"), "cells"
    )


def page_links(parsed: DataFrame) -> DataFrame:
    """Every anchor's href in order, duplicates kept: ``page_id, position, href``."""
    return parsed.select("page_id", F.posexplode("links").alias("position", "href")).select(
        "page_id", F.col("position").cast("int"), "href"
    )


def linked_cell(pages: DataFrame, parsed: DataFrame, row: int = 2, col: int = 0) -> DataFrame:
    """Follow each page's first link that has an href to the stored page with that url
    (smallest page_id) and read cell ``col`` of body row ``row`` of its first table."""
    firsts = parsed.select(
        "page_id", F.get(F.filter("links", lambda h: h.isNotNull()), 0).alias("first_href")
    ).where(F.col("first_href").isNotNull())
    by_url = pages.groupBy(F.col("url").alias("first_href")).agg(F.min("page_id").alias("target_id"))
    cells = parsed.select(
        F.col("page_id").alias("target_id"),
        F.get(F.get(F.get(F.col("tables"), 0), row + 1), col).alias("cell"),
    )
    found = firsts.join(by_url, "first_href", "left")
    # links to pages that are not stored join on keys of their own, not all on null
    key = F.coalesce(F.col("target_id"), -1 - F.abs(F.xxhash64("page_id")))
    joined = found.withColumn("_key", key).join(cells.withColumnRenamed("target_id", "_key"), "_key", "left")
    return joined.select("page_id", "first_href", "target_id", F.when(F.col("target_id").isNotNull(), F.col("cell")).alias("cell"))


def page_extract(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, title, headings, links`` (JSON array text) and
    ``first_table`` (JSON array of the first table's body rows, ``[]`` without a table)."""
    body = F.slice(F.get(F.col("tables"), 0), 2, 1_000_000_000)
    return pages.select("page_id", "url").join(parsed, "page_id").select(
        "page_id", "url", "title",
        F.transform("h2", lambda h: h["text"]).alias("headings"),
        F.to_json("links").alias("links"),
        F.coalesce(F.to_json(body), F.lit("[]")).alias("first_table"),
    )


def link_edges(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """``src, dst, position`` for every link whose href equals a stored page's url."""
    links = page_links(parsed).where(F.col("href").isNotNull())
    urls = pages.select(F.col("url").alias("href"), F.col("page_id").alias("dst"))
    return links.join(urls, "href").select(F.col("page_id").alias("src"), "dst", "position")


def link_in_degree(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per stored page: links pointing at it (duplicates, self links included) and distinct
    other pages linking to it."""
    edges = link_edges(pages, parsed)
    per = edges.groupBy(F.col("dst").alias("page_id")).agg(
        F.count("*").alias("inbound_links"),
        F.count_distinct(F.when(F.col("src") != F.col("dst"), F.col("src"))).alias("inbound_pages"),
    )
    return pages.select("page_id").join(per, "page_id", "left").select(
        "page_id",
        F.coalesce("inbound_links", F.lit(0)).cast("bigint").alias("inbound_links"),
        F.coalesce("inbound_pages", F.lit(0)).cast("bigint").alias("inbound_pages"),
    )


def link_rank(pages: DataFrame, parsed: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of the stored pages over links between distinct pages (repeats once)."""
    edges = link_edges(pages, parsed).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    ranks = pagerank(pages.select(F.col("page_id").alias("id")), edges, damping=damping, tol=1e-7)
    return ranks.select(F.col("id").alias("page_id"), "rank")


INDEX_PARTS = 64


def _index_part(word):
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def page_word_index(pages: DataFrame) -> DataFrame:
    """Which pages hold a word and how often: ``word, page_id, n`` and ``pages``, the number of
    pages holding it.

    Words are lower-cased runs of letters, digits, underscores and apostrophes in the text outside
    tags, comments, scripts and styles; a tag ends a word, a character reference alone doesn't.
    """
    words = page_texts(pages).select("page_id", F.explode(tokenize(F.col("text"))).alias("word"))
    counts = StoredTable(words.groupBy("word", "page_id").agg(F.count("*").alias("n"))).rows
    return counts.join(counts.groupBy("word").agg(F.count("*").alias("pages")), "word").select("word", "page_id", "n", "pages")


def write_word_index(index: DataFrame, path: str) -> None:
    """Store an index in folders by a hash of the word, sorted by word inside, so that looking up
    a word reads one folder and there only the row groups around it."""
    laid_out = index.withColumn("part", _index_part(F.col("word"))).repartitionByRange("part", "word", "page_id")
    sink_table(laid_out.sortWithinPartitions("part", "word", "page_id"), path, partition_by=["part"])


def look_up_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of one word (in lower case) in an index written by :func:`write_word_index`."""
    part = spark.range(1).select(_index_part(F.lit(word))).first()[0]
    rows = spark.read.schema("word string, page_id long, n long, pages long, part int").parquet(path)
    return rows.where((F.col("part") == part) & (F.col("word") == word)).drop("part")


def similar_pages(index: DataFrame, pages: DataFrame, page: int, k: int = 10) -> DataFrame:
    """The ``k`` pages most like ``page`` in their words: ``rank, page_id, url, score``.

    ``index`` is a stored word index. A word weighs its occurrences times the logarithm of how many
    pages there are for each that holds it; ``score`` is the cosine of two pages' weights, rounded
    to 6 decimals. Pages with nothing in common are left out, and an unknown page has no rows.
    """
    all_pages = index.agg(F.count_distinct("page_id").alias("all"))
    weights = attach_totals(index, all_pages).select(
        "word", "page_id", (F.col("n") * F.ln(F.col("all") / F.col("pages"))).alias("weight"))
    given = weights.where(F.col("page_id") == page).select("word", F.col("weight").alias("wanted"))
    sums = weights.where(F.col("page_id") != page).join(given, "word", "left").groupBy("page_id").agg(
        F.sum(F.col("weight") * F.col("wanted")).alias("shared"), F.sum(F.col("weight") ** 2).alias("own"))
    compared = attach_totals(sums, given.agg(F.sum(F.col("wanted") ** 2).alias("given")))
    score = F.round(F.try_divide("shared", F.sqrt(F.col("own")) * F.sqrt("given")), 6)
    best = top_k(compared.select("page_id", score.alias("score")).where("score > 0"), [F.desc("score"), F.asc("page_id")], k)
    ranked = with_position(best, [F.desc("score"), F.asc("page_id")], "rank", at_most=k)
    return pages.select("page_id", "url").join(F.broadcast(ranked), "page_id").select("rank", "page_id", "url", "score").orderBy("rank")


def _resolve_links(batches):
    import pyarrow as pa

    for batch in batches:
        urls = [resolve(base, href) for base, href in zip(batch["url"].to_pylist(), batch["href"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["fetched_at"], pa.array(urls, pa.string())],
                                         ["page_id", "fetched_at", "url"])


def crawl_frontier(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Addresses that stored pages link to but that are not stored: ``url, links, pages,
    first_seen``, most linking pages first.

    Links are resolved against the address of their page; fragments don't count. Only http and
    https addresses are listed, each as written.
    """
    ship_by_value(__name__)
    ship_by_value(resolve.__module__)
    links = page_links(parsed).where(F.col("href").isNotNull()).select("page_id", "href")
    held = links.join(pages.select("page_id", "url", "fetched_at"), "page_id").select("page_id", "fetched_at", "url", "href")
    found = held.mapInArrow(_resolve_links, "page_id long, fetched_at timestamp_ntz, url string").where(
        F.col("url").rlike("^(?i:https?)://"))
    # one row per address and page first, so that a very common address is reduced by every task
    per_page = found.groupBy("url", "page_id").agg(F.count("*").alias("links"), F.min("fetched_at").alias("first_seen"))
    per_url = per_page.groupBy("url").agg(
        F.sum("links").alias("links"), F.count("*").alias("pages"), F.min("first_seen").alias("first_seen"))
    return per_url.join(pages.select("url"), "url", "left_anti").orderBy(F.desc("pages"), F.desc("links"), "url")


def _parsed(spark, tables_dir):
    pages = read_table(spark, tables_dir, "web_pages")
    return pages, parse_pages(pages)


def run_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_titles(_parsed(spark, tables_dir)[1])


def run_scoped_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped_headings(_parsed(spark, tables_dir)[1])


def run_headings_after_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headings_after_skip(_parsed(spark, tables_dir)[1])


def run_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rows(_parsed(spark, tables_dir)[1])


def run_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_links(_parsed(spark, tables_dir)[1])


def _stored_parse(spark, tables_dir, name):
    """Parse once and store, for jobs that read the parse more than once."""
    pages = read_table(spark, tables_dir, "web_pages")
    path = job_dir(spark, name, input_key(tables_dir), "parsed")
    sink_table(parse_pages(pages), path)
    return pages, spark.read.parquet(path)


def run_linked_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, parsed = _stored_parse(spark, tables_dir, "linked_cell")
    return linked_cell(pages, parsed)


def run_page_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every page once and store the extracted table."""
    pages = read_table(spark, tables_dir, "web_pages")
    out = out_dir or job_dir(spark, "page_extract", input_key(tables_dir))
    sink_table(page_extract(pages, parse_pages(pages)), out)
    return spark.read.parquet(out)


def run_link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, parsed = _stored_parse(spark, tables_dir, "link_in_degree")
    return link_in_degree(pages, parsed)


def run_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, parsed = _stored_parse(spark, tables_dir, "link_rank")
    return link_rank(pages, parsed)


def run_page_word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the index."""
    out = out_dir or job_dir(spark, "page_word_index", input_key(tables_dir))
    index = page_word_index(read_table(spark, tables_dir, "web_pages"))
    write_word_index(index, out)
    return spark.read.parquet(out).select(*index.columns)


def run_similar_pages(spark: SparkSession, tables_dir: str, page: int | None = None, k: int = 10,
                      index_dir: str | None = None) -> DataFrame:
    """Entry point with job arguments ``page`` (by default the smallest id) and ``k``, reading the
    stored index (built first when ``index_dir`` is not given)."""
    pages = read_table(spark, tables_dir, "web_pages")
    if index_dir is None:
        index_dir = job_dir(spark, "similar_pages", input_key(tables_dir))
        write_word_index(page_word_index(pages), index_dir)
    if page is None:
        page = pages.agg(F.min("page_id")).first()[0]
    index = spark.read.schema("word string, page_id long, n long, pages long, part int").parquet(index_dir)
    return similar_pages(index, pages, page, k)


def run_crawl_frontier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the addresses to fetch next and write them as lines in that order."""
    pages, parsed = _stored_parse(spark, tables_dir, "crawl_frontier")
    frontier = StoredTable(crawl_frontier(pages, parsed)).rows.orderBy(F.desc("pages"), F.desc("links"), "url")
    sink_text(frontier, F.col("url"), f"{out_dir or job_dir(spark, 'crawl_frontier', input_key(tables_dir))}/urls")
    return frontier
