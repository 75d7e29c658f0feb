"""One parse of each stored HTML page into typed columns, on the executors.

Pages are parsed with the standard library's ``html.parser`` inside ``mapInArrow``: Spark
partitions the pages, each Python worker receives Arrow batches of ``(page_id, html)`` and
returns Arrow batches of extracted fields, so no page passes through the driver and each is
parsed exactly once per job. Everything downstream (positions, joins, counts) is ordinary
DataFrame work on the extracted arrays.

Extraction rules: tags match case-insensitively, in document order; an element's text is all
text inside it, descendants included, with character references decoded and white space
kept. A cell start closes an open cell of the same row, a row start closes the open row of the same
table, and
elements still open when the document ends take the text up to the end.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.session import ship_by_value

PARSED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("h2", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("in_first_ol", T.BooleanType()),
    ]))),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
])


class _Capture:
    __slots__ = ("tag", "parts", "sink", "table")

    def __init__(self, tag, sink, table):
        self.tag = tag
        self.table = table
        self.parts = []
        self.sink = sink


class PageParser(HTMLParser):
    """Collects the first title, every h2 (and whether it lies in the first ol), every
    anchor's href and every table's rows of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = None
        self._title_seen = False
        self.h2 = []
        self.links = []
        self.tables = []
        self._open = []            # open text captures, innermost last
        self._table_stack = []     # indexes into self.tables
        self._row = None           # cells of the open row of the innermost table
        self._ol_state = 0         # 0 before the first ol, 1 inside it, 2 after it
        self._ol_depth = 0

    # -- captures ---------------------------------------------------------------------
    def _start_capture(self, tag, sink):
        self._open.append(_Capture(tag, sink, len(self._table_stack)))

    def _close_capture(self, tag):
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                closing = self._open[i:]
                del self._open[i:]
                for cap in reversed(closing):
                    cap.sink("".join(cap.parts))
                return True
        return False

    def _close_cells(self):
        for i in range(len(self._open) - 1, -1, -1):
            capture = self._open[i]
            if capture.tag in ("td", "th") and capture.table == len(self._table_stack):
                self._close_capture(capture.tag)
                return

    def _close_row(self):
        self._close_cells()
        if self._row is not None and self._table_stack:
            self.tables[self._table_stack[-1]].append(self._row)
        self._row = None

    # -- parser callbacks -------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "title":
            if not self._title_seen:
                self._title_seen = True
                self._start_capture("title", self._set_title)
        elif tag == "h2":
            entry = [None, self._ol_state == 1]
            self.h2.append(entry)
            self._start_capture("h2", lambda text, e=entry: e.__setitem__(0, text))
        elif tag == "a":
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
                    break
            self.links.append(href)
        elif tag == "ol":
            if self._ol_state == 0:
                self._ol_state = 1
                self._ol_depth = 1
            elif self._ol_state == 1:
                self._ol_depth += 1
        elif tag == "table":
            self.tables.append([])
            self._table_stack.append(len(self.tables) - 1)
            self._saved_rows = getattr(self, "_saved_rows", [])
            self._saved_rows.append(self._row)
            self._row = None
        elif tag == "tr":
            if self._table_stack:
                self._close_row()
                self._row = []
        elif tag in ("td", "th"):
            if self._table_stack and self._row is not None:
                self._close_cells()
                row = self._row
                self._start_capture(tag, row.append)

    def handle_endtag(self, tag):
        if tag in ("title", "h2"):
            self._close_capture(tag)
        elif tag in ("td", "th"):
            if self._row is not None:
                self._close_cells()
        elif tag == "tr":
            if self._table_stack:
                self._close_row()
        elif tag == "table":
            if self._table_stack:
                self._close_row()
                self._table_stack.pop()
                self._row = self._saved_rows.pop() if getattr(self, "_saved_rows", None) else None
        elif tag == "ol":
            if self._ol_state == 1:
                self._ol_depth -= 1
                if self._ol_depth == 0:
                    self._ol_state = 2

    def handle_data(self, data):
        for cap in self._open:
            cap.parts.append(data)

    def _set_title(self, text):
        self.title = text

    def finish(self):
        self.close()
        while self._table_stack:
            self._close_row()
            self._table_stack.pop()
            self._row = self._saved_rows.pop() if getattr(self, "_saved_rows", None) else None
        while self._open:
            self._close_capture(self._open[-1].tag)
        return self


def parse_page(html):
    """Parse one page; returns the parser with ``title``, ``h2``, ``links`` and ``tables``."""
    parser = PageParser()
    if html:
        parser.feed(html)
    return parser.finish()


def _parse_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    h2_type = pa.list_(pa.struct([("text", pa.string()), ("in_first_ol", pa.bool_())]))
    table_type = pa.list_(pa.list_(pa.list_(pa.string())))
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        titles, h2s, links, tables = [], [], [], []
        for html in htmls:
            p = parse_page(html)
            titles.append(p.title)
            h2s.append([{"text": t, "in_first_ol": f} for t, f in p.h2])
            links.append(p.links)
            tables.append(p.tables)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(titles, pa.string()),
                pa.array(h2s, h2_type),
                pa.array(links, pa.list_(pa.string())),
                pa.array(tables, table_type),
            ],
            names=["page_id", "title", "h2", "links", "tables"],
        )


def parse_pages(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``page_id, title, h2 array<struct<text, in_first_ol>>, links array<string>,
    tables array<array<array<string>>>`` for every page, parsed once on the executors."""
    ship_by_value(__name__)
    src = pages.select(pages[page_id].cast("bigint").alias("page_id"), pages[html].alias("html"))
    return src.mapInArrow(_parse_batches, PARSED_SCHEMA)


class TextParser(HTMLParser):
    """Collects all text outside scripts and styles; every tag, comment or declaration in between
    becomes a line break."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts = []
        self._hidden = False

    def handle_starttag(self, tag, attrs):
        self._hidden = tag in ("script", "style")
        self.parts.append("\n")

    def handle_startendtag(self, tag, attrs):
        self.parts.append("\n")

    def handle_endtag(self, tag):
        self._hidden = False
        self.parts.append("\n")

    def handle_data(self, data):
        if not self._hidden:
            self.parts.append(data)

    def _break(self, data):
        self.parts.append("\n")

    handle_comment = handle_decl = handle_pi = unknown_decl = _break


def page_text(html):
    """The text of one page. A tag or comment that the end of the page cuts off is none of it."""
    html = html or ""
    for opening, closing in (("<!--", "-->"), ("<", ">")):
        last = html.rfind(opening)
        if last >= 0 and html.find(closing, last) < 0 and (html[last + 1:last + 2].isalpha() or html[last + 1:last + 2] in "/!?"):
            html = html[:last]
    parser = TextParser()
    parser.feed(html)
    parser.close()
    return "".join(parser.parts)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, text`` for every page (``page_id, html``), extracted on the executors."""
    ship_by_value(__name__)

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = [page_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string")
