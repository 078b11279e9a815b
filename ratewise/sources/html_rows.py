"""Listing-row extraction from landed search-result pages.

A page holds a table whose class list contains ``resultstable``; its
``tr`` elements with class ``results`` and at least 10 cells are the
listing rows.  The extractor follows the HTML table rules browsers use
for unclosed markup (a new ``td``/``th`` closes the open cell, a new
``tr`` closes the open row, ``</table>`` closes everything), decodes
entities and turns ``<br>`` into a line break.

``extract_rows`` is the per-page helper; ``parse_pages`` runs it over a
pages DataFrame with ``mapInArrow``, so Spark distributes the pages.
"""

from __future__ import annotations

import re
import sys

from html.parser import HTMLParser
from itertools import chain, islice
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions.vocab import SWITCH_FIELD_LABELS

# Python workers may not have this package on their path: ship this
# module's code with the task instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TableExtractor(HTMLParser):
    """Collects the rows of the first ``resultstable`` table."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0              # table nesting depth inside the target table
        self.in_target = False
        self.done = False
        self.row: list | None = None
        self.row_is_result = False
        self.cell: list[str] | None = None
        self.in_cell = False
        self.link_text: list[str] | None = None
        self.link_done = False
        self.cell_link: str | None = None
        self.rows: list[tuple[list[str], list[str | None]]] = []
        self._row_links: list[str | None] = []

    @staticmethod
    def _classes(attrs) -> set[str]:
        for k, v in attrs:
            if k == "class" and v:
                return set(v.split())
        return set()

    def _close_cell(self) -> None:
        if self.link_text is not None and not self.link_done:
            # A link left open ends with its cell, as in a browser.
            self.cell_link = "".join(self.link_text)
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
            self._row_links.append(self.cell_link)
        self.cell = None
        self.in_cell = False
        self.link_text = None
        self.cell_link = None
        self.link_done = False

    def _close_link(self) -> None:
        self.cell_link = "".join(self.link_text)
        self.link_text = None
        self.link_done = True

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None and self.row_is_result:
            self.rows.append((self.row, self._row_links))
        self.row = None
        self._row_links = []
        self.row_is_result = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.in_target:
            if tag == "table" and "resultstable" in self._classes(attrs):
                self.in_target = True
                self.depth = 1
            return
        if tag == "table":
            if self.depth == 1 and not self.in_cell:
                # A table cannot open between rows or cells: it ends this one.
                self._close_row()
                self.done = True
            self.depth += 1
            return
        if self.depth > 1:
            if self.cell is not None and tag == "br":
                self.cell.append("\n")
            return
        if tag == "tr":
            self._close_row()
            self.row = []
            self.row_is_result = "results" in self._classes(attrs)
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
                self.row_is_result = False
            self.in_cell = True
            self.cell = [] if tag == "td" else None
            if tag == "th":
                self.row.append(None)
                self._row_links.append(None)
        elif tag == "br" and self.cell is not None:
            self.cell.append("\n")
            if self.link_text is not None:
                self.link_text.append("\n")
        elif tag == "a" and self.link_text is not None:
            self._close_link()  # links do not nest
        elif tag == "a" and self.cell is not None and not self.link_done:
            self.link_text = []

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash in <td/> means nothing in HTML

    def handle_endtag(self, tag):
        if self.done or not self.in_target:
            return
        if tag == "br":
            self.handle_starttag("br", [])  # </br> is read as <br>
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "a" and self.link_text is not None:
            self._close_link()

    def handle_data(self, data):
        if self.done or not self.in_target or self.cell is None:
            return
        self.cell.append(data)
        if self.link_text is not None:
            self.link_text.append(data)

    def close(self):
        super().close()
        if self.in_target and not self.done:
            self._close_row()


_LINE_BREAK = re.compile(r"\s*[\r\n]\s*")


def visible_text(raw: str | None) -> str | None:
    """What a cell shows: no white space around its lines, no blank lines; None when nothing is left."""
    return _LINE_BREAK.sub("\n", raw.strip()) or None if raw else None


def labelled_field(misc: str | None, label: str) -> str | None:
    """Value after ``label`` up to the end of its line, stripped; None if absent or empty."""
    if not misc:
        return None
    for line in misc.split("\n"):
        i = line.find(label)
        if i >= 0:
            value = line[i + len(label):].strip()
            return value or None
    return None


def extract_rows(html: str | None) -> list[list[str | None]]:
    """Listing rows of one page as lists of 10 cell texts (cell 8 = link text if any)."""
    if html is None:
        return []
    p = _TableExtractor()
    p.feed(html)
    p.close()
    out = []
    for cells, links in p.rows:
        tds = [(c, l) for c, l in zip(cells, links) if c is not None]
        if len(tds) < 10:
            continue
        texts = [visible_text(c) for c, _ in tds[:10]]
        link = tds[7][1]
        if link is not None:
            texts[7] = visible_text(link)
        out.append(texts)
    return out


ROW_FIELDS = ["npa_nxx", "state", "company", "frn", "rmd", "ocn", "rate_center", "clli", "assign_date"]
SWITCH_FIELDS = SWITCH_FIELD_LABELS

PARSED_SCHEMA = StructType(
    [StructField("page_id", LongType()), StructField("row_no", IntegerType()),
     StructField("clli_query", StringType())]
    + [StructField(c, StringType()) for c in ROW_FIELDS]
    + [StructField(c, StringType()) for c in SWITCH_FIELDS]
)


#: Parsed rows that are handed on together.
BATCH_ROWS = 2000
_TYPES = {LongType(): pa.int64(), IntegerType(): pa.int32(), StringType(): pa.string()}
ARROW_SCHEMA = pa.schema([(f.name, _TYPES[f.dataType]) for f in PARSED_SCHEMA.fields])


def _page_rows(page_id: int, query: str | None, html: str, mark_pages: bool) -> Iterator[list]:
    q = query.strip().upper() if query is not None else None
    if mark_pages:
        yield [page_id, 0, q, *[None] * (len(ARROW_SCHEMA) - 3)]
    for n, cells in enumerate(extract_rows(html), start=1):
        yield [page_id, n, q, *cells[:9], *[labelled_field(cells[9], lab) for lab in SWITCH_FIELDS.values()]]


def parse_batches(batches: Iterator[pa.RecordBatch], mark_pages: bool = False) -> Iterator[pa.RecordBatch]:
    """Listing rows of batches of pages, at most ``BATCH_ROWS`` at a time.

    Pages become Python texts one by one, so a task holds the rows of a few
    pages, however many pages a batch has.
    """
    pages = (tuple(batch[c][i].as_py() for c in ("page_id", "clli_query", "html")) for batch in batches for i in range(batch.num_rows))
    rows = chain.from_iterable(_page_rows(*page, mark_pages) for page in pages if page[2] is not None)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), ARROW_SCHEMA.types)], schema=ARROW_SCHEMA)


def parse_pages(pages: DataFrame, mark_pages: bool = False) -> DataFrame:
    """Listing rows of every page: (page_id, row_no, clli_query, cells..., switch fields).

    With ``mark_pages`` every page with html also gives a row 0 without
    cells, which tells pages without listing rows from pages never parsed.
    """
    return pages.select("page_id", "clli_query", "html").mapInArrow(lambda batches: parse_batches(batches, mark_pages), PARSED_SCHEMA)
