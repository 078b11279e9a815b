"""Listing-row extraction from search pages, on hand-written pages (made up for the test)."""

from __future__ import annotations

import pyarrow as pa

from ratewise.operators import pages as pg
from ratewise.sources import html_rows
from ratewise.sources.html_rows import extract_rows, labelled_field

HEAD = "<tr><th>NPA-NXX</th><th>State</th><th>Co</th><th>FRN</th><th>RMD</th><th>OCN</th><th>RC</th>" \
       "<th>CLLI</th><th>Date</th><th>Info</th></tr>"


def _row(cells, cls="results"):
    return f'<tr class="{cls}">' + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


CELLS = ["214-200", "TX", "A&amp;B<br>Telephone", "1", "", "99", " DALLAS ", '<a href="/x">DLLSTXAA01T</a>',
         "01/02/2003", "Prefix Type: CLEC<br>Switch Name:<br>LATA: 552<br>Tandem: DLLSTXTA"]


def test_first_results_table_and_cells():
    html = ("<html><table class='nav'>" + _row(["x"] * 10) + "</table>"
            "<table class='wide resultstable'>" + HEAD + _row(CELLS) + _row(CELLS[:9]) + _row(CELLS, "other")
            + "</table><table class='resultstable'>" + _row(CELLS) + "</table></html>")
    rows = extract_rows(html)
    assert len(rows) == 1
    r = rows[0]
    assert r[2] == "A&B\nTelephone"
    assert r[4] is None
    assert r[6] == "DALLAS"
    assert r[7] == "DLLSTXAA01T"
    assert labelled_field(r[9], "Prefix Type:") == "CLEC"
    assert labelled_field(r[9], "Switch Name:") is None
    assert labelled_field(r[9], "Switch Type:") is None
    assert labelled_field(r[9], "LATA:") == "552"


def test_tags_that_close_themselves():
    """Browsers ignore the slash of <td/> and read </br> as <br>."""
    html = "<table class=resultstable><tr class=results>" + "".join(f"<td/>{c}" for c in ["1", "TX", "a</br>b", *"4567", "<a/>CODE</a> x", "9", "LATA: 5"]) + "</table>"
    assert extract_rows(html) == [["1", "TX", "a\nb", *"4567", "CODE", "9", "LATA: 5"]]


def test_unclosed_cells_and_rows():
    cells = "".join(f"<td>{c}" for c in ["214-201", "TX", "Co", "1", "N", "9", "PLANO", "PLANTXXA", "01/01/2001",
                                          "Tandem: X"])
    html = f"<table class=resultstable>{HEAD}<tr class=results>{cells}<tr class=results>{cells}</table>"
    rows = extract_rows(html)
    assert [r[6] for r in rows] == ["PLANO", "PLANO"]
    assert rows[0][7] == "PLANTXXA"


def test_link_text_overrides_switch_cell_and_nested_tables_are_skipped():
    cells = list(CELLS)
    cells[7] = 'code <a href="/y">FRSCTXAB</a> extra'
    cells[9] = "<table><tr><td>inner</td></tr></table>Switch Type: 5ESS"
    html = f"<table class=resultstable>{HEAD}{_row(cells)}</table>"
    r = extract_rows(html)[0]
    assert r[7] == "FRSCTXAB"
    assert labelled_field(r[9], "Switch Type:") == "5ESS"


def test_pages_without_results_are_misses(spark):
    # Made-up landed fetches: a results page, a no-results page, a failed fetch.
    good = f"<table class=resultstable>{HEAD}{_row(CELLS)}</table>"
    placeholder = list(CELLS)
    placeholder[6] = "XXXXXXXXXX"
    pages = spark.createDataFrame([
        (1, "dllstxaa ", "2026-01-01 00:00:00", 200, good),
        (2, "PLANTXXA", "2026-01-01 00:00:00", 200, "<p>No results</p>"),
        (3, "FRSCTXAB", "2026-01-01 00:00:00", 500, None),
        (4, "MCKNTXXA", "2026-01-01 00:00:00", 200, f"<table class=resultstable>{_row(placeholder)}</table>"),
        (5, "DLLSTXAA", "2025-12-01 00:00:00", 200, "<p>No results</p>"),
    ], "page_id long, clli_query string, fetched_at string, http_status int, html string").selectExpr(
        "page_id", "clli_query", "cast(fetched_at as timestamp) as fetched_at", "http_status", "html")
    got = {(r.clli_query, r.resolution_method) for r in pg.resolve_pages(pages).collect()}
    assert got == {("DLLSTXAA", "state_filtered"), ("PLANTXXA", "no_results"), ("MCKNTXXA", "no_results")}
    misses = {r.clli_query for r in pg.miss_records(pages).collect()}
    assert misses == {"PLANTXXA", "MCKNTXXA"}
    latest = {r.clli_query: (r.page_id, r.attempts, r.failed) for r in pg.latest_page_per_query(pages).collect()}
    assert latest["DLLSTXAA"] == (1, 2, 0)
    assert latest["FRSCTXAB"] == (None, 1, 1)


def test_unclosed_link_ends_with_its_cell():
    cells = list(CELLS)
    cells[7] = 'see <a href="/z">GRLDTXAA'
    r = extract_rows(f"<table class=resultstable>{HEAD}{_row(cells)}</table>")[0]
    assert r[7] == "GRLDTXAA"


def test_parsed_rows_are_handed_on_in_small_batches():
    """One batch of many pages, made up for the test, is not parsed as a whole before its first rows leave."""
    cells = "".join(f"<td>{i}</td>" for i in range(10))
    html = f"<table class='resultstable'><tr class='results'>{cells}</tr></table>"
    n = html_rows.BATCH_ROWS
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "clli_query": [" q "] * n, "html": [html] * (n - 1) + [None]})
    parts = list(html_rows.parse_batches(iter([pages]), mark_pages=True))
    assert [p.num_rows for p in parts] == [n, n - 2]
    assert [parts[0][c][1].as_py() for c in ("page_id", "row_no", "clli_query", "npa_nxx")] == [0, 1, "Q", "0"]
