"""Landed search pages and code lists: dedupe fetches, resolve pages, resume work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_placeholder, strip_ws
from ..session import run_path
from ..sources.html_rows import parse_pages
from ..sources.tables import materialize
from .resolve import RESOLVED_COLUMNS, resolve_rate_centers


def query_key(col: str = "clli_query"):
    """Searched code as a key: stripped and uppercased."""
    return F.upper(strip_ws(col))


def usable_page():
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_page_per_query(pages: DataFrame) -> DataFrame:
    """Page to use per searched code, with attempt and failure counts."""
    order = F.when(usable_page(), F.struct("fetched_at", "page_id"))
    return pages.groupBy(query_key().alias("clli_query")).agg(
        F.max_by("page_id", order).alias("page_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~usable_page()).alias("failed"),
    )


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """The page chosen per query (latest usable fetch) with its html, in one pass.

    ``max_by`` keeps only the best page of each query within every task
    before the shuffle, so the html travels once for the chosen pages
    instead of joining all pages back to the chosen ids.
    """
    best = pages.filter(usable_page()).groupBy(query_key().alias("clli_query")).agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("p")
    )
    return best.select(F.col("p.page_id").alias("page_id"), "clli_query",
                       F.col("p.fetched_at").alias("fetched_at"), F.col("p.html").alias("html"))


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Listing rows and labelled switch fields of every page with html."""
    return parse_pages(pages.filter(F.col("html").isNotNull()))


def resolve_pages(pages: DataFrame) -> DataFrame:
    """Resolve each query's latest usable page; a page without votable rows is a miss."""
    return resolve_chosen_pages(latest_usable_pages(pages))


def resolve_chosen_pages(chosen: DataFrame) -> DataFrame:
    """Resolution rows of chosen pages, one page per query.

    ``chosen`` holds ``page_id``, the normalized ``clli_query`` and
    ``html``.  The pages are parsed once, into a table below the checkpoint
    folder that the votes and the misses both read.
    """
    folder = run_path(chosen.sparkSession, "page-rows")
    return resolve_parsed_pages(materialize(parse_pages(chosen, mark_pages=True), folder))


def can_vote():
    """Listing rows that can vote; never true for the row that marks a page."""
    named = F.col("rate_center").isNotNull() & ~is_placeholder(strip_ws("rate_center"))
    return F.coalesce(named & (F.col("row_no") > 0), F.lit(False))


def resolve_parsed_pages(rows: DataFrame) -> DataFrame:
    """Resolution of parsed pages with their marking rows, one page per query.

    Rows are voted as listing rows (ties after the prefix test go to the
    smaller row number), and every query whose page has no row that can
    vote gets one ``no_results`` row.
    """
    votable = can_vote() & F.col("clli").isNotNull()
    resolved = resolve_rate_centers(rows.filter(votable).withColumnRenamed("row_no", "row_key"), order_col="row_key")
    return resolved.unionByName(miss_rows(_queries_without(rows, votable)))


def _queries_without(rows: DataFrame, condition: Column) -> DataFrame:
    """Queries of parsed pages none of whose rows meet the condition."""
    return rows.groupBy("clli_query").agg(F.bool_or(condition).alias("met")).filter(~F.col("met")).select("clli_query")


def miss_rows(queries: DataFrame) -> DataFrame:
    """One ``no_results`` row per query, other resolution columns null."""
    return queries.select(
        "clli_query",
        F.lit(None).cast("string").alias("clli"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("rate_center"),
        F.lit(None).cast("map<string,bigint>").alias("rate_center_fd"),
        F.lit("no_results").alias("resolution_method"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("bigint").alias("n_prefixes"),
    ).select(*RESOLVED_COLUMNS)


def miss_records(pages: DataFrame) -> DataFrame:
    """Queries whose latest usable page gives no votable row."""
    misses = _queries_without(parse_pages(latest_usable_pages(pages), mark_pages=True), can_vote())
    return misses.select(
        "clli_query",
        F.lit(None).cast("string").alias("clli"),
        F.lit(None).cast("string").alias("rate_center"),
        F.lit("no_results").alias("resolution_method"),
        F.lit(None).cast("double").alias("confidence"),
    )


def scan_target_lines(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Codes of a code list: stripped, uppercased, blanks and # comments dropped, first line kept.

    The per-code minimum is a map-side combined aggregation, so a code
    repeated on many lines never gathers its lines in one task.
    """
    code = F.upper(strip_ws(line_col))
    return (
        lines.select(code.alias("code"), F.col(order_col).alias("line_no"))
        .filter(F.col("code").isNotNull() & (F.col("code") != "") & ~F.col("code").startswith("#"))
        .groupBy("code").agg(F.min("line_no").alias("line_no"))
    )


def read_target_file(spark, path: str) -> DataFrame:
    """Codes of newline-separated code list files, each kept at its first line.

    Lines are read by the text source, which splits large files across
    tasks.  Line order is recovered without a global sort: a line's
    position is (file, start of its file split, its row id within the
    task), and rows of one split keep their order inside a task.  The
    result has ``code`` and ``first_seen``, a struct that orders codes as
    their first lines appear.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("pos"),
    )
    code = F.upper(strip_ws("line"))
    return (
        lines.select(code.alias("code"), "pos")
        .filter(F.col("code").isNotNull() & (F.col("code") != "") & ~F.col("code").startswith("#"))
        .groupBy("code").agg(F.min("pos").alias("first_seen"))
    )


def done_queries(prefix_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Codes with a result: any listing row, or a fetched page (no-results pages count)."""
    from_rows = prefix_rows.select(query_key().alias("code"))
    from_pages = pages.filter(usable_page()).select(query_key().alias("code"))
    return from_rows.unionByName(from_pages).distinct()


def pending_targets(targets: DataFrame, done: DataFrame) -> DataFrame:
    """Codes from the list that have no result yet."""
    return targets.join(done, "code", "left_anti")


def dry_run(pending: DataFrame, n: int = 20, order_col: str = "line_no") -> DataFrame:
    """First ``n`` pending codes in list order (a distributed top-k)."""
    return pending.orderBy(order_col).limit(n)
