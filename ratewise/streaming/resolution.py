"""Incremental resolution with Structured Streaming.

Two resumable jobs keep a resolved table current as landed data arrives:

* ``start_prefix_resolution`` streams listing rows into a streaming
  aggregation: the votes of every candidate locality are kept in Spark's
  state store.  A batch writes only the candidates whose votes changed,
  with their new totals.  Late rows simply add their votes; nothing is
  dropped for lateness.
* ``start_page_resolution`` streams landed search pages.  A batch resolves
  the latest usable page that it brings for each query and writes the rows
  with the page's fetch time.

Both write changes and never rewrite earlier ones; ``resolved_prefixes`` and
``resolved_pages`` read the newest state out of them, so a pair or query that
changed is replaced, and a late page with an older fetch time never wins.
Every batch writes a folder of its own, so a replayed batch (after a failure
or a restart) overwrites itself instead of being counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.pages import query_key, resolve_parsed_pages, usable_page
from ..operators.resolve import CANDIDATE_KEY, candidate_votes, resolve_candidates
from ..session import run_path
from ..sources.html_rows import PARSED_SCHEMA, parse_pages
from ..sources.tables import materialize

CANDIDATE_SCHEMA = (
    "clli_query string, clli string, rate_center string, in_code_state boolean, votes bigint, "
    "best_row struct<npa: array<struct<length: int, digits: string>>, ord: bigint>"
)
RESOLVED_SCHEMA = (
    "clli_query string, clli string, state string, rate_center string, "
    "rate_center_fd map<string,bigint>, resolution_method string, confidence double, n_prefixes bigint"
)
_PAGE = ["fetched_at", "page_id"]


def _source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a Parquet dataset folder, or over one Parquet file.

    The file source watches folders, so a single-file table is streamed
    from its folder with a file-name filter.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = static.inputFiles()
    if len(files) == 1 and files[0].endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _write_batch(rows: DataFrame, root: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/batch={batch_id}")


def _batches(spark: SparkSession, root: str, name: str, schema: str | StructType) -> DataFrame:
    """Everything that the batches wrote; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def store_votes(root: str) -> Callable[[DataFrame, int], None]:
    """Batch handler: write the changed candidates of a batch."""
    return lambda changed, batch_id: _write_batch(changed, root, "votes", batch_id)


def start_prefix_resolution(spark: SparkSession, source_path: str, out_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Stream listing rows from ``source_path`` into votes below ``out_root``; ``resolved_prefixes`` reads the result."""
    votes = candidate_votes(_source(spark, source_path, max_files_per_trigger))
    return _start(votes, store_votes(out_root), checkpoint, available_now, interval)


def resolved_prefixes(spark: SparkSession, out_root: str) -> DataFrame:
    """One voted locality per pair from the listing rows streamed so far.

    Votes only grow and the best row only gets smaller, so the newest
    totals of a candidate are its largest votes and its smallest best row.
    """
    totals = _batches(spark, out_root, "votes", CANDIDATE_SCHEMA).groupBy(*CANDIDATE_KEY).agg(
        F.max("votes").alias("votes"), F.min("best_row").alias("best_row"))
    return resolve_candidates(totals)


def store_pages(root: str, keep_raw: bool = False) -> Callable[[DataFrame, int], None]:
    """Batch handler: resolve the latest usable page of each query in a batch.

    With ``keep_raw`` the listing rows extracted from those pages are
    written too, for ``raw_rows`` to read.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.filter(usable_page()).select("page_id", query_key().alias("clli_query"), "fetched_at", "html")
        latest = usable.groupBy("clli_query").agg(F.max(F.struct(*_PAGE)).alias("page")).select("clli_query", *[f"page.{c}" for c in _PAGE])
        rows = materialize(parse_pages(usable.join(latest.select("page_id"), "page_id", "left_semi"), mark_pages=True), run_path(spark, "streamed-pages"))
        if keep_raw:
            _write_batch(rows, root, "raw", batch_id)
        _write_batch(resolve_parsed_pages(rows).join(latest, "clli_query"), root, "pages", batch_id)
    return store


def start_page_resolution(spark: SparkSession, source_path: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          interval: str = "1 minute", keep_raw: bool = False) -> StreamingQuery:
    """Stream landed pages from ``source_path`` below ``out_root``; ``resolved_pages`` reads the result, misses included."""
    return _start(_source(spark, source_path, max_files_per_trigger), store_pages(out_root, keep_raw), checkpoint, available_now, interval)


def resolved_pages(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows of every query's newest page streamed so far."""
    rows = _batches(spark, out_root, "pages", f"{RESOLVED_SCHEMA}, fetched_at timestamp, page_id bigint")
    newest = rows.groupBy("clli_query").agg(F.max(F.struct(*_PAGE)).alias("page")).select("clli_query", *[f"page.{c}" for c in _PAGE])
    return rows.join(newest, ["clli_query", *_PAGE], "left_semi").drop(*_PAGE)


def raw_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Listing rows extracted by every batch of a page stream run with ``keep_raw``."""
    return _batches(spark, out_root, "raw", PARSED_SCHEMA).filter(F.col("row_no") > 0)
