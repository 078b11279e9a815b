"""Resumable batch runs over landed search pages, appended to one stored table.

A run resolves only queries without a stored row and appends what it finds,
misses included, so finished queries are never done again and stored rows
never change.  All rows of a query are written to the same file, and files
appear whole: after a stop a query is either stored or still pending, and a
repeated run adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pages import latest_usable_pages, resolve_parsed_pages
from ..session import run_path
from ..sources.html_rows import PARSED_SCHEMA, parse_pages
from ..sources.tables import materialize
from .resolution import RESOLVED_SCHEMA


class PageRuns:
    """The stored results below ``root``, and optionally the extracted listing rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _table(self, name: str) -> str:
        """Folder of a table since the last restart."""
        starts = self._read(f"{self.root}/restarts", "number int").agg(F.max("number")).first()[0]
        return f"{self.root}/{name}/start={starts or 0}"

    def restart(self) -> None:
        """Begin with empty tables; the earlier ones stay in their folders."""
        number = int(self._table("results").rsplit("=", 1)[1]) + 1
        self.spark.createDataFrame([(number,)], "number int").coalesce(1).write.mode("append").parquet(f"{self.root}/restarts")

    def results(self) -> DataFrame:
        """Stored resolutions and misses with the number of the run that wrote them."""
        return self._read(self._table("results"), f"run int, {RESOLVED_SCHEMA}")

    def listing_rows(self) -> DataFrame:
        """Listing rows of the runs that kept them."""
        return self._read(self._table("rows"), PARSED_SCHEMA)

    def add(self, pages: DataFrame, run: int, keep_rows: bool = False) -> None:
        """Resolve the pages of all queries without a stored row and append the results.

        Pages of failed fetches write nothing, so their queries stay pending.
        """
        pending = latest_usable_pages(pages).join(self.results().select("clli_query").distinct(), "clli_query", "left_anti")
        parsed = materialize(parse_pages(pending, mark_pages=True), run_path(self.spark, "page-rows"))
        if keep_rows:  # before the results: a stop in between leaves the queries pending and the rows known by page
            kept = self.listing_rows().select("page_id").distinct()
            rows = parsed.filter(F.col("row_no") > 0).join(kept, "page_id", "left_anti")
            rows.repartition("page_id").write.mode("append").parquet(self._table("rows"))
        found = resolve_parsed_pages(parsed).select(F.lit(run).cast("int").alias("run"), "*")
        found.repartition("clli_query").write.mode("append").parquet(self._table("results"))
