"""Stored localities that a new scrape refreshes where it changed something.

Each run resolves the listings and compares the resolved rows with those of
the run before.  The localities of rows that are new, gone or different are
the change set; only they pass through the enrichment, and only they are
written.  A locality without codes is written as removed.  The current
table is the newest entry of every locality.

A run writes into folders of its own and is listed in ``runs`` at the end.
Only listed runs count, so one that stopped halfway is repeated whole, and
a repeated refresh finds no change and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import KEY
from ..operators.resolve import resolve_rate_centers
from ..session import run_path
from ..sources.tables import materialize

PAIR = ["clli_query", "clli"]


def changed_localities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Localities whose resolved rows are not the same set before and after.

    A pair that moved from one locality to another changes both.
    """
    def content(rows: DataFrame, side: str) -> DataFrame:
        columns = [F.sort_array(F.map_entries(c)).alias(c) if rows.schema[c].dataType.typeName() == "map" else F.col(c)
                   for c in sorted(rows.columns) if c not in PAIR]
        return rows.select(*PAIR, F.struct(*columns).alias(side))
    both = content(before, "old").join(content(after, "new"), PAIR, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    side = F.explode(F.array(*[F.struct(*[F.col(f"{s}.{k}").alias(k) for k in KEY]) for s in ("old", "new")])).alias("locality")
    return both.select(side).select("locality.*").dropna().distinct()


class StoredLocalities:
    """The enriched localities below ``root``; ``enrich`` makes their rows, one per locality, from resolved rows."""

    def __init__(self, spark: SparkSession, root: str, enrich: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.enrich = enrich

    def last_run(self) -> int:
        """Number of the last complete run, 0 before the first."""
        try:
            return self.spark.read.parquet(f"{self.root}/runs").agg(F.max("run")).first()[0] or 0
        except AnalysisException:
            return 0

    def table(self) -> DataFrame:
        """One row per locality with the run that last changed it."""
        runs = range(1, self.last_run() + 1)
        entries = self.spark.read.parquet(*[f"{self.root}/localities/{n}" for n in runs])
        values = [c for c in entries.columns if c not in KEY]
        newest = entries.groupBy(*KEY).agg(F.max_by(F.struct(*values), F.col("run")).alias("e"))
        return newest.filter(~F.col("e.removed")).select(*KEY, *[f"e.{c}" for c in values if c != "removed"])

    def refresh(self, listings: DataFrame) -> int:
        """Bring the table up to all ``listings``; returns the number of localities enriched or removed."""
        last = self.last_run()
        run = last + 1
        resolved = materialize(resolve_rate_centers(listings), f"{self.root}/resolved/{run}")
        touched = resolved.select(*KEY).dropna().distinct()
        if last:
            touched = changed_localities(self.spark.read.parquet(f"{self.root}/resolved/{last}"), resolved)
        touched = materialize(touched, run_path(self.spark, "changed-localities"))
        changed = touched.count()
        if last and not changed:
            return 0
        fresh = self.enrich(resolved.join(touched, KEY, "left_semi"))
        entries = touched.join(fresh.withColumn("_present", F.lit(True)), KEY, "left").select(
            *KEY, F.lit(run).alias("run"), F.col("_present").isNull().alias("removed"), *[c for c in fresh.columns if c not in KEY])
        entries.write.mode("overwrite").parquet(f"{self.root}/localities/{run}")
        self.spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return changed
