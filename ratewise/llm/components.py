"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize


def _to_lowest(links: DataFrame, path: str) -> DataFrame:
    """Adds ``low``, the smallest of ``a`` and all its partners ``b``.

    The minima are written before they are joined back: both sides of that
    join then have a shuffle of their own, and adaptive execution can split
    a node that has a large share of the links.
    """
    lows = materialize(links.groupBy("a").agg(F.min("b").alias("low")), path)
    return links.join(lows, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has a link.

    Alternating star contraction: each round first points the larger
    neighbours of every node, then the smaller ones, at the smallest node
    around.  The distance to the component's smallest node shrinks
    geometrically, so a handful of rounds suffices; each is written to the
    shared checkpoint folder.  Links to itself and null ends are ignored.
    """
    folder = run_path(links.sparkSession, "components")
    current = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), f"{folder}/links")
    before = None
    for turn in range(1_000_000):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both, f"{folder}/{turn}-large-lows").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialize(large, f"{folder}/{turn}-large")
        lowest = _to_lowest(large, f"{folder}/{turn}-small-lows")
        small = lowest.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        current = materialize(small, f"{folder}/{turn}-small")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
