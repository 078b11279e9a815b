"""Exact medians by distributed selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize


def exact_medians(counts: DataFrame, key: str, value: str, n: str) -> DataFrame:
    """Median per ``key`` of values given with their counts: the mean of the two middle ones, as column ``median``.

    Spark deals the values into ranges.  The totals of the ranges, a few
    rows per key, tell which range holds the middle; only there are values
    put in order, so no task holds all values of a key.  Values must not be
    null and appear once per key.
    """
    dealt = counts.select(F.col(key).alias("k"), F.col(value).alias("v"), F.col(n).alias("n")).repartitionByRange("k", "v")
    ranges = materialize(dealt.withColumn("part", F.spark_partition_id()), run_path(counts.sparkSession, "value-ranges"))
    totals = ranges.groupBy("k", "part").agg(F.sum("n").alias("in_part"), F.min("v").alias("start"))
    by_key = Window.partitionBy("k")
    placed = totals.select("k", "part", F.sum("in_part").over(by_key).alias("total"), "in_part",
                           (F.sum("in_part").over(by_key.orderBy("start")) - F.col("in_part")).alias("before"))
    # The middle ranks, counted from 1; they are the same for an odd total.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)
    middle = placed.select("k", "part", "before", low.alias("low"), high.alias("high")).filter(
        (F.col("before") < F.col("high")) & (F.col("before") + F.col("in_part") >= F.col("low")))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("k", "part").orderBy("v"))
    ranked = ranges.join(middle, ["k", "part"]).select("k", "v", "low", "high", (last - F.col("n")).alias("first"), last.alias("last"))

    def at(rank: str):
        return F.max(F.when((F.col("first") < F.col(rank)) & (F.col("last") >= F.col(rank)), F.col("v")))
    return ranked.groupBy(F.col("k").alias(key)).agg(((at("low") + at("high")) / 2).alias("median"))
