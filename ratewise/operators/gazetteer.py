"""Gazetteer preparation: vintage choice, matching keys and typed dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import expand_abbrev, normalize_place, strip_ws


def select_vintage(places: DataFrame, requested: int = 2025, oldest: int = 2020) -> DataFrame:
    """Places rows of the chosen vintage, all columns unchanged.

    The choice is a one-row aggregate joined back as a filter, so the plan
    stays lazy; when no vintage in range is landed the job fails with an
    error instead of returning rows.  With a year-partitioned table the
    filter prunes partitions.
    """
    y = F.col("year")
    chosen = places.agg(F.coalesce(
        F.max(F.when(y == requested, y)), F.max(F.when(y.between(oldest, requested), y))
    ).alias("_chosen"))
    checked = chosen.select(F.when(F.col("_chosen").isNull(), F.raise_error(F.lit(
        f"no gazetteer vintage between {oldest} and {requested} is landed"
    )).cast("int")).otherwise(F.col("_chosen")).alias("_chosen"))
    return places.join(F.broadcast(checked), places["year"] == checked["_chosen"], "left_semi")


def newest_vintage(places: DataFrame) -> DataFrame:
    """Places rows of the newest landed vintage (a semi-join to the one-row maximum)."""
    newest = places.agg(F.max("year").alias("_newest"))
    return places.join(F.broadcast(newest), places["year"] == newest["_newest"], "left_semi")


def place_name_keys(places: DataFrame) -> DataFrame:
    """Matching keys of every place name: ``norm`` and space-free ``nospace``."""
    norm = normalize_place("name")
    return places.select(
        "geoid", "year", "name",
        norm.alias("norm"),
        F.regexp_replace(norm, " ", "").alias("nospace"),
    )


def prepare_gazetteer(places: DataFrame, year: int | None = None) -> DataFrame:
    """Typed matching dimension from the newest vintage, or the one to use for ``year``.

    Rows without coordinates are dropped; area is converted to km²
    (unrounded).  Names repeated within a state stay; matching later
    takes the first by geoid.
    """
    vintage = newest_vintage(places) if year is None else select_vintage(places, year)
    g = vintage.filter(F.col("intptlat").isNotNull() & F.col("intptlong").isNotNull())
    norm = normalize_place("name")
    return g.select(
        "geoid",
        F.upper(strip_ws("usps")).alias("state"),
        F.col("name").alias("place_name"),
        F.col("intptlat").cast("double").alias("lat"),
        F.col("intptlong").cast("double").alias("lon"),
        (F.col("aland").cast("double") / 1e6).alias("land_area_sqkm"),
        norm.alias("norm"),
        F.regexp_replace(norm, " ", "").alias("nospace"),
    )


def rate_center_match_keys(names: DataFrame, col: str = "rate_center") -> DataFrame:
    """Normalized, expanded and space-free keys of each distinct locality name."""
    distinct = names.select(strip_ws(col).alias("rate_center")).filter(F.col("rate_center").isNotNull()).distinct()
    return with_match_keys(distinct, "rate_center")


def with_match_keys(df: DataFrame, col: str = "rate_center") -> DataFrame:
    norm = normalize_place(col)
    expanded = expand_abbrev(norm)
    return df.withColumn("norm", norm).withColumn("expanded", expanded).withColumn(
        "nospace", F.regexp_replace(expanded, " ", "")
    )
