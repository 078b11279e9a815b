"""Directories taken from the listings: carriers per locality, telephone prefixes, and places over all their spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strip_ws
from .relational import KEY

PAIR = ["clli_query", "clli"]
#: A whole prefix (214-200) or one of its blocks (214-200-0XXX).
PREFIX = r"^[0-9]{3}-[0-9]{3}(-[0-9]XXX)?$"


def resolved_listings(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Listings of a telephone prefix with the locality that their pair resolved to.

    Rows are first reduced to one per (pair, prefix, carrier): a code that
    holds much of the table is small before it meets its resolution.  Each
    keeps the company and scrape of its latest listing.
    """
    latest = F.max_by(F.struct("company", "scraped_at", "row_id"), F.struct("scraped_at", "row_id")).alias("latest")
    kept = rows.select(*PAIR, strip_ws("npa_nxx").alias("npa_nxx"), strip_ws("ocn").alias("ocn"), F.col("ocn").alias("ocn_listed"), "company", "scraped_at", "row_id")
    kept = kept.filter(F.col("npa_nxx").rlike(PREFIX)).groupBy(*PAIR, "npa_nxx", "ocn", "ocn_listed").agg(latest)
    return kept.join(resolved.filter(F.col("state").isNotNull()).select(*PAIR, *KEY), PAIR)


def _latest(columns: list[str]) -> Column:
    """The columns of the latest listing in a group."""
    return F.max_by(F.struct(*columns), F.struct("latest.scraped_at", "latest.row_id"))


def locality_carriers(listings: DataFrame) -> DataFrame:
    """Carriers of each locality with their prefixes, switch codes and share of all prefixes listed there."""
    held = listings.filter(F.col("ocn") != "")
    names = held.groupBy("ocn").agg(_latest(["latest.company"])["company"].alias("company"))
    counts = held.groupBy(*KEY, "ocn").agg(F.count_distinct("npa_nxx").alias("prefixes"), F.count_distinct("clli").alias("n_clli"))
    total = counts.groupBy(*KEY).agg(F.sum("prefixes").alias("_all"))
    return counts.join(total, KEY).join(names, "ocn").select(
        *KEY, "ocn", "company", "prefixes", "n_clli", (F.col("prefixes") / F.col("_all")).alias("share"))


def prefix_directory(listings: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Switch, carrier, locality and point of every prefix, from its latest listing."""
    columns = ["clli", F.col("ocn_listed").alias("ocn"), "latest.company", *KEY]
    now = listings.groupBy("npa_nxx").agg(_latest(columns).alias("now"), F.count_distinct("clli").alias("n_clli")).select("npa_nxx", "now.*", "n_clli")
    return now.join(geocoded.select(*KEY, "lat", "lon", "geoid"), KEY, "left").select(
        "npa_nxx", "clli", "ocn", "company", *KEY, "lat", "lon", "geoid", "n_clli")


def place_rollup(geocoded: DataFrame, resolved: DataFrame, job_dates: DataFrame, populations: DataFrame) -> DataFrame:
    """One row per place: its spellings, and its switch codes, jobs and people counted once.

    ``populations`` has the place population of each locality.
    """
    found = geocoded.filter(F.col("geoid").isNotNull())
    jobs = job_dates.groupBy(*KEY).agg(F.count("*").alias("n_jobs"))
    people = populations.filter(F.col("geoid").isNotNull()).groupBy("geoid").agg(F.max("place_population").alias("place_population"))
    places = found.join(jobs, KEY, "left").groupBy("geoid").agg(
        F.min_by(F.struct("state", "place_name", "lat", "lon"), F.struct(*KEY)).alias("place"),
        F.array_sort(F.collect_set("rate_center")).alias("rate_centers"), F.coalesce(F.sum("n_jobs"), F.lit(0)).alias("n_jobs"))
    codes = resolved.select(*KEY, "clli").distinct().join(found.select(*KEY, "geoid"), KEY).groupBy("geoid").agg(F.count_distinct("clli").alias("n_clli"))
    return places.join(codes, "geoid", "left").join(people, "geoid", "left").select(
        "geoid", "place.*", "rate_centers", F.coalesce("n_clli", F.lit(0)).alias("n_clli"), "n_jobs", "place_population")
