"""Incremental lookup table of point-service answers.

A lookup table keeps one landed answer per (source, request_key).  A key
already stored is never fetched again, so failed lookups are kept too;
``clear_errors`` drops stored failures so that those keys are looked up
again and the next successful answer takes their place.

``first_answers`` states the table over a whole response log;
``append_unseen`` is the incremental form that adds only keys the table
does not hold yet.  Both reduce with ``min_by`` on (fetched_at,
response_id), an aggregation Spark combines map-side, so a key answered
many times never gathers its responses in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import rounded_coordinate, to_double
from .relational import KEY as LOCALITY

KEY = ["source", "request_key"]
LOOKUP_COLUMNS = ["source", "request_key", "response_id", "fetched_at", "ok", "body"]


def _first_per_key(responses: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "response_id")
    rec = F.struct("response_id", "fetched_at", F.col("error").isNull().alias("ok"), "body")
    return responses.groupBy(*KEY).agg(F.min_by(rec, order).alias("r")).select(
        *KEY, "r.response_id", "r.fetched_at", "r.ok", "r.body"
    )


def first_answers(responses: DataFrame, clear_errors: bool = False) -> DataFrame:
    """One stored answer per (source, request_key) over a response log.

    Without ``clear_errors`` the first landed response is kept, error or
    not.  With it, error responses are dropped and the first successful
    response, if any, is kept.
    """
    r = responses.filter(F.col("error").isNull()) if clear_errors else responses
    return _first_per_key(r)


def clear_error_entries(table: DataFrame) -> DataFrame:
    """Drop stored failures so their keys count as unseen."""
    return table.filter(F.col("ok"))


def append_unseen(table: DataFrame, responses: DataFrame) -> DataFrame:
    """New entries for keys ``table`` does not hold: the first response of each.

    Append the result to the stored table; keys already stored, failed
    or not, are left alone.
    """
    unseen = responses.join(table.select(*KEY), KEY, "left_anti")
    return _first_per_key(unseen)


def unseen_keys(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Distinct (source, request_key) pairs of ``wanted`` that still need a lookup."""
    return wanted.select(*KEY).distinct().join(table.select(*KEY), KEY, "left_anti")


def stored_answers(spark: SparkSession, path: str, clear_errors: bool = False) -> DataFrame:
    """The lookup table stored at ``path``, one row per key; empty before the first append.

    A failure that was looked up again gives way to the answer.  With
    ``clear_errors`` remaining failures are left out.
    """
    schema = "source string, request_key string, response_id bigint, fetched_at timestamp, ok boolean, body string"
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    order = F.struct((~F.col("ok")).alias("failed"), "fetched_at", "response_id")
    best = table.groupBy(*KEY).agg(F.min_by(F.struct(*LOOKUP_COLUMNS[2:]), order).alias("r")).select(*KEY, "r.*")
    return best.filter("ok") if clear_errors else best


def store_answers(responses: DataFrame, path: str, clear_errors: bool = False) -> DataFrame:
    """Append the answers of unseen keys to the table at ``path`` and return the table.

    Nothing stored is rewritten, and repeating a run adds nothing.  With
    ``clear_errors`` keys whose stored lookup failed count as unseen until
    an answer without an error arrives.
    """
    spark = responses.sparkSession
    landed = responses.filter(F.col("error").isNull()) if clear_errors else responses
    append_unseen(stored_answers(spark, path, clear_errors), landed).write.mode("append").parquet(path)
    return stored_answers(spark, path, clear_errors)


def needed_requests(points: DataFrame, dated: DataFrame, lag: int = 3) -> DataFrame:
    """Lookups that localities need: (source, lat, lon, year) with each state and rate_center.

    ``points`` are localities with lat and lon; ``dated`` has lat, lon and
    ``job_day`` beside the locality.  Flood and soil are asked at 5 decimals,
    precipitation at 4; the daily series once for every calendar year that
    the job day and the ``lag`` days before it touch.
    """
    def of(rows: DataFrame, source: str, digits: int, year: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), rounded_coordinate("lat", digits).alias("lat"),
                           rounded_coordinate("lon", digits).alias("lon"), year.cast("int").alias("year"), *LOCALITY)
    no_year = F.lit(None)
    years = F.explode(F.sequence(F.year(F.date_sub("job_day", lag)), F.year("job_day")))
    by_year = dated.filter(F.col("job_day").isNotNull()).select("lat", "lon", *LOCALITY, years.alias("year"))
    return (of(points, "flood", 5, no_year).unionByName(of(points, "soil", 5, no_year))
            .unionByName(of(points, "prism", 4, no_year)).unionByName(of(by_year, "daymet", 4, F.col("year"))))


def pending_requests(needed: DataFrame, responses: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Needed lookups without a landed response, and how many localities need each.

    A failed response answers a request too, unless ``retry_failed``.
    """
    # Distinct localities first: a locality with very many job dates shrinks to a row before any shuffle.
    wanted = needed.distinct().groupBy("source", "lat", "lon", "year").agg(F.count("*").alias("localities"))
    landed = responses.filter(F.col("error").isNull()) if retry_failed else responses
    parts = F.split("request_key", r"[,|]")
    year = F.when(F.col("source") == "daymet", to_double(F.get(parts, 2)))
    answered = landed.select(F.col("source").alias("s"), to_double(F.get(parts, 0)).alias("y"),
                             to_double(F.get(parts, 1)).alias("x"), year.alias("in_year")).distinct()
    return wanted.join(answered, (wanted["source"] == answered["s"]) & (wanted["lat"] == answered["y"])
                       & (wanted["lon"] == answered["x"]) & wanted["year"].eqNullSafe(answered["in_year"]), "left_anti")
