"""Geocoding of resolved localities against the place gazetteer.

Cascade per distinct (state, locality): guards (no name, non-place
word, state without candidates), then exact key matches within the
state on the normalized, expanded and space-free keys, the first
gazetteer row by geoid winning; leftovers go to a blocked fuzzy match.

Only distinct localities are matched and then joined back, so the work
grows with the number of localities, not with listing rows.  The
gazetteer side is reference data of fixed size; the key lookups are
equi-joins on (state, key) that Spark broadcasts when its measured size
is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import non_place, rnd, strip_ws
from ..functions.fuzzy import best_candidates, weighted_ratio_col
from ..functions.joins import join_reference
from .gazetteer import with_match_keys

GEO_COLUMNS = ["lat", "lon", "place_name", "geoid", "land_area_sqkm"]
HIT_FIELDS = ["geoid", "place_name", "lat", "lon", "land_area_sqkm", "norm"]
#: Names and candidates that are compared in one group.
NAMES_IN_BLOCK = 1000
CANDIDATES_IN_BLOCK = 10_000
BLOCK = ["state", "_name_part", "_candidate_part"]


def _first_by_key(gaz: DataFrame, key: str) -> DataFrame:
    """One gazetteer row per (state, key): the smallest geoid."""
    return gaz.groupBy("state", F.col(key).alias("k")).agg(
        F.min_by(F.struct(*HIT_FIELDS), F.col("geoid")).alias("hit")
    )


def exact_cascade(centers: DataFrame, gaz: DataFrame) -> DataFrame:
    """Guards and exact matches for distinct (state, rate_center) rows.

    Returns the centers with the match keys, ``geo_match_method``
    (``needs_fuzzy`` for leftovers) and a ``hit`` struct.
    """
    keyed = with_match_keys(centers.select("state", "rate_center").distinct(), "rate_center")
    by_norm = _first_by_key(gaz, "norm")
    by_nospace = _first_by_key(gaz, "nospace")
    states = gaz.select(F.col("state").alias("g_state")).distinct().withColumn("has_cand", F.lit(True))

    j = (
        keyed.join(states, keyed["state"] == states["g_state"], "left").drop("g_state")
        .join(by_norm.select(F.col("state").alias("s1"), F.col("k").alias("k1"), F.col("hit").alias("h_exact")),
              (F.col("state") == F.col("s1")) & (F.col("norm") == F.col("k1")), "left")
        .join(by_norm.select(F.col("state").alias("s2"), F.col("k").alias("k2"), F.col("hit").alias("h_exp")),
              (F.col("state") == F.col("s2")) & (F.col("expanded") == F.col("k2")), "left")
        .join(by_nospace.select(F.col("state").alias("s3"), F.col("k").alias("k3"), F.col("hit").alias("h_ns")),
              (F.col("state") == F.col("s3")) & (F.col("nospace") == F.col("k3")), "left")
    )
    name = F.col("rate_center")
    method = (
        F.when(name.isNull() | (strip_ws(name) == ""), "no_rate_center")
        .when(non_place(name), "non_place")
        .when(F.col("has_cand").isNull(), "no_state_candidates")
        .when(F.col("h_exact").isNotNull(), "exact")
        .when(F.col("h_exp").isNotNull(), "expanded")
        .when(F.col("h_ns").isNotNull(), "expanded_nospace")
        .otherwise("needs_fuzzy")
    )
    hit = (
        F.when(method == "exact", F.col("h_exact"))
        .when(method == "expanded", F.col("h_exp"))
        .when(method == "expanded_nospace", F.col("h_ns"))
    )
    return j.select("state", "rate_center", "norm", "expanded", "nospace",
                    method.alias("geo_match_method"), hit.alias("hit"))


def _hit_columns(area_digits: int = 4) -> list:
    return [
        F.col("hit.lat").alias("lat"),
        F.col("hit.lon").alias("lon"),
        F.col("hit.place_name").alias("place_name"),
        F.col("hit.geoid").alias("geoid"),
        rnd(F.col("hit.land_area_sqkm"), area_digits).alias("land_area_sqkm"),
    ]


def geocode_exact(centers: DataFrame, gaz: DataFrame) -> DataFrame:
    """Exact cascade result per locality; leftovers are ``needs_fuzzy``."""
    c = exact_cascade(centers, gaz)
    return c.select(
        "state", "rate_center", *_hit_columns(), "geo_match_method",
        F.when(F.col("hit").isNotNull(), F.lit(100.0)).alias("geo_match_score"),
    )


def _in_blocks(names: DataFrame, cands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names and candidates dealt into blocks, so that every name meets each candidate of its state in one of them.

    The number of blocks follows the number of rows: no block grows with
    the tables, and a large state is spread over many tasks.
    """
    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("state").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    def dealt(key: str, parts: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    sizes = F.broadcast(parts(names, NAMES_IN_BLOCK, "_n").join(parts(cands, CANDIDATES_IN_BLOCK, "_c"), "state"))
    # The rows are few but expensive to pair: a given number of partitions keeps them apart.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(rows.repartition(tasks, *BLOCK) for rows in (
        names.join(sizes, "state").select("state", "expanded", dealt("expanded", "_n").alias("_name_part"), every("_c").alias("_candidate_part")),
        cands.join(sizes, "state").select("state", "geoid", "norm", every("_n").alias("_name_part"), dealt("norm", "_c").alias("_candidate_part"))))


def _scored_pairs(names: DataFrame, gaz: DataFrame, scorer, best: int) -> DataFrame:
    """Distinct (state, expanded) keys with candidate names of their state (``f_hit``) and their score.

    Candidates are the first-by-geoid row of every distinct normalized
    name.  By weighted ratio, each block of candidates gives only its
    ``best`` ones of every key; callers reduce them by key.
    """
    cands = _first_by_key(gaz, "norm").select(F.col("state").alias("c_state"), F.col("hit").alias("f_hit"))
    keys = names.select("state", "expanded").distinct()
    if scorer is not weighted_ratio_col:
        pairs = join_reference(keys, cands, "state", "c_state", F.col("expanded")).drop("c_state")
        return pairs.withColumn("f_score", scorer(F.col("expanded"), F.col("f_hit.norm")))
    named = cands.filter(F.col("f_hit.norm").isNotNull())
    left, right = _in_blocks(keys, named.select(F.col("c_state").alias("state"), "f_hit.geoid", "f_hit.norm"))

    def best_of_block(names, candidates):
        return best_candidates(names, candidates, best)
    found = left.groupBy(*BLOCK).cogroup(right.groupBy(*BLOCK)).applyInPandas(
        best_of_block, "state string, expanded string, norm string, f_score double")
    return found.join(named, (found["state"] == named["c_state"]) & (found["norm"] == named["f_hit.norm"])).select(
        "state", "expanded", "f_hit", "f_score")


def geocode(centers: DataFrame, gaz: DataFrame, min_score: float = 85.0, scorer=weighted_ratio_col) -> DataFrame:
    """Full geocoding: exact cascade, then the best fuzzy candidate per leftover.

    A fuzzy score at or above ``min_score`` is a ``fuzzy`` match (score
    rounded to 1 decimal); below it the locality is ``unmatched`` and keeps
    the rejected candidate and its score for review.  The best candidate is
    the one with the highest score, then the smallest geoid.
    """
    c = exact_cascade(centers, gaz)
    needs = F.col("geo_match_method") == "needs_fuzzy"
    order = F.struct((-F.col("f_score")).alias("s"), F.col("f_hit.geoid").alias("g"))
    found = _scored_pairs(c.filter(needs), gaz, scorer, 1).groupBy("state", "expanded").agg(
        F.min_by(F.struct("f_hit", "f_score"), order).alias("f")).select(
        F.col("state").alias("f_state"), F.col("expanded").alias("f_expanded"), "f.*")
    best = c.join(found, needs & (c["state"] == found["f_state"]) & (c["expanded"] == found["f_expanded"]), "left")
    fuzzy_ok = F.col("f_score") >= F.lit(min_score)
    method = (
        F.when(F.col("geo_match_method") != "needs_fuzzy", F.col("geo_match_method"))
        .when(fuzzy_ok, "fuzzy")
        .otherwise("unmatched")
    )
    hit = F.when(F.col("geo_match_method") != "needs_fuzzy", F.col("hit")).when(fuzzy_ok, F.col("f_hit"))
    score = (
        F.when(F.col("hit").isNotNull(), F.lit(100.0))
        .when(F.col("geo_match_method") == "needs_fuzzy", rnd(F.col("f_score"), 1))
    )
    candidate = F.when(F.col("hit").isNotNull(), F.col("hit.norm")).otherwise(F.col("f_hit.norm"))
    return best.select(
        "state", "rate_center",
        method.alias("method"), hit.alias("final_hit"), score.alias("score"), candidate.alias("candidate"),
    ).select(
        "state", "rate_center",
        F.col("final_hit.lat").alias("lat"),
        F.col("final_hit.lon").alias("lon"),
        F.col("final_hit.place_name").alias("place_name"),
        F.col("final_hit.geoid").alias("geoid"),
        rnd(F.col("final_hit.land_area_sqkm"), 4).alias("land_area_sqkm"),
        F.col("method").alias("geo_match_method"),
        F.col("score").alias("geo_match_score"),
        F.col("candidate").alias("geo_match_candidate"),
    )


def fuzzy_candidates_topk(centers: DataFrame, gaz: DataFrame, k: int = 3, scorer=weighted_ratio_col) -> DataFrame:
    """The ``k`` best in-state candidates of every locality left after the exact cascade.

    One row per (locality, rank): candidate name key, place, geoid and
    score (1 decimal), best first, equal scores by smallest geoid.  The
    ranking is a window per name limited to ``k`` rows, which Spark
    applies within each task before the shuffle; a group holds one
    state's candidate names, reference data of bounded size.
    """
    c = exact_cascade(centers, gaz).filter(F.col("geo_match_method") == "needs_fuzzy")
    w = Window.partitionBy("state", "expanded").orderBy(F.desc("f_score"), F.col("f_hit.geoid"))
    top = _scored_pairs(c, gaz, scorer, k).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    ranked = c.select("state", "rate_center", "expanded").join(top, ["state", "expanded"])
    return ranked.select(
        "state", "rate_center", "expanded", F.col("rank").cast("int").alias("rank"),
        F.col("f_hit.norm").alias("candidate"), F.col("f_hit.place_name").alias("place_name"),
        F.col("f_hit.geoid").alias("geoid"), rnd(F.col("f_score"), 1).alias("score"),
    )


def method_profile(geocoded: DataFrame, col: str = "geo_match_method") -> DataFrame:
    """Count and share of rows per value of ``col`` (match method, tier...).

    Counts are aggregated first; the share comes from a window over the
    handful of aggregated rows.
    """
    per = geocoded.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per.select(col, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def fuzzy_review_queue(geocoded: DataFrame, k: int = 8) -> DataFrame:
    """Review queues: the k weakest accepted fuzzy matches and the first k unmatched.

    ``queue`` names the list and ``position`` orders rows within it; the
    unmatched list is in (state, rate_center) order and carries the
    rejected candidate and its score.  Both are distributed top-k sorts.
    """
    cols = ["state", "rate_center", "geo_match_method", "geo_match_score",
            "geo_match_candidate", "place_name", "geoid"]
    weakest = (geocoded.filter(F.col("geo_match_method") == "fuzzy")
               .orderBy("geo_match_score", "state", "rate_center").limit(k)
               .withColumn("queue", F.lit("weakest_fuzzy"))
               .withColumn("position", F.row_number().over(Window.orderBy("geo_match_score", "state", "rate_center"))))
    unmatched = (geocoded.filter(F.col("geo_match_method") == "unmatched")
                 .orderBy("state", "rate_center").limit(k)
                 .withColumn("queue", F.lit("unmatched"))
                 .withColumn("position", F.row_number().over(Window.orderBy("state", "rate_center"))))
    return weakest.select("queue", "position", *cols).unionByName(unmatched.select("queue", "position", *cols))


def geocode_changes(centers: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Localities whose exact geocode differs between two prepared gazetteers, with both results."""
    def under(gaz: DataFrame, side: str) -> DataFrame:
        return geocode_exact(centers, gaz).select("state", "rate_center", F.col("geo_match_method").alias(f"{side}_method"), *[
            F.col(c).alias(f"{side}_{c}") for c in ("geoid", "place_name", "lat", "lon")])
    same = reduce(and_, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("method", "geoid", "lat", "lon")])
    both = under(old, "old").join(under(new, "new"), ["state", "rate_center"])
    return both.filter(~same).select("state", "rate_center", *[
        f"{side}_{c}" for c in ("method", "geoid", "place_name", "lat", "lon") for side in ("old", "new")])
