"""Vote resolution: scraped listing rows -> one billing locality per switch code.

For every (searched code, listed switch code) the rows form a voting
pool: the rows whose state equals the code's state letters, or all rows
when none does.  The most frequent locality wins; ties go to the single
tied name that starts with the code's first three letters, then to the
row with the numerically smallest prefix.

Plan shape: one aggregation to (pair, locality, in-state) with map-side
partial aggregation, so a code holding a large share of all rows
collapses to its few distinct names before the shuffle; the pool,
ranking and winner are then computed over those small candidate rows
with a single shuffle on the pair key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code_state, is_placeholder, npa_key, rnd, strip_ws

RESOLVED_COLUMNS = [
    "clli_query", "clli", "state", "rate_center", "rate_center_fd",
    "resolution_method", "confidence", "n_prefixes",
]


def clean_prefix_rows(rows: DataFrame) -> DataFrame:
    """Strip names and states, drop placeholder localities, derive code state.

    Keeps every surviving row (repeats included) with ``code_state`` and
    ``in_code_state`` added.
    """
    stripped = rows.withColumn("rate_center", strip_ws("rate_center")).withColumn(
        "state", strip_ws("state")
    )
    cs = code_state("clli")
    return (
        stripped.filter(~is_placeholder("rate_center"))
        .withColumn("code_state", cs)
        .withColumn("in_code_state", F.coalesce(F.upper("state") == F.col("code_state"), F.lit(False)))
    )


CANDIDATE_KEY = ["clli_query", "clli", "rate_center", "in_code_state"]


def candidate_votes(rows: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Votes per (pair, locality, in code state), the mergeable core of a resolution.

    ``votes`` counts rows and ``best_row`` is the smallest (prefix key,
    ``order_col``) among them.  Both merge by ``sum`` and ``min``, so
    candidate tables of separate batches combine into the candidate table
    of their union (see ``merge_candidates``).
    """
    clean = clean_prefix_rows(rows).filter(F.col("clli").isNotNull())
    return clean.groupBy(*CANDIDATE_KEY).agg(
        F.count(F.lit(1)).alias("votes"),
        F.min(F.struct(npa_key("npa_nxx").alias("npa"), F.col(order_col).alias("ord"))).alias("best_row"),
    )


def merge_candidates(*tables: DataFrame) -> DataFrame:
    """Combine candidate tables of disjoint row sets into one."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy(*CANDIDATE_KEY).agg(
        F.sum("votes").cast("bigint").alias("votes"), F.min("best_row").alias("best_row")
    )


def pools_from_candidates(cand: DataFrame) -> DataFrame:
    """Candidate localities of each pair's voting pool.

    One row per (clli_query, clli, rate_center) in the pool with
    ``votes``, ``pool_size``, ``in_state`` (pool restricted to the code
    state), ``top`` votes, tie flags and ``best_row`` for the tie-break.
    """
    pair = Window.partitionBy("clli_query", "clli")
    prefix = F.upper(F.substring("clli", 1, 3))
    return (
        cand.withColumn("in_state", F.max("in_code_state").over(pair))
        .filter(F.col("in_code_state") == F.col("in_state"))
        .drop("in_code_state")
        .withColumn("pool_size", F.sum("votes").over(pair))
        .withColumn("top", F.max("votes").over(pair))
        .withColumn("is_tied", F.col("votes") == F.col("top"))
        .withColumn("is_prefix", F.upper("rate_center").startswith(prefix))
        .withColumn("n_tied", F.sum(F.col("is_tied").cast("int")).over(pair))
        .withColumn("n_prefix_tied", F.sum((F.col("is_tied") & F.col("is_prefix")).cast("int")).over(pair))
    )


def vote_pools(rows: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Voting pools of listing rows (``pools_from_candidates`` of ``candidate_votes``)."""
    return pools_from_candidates(candidate_votes(rows, order_col))


def rate_center_votes(rows: DataFrame) -> DataFrame:
    """Vote distribution behind each resolution, one row per pool candidate."""
    pair = Window.partitionBy("clli_query", "clli").orderBy(F.desc("votes"))
    return vote_pools(rows).select(
        "clli_query", "clli", "rate_center", "votes", "pool_size",
        (F.col("votes") / F.col("pool_size")).alias("share"),
        "in_state",
        F.rank().over(pair).cast("int").alias("rank"),
    )


def resolve_rate_centers(rows: DataFrame, confidence_digits: int = 3, order_col: str = "row_id") -> DataFrame:
    """Collapse listing rows to one voted locality per (clli_query, clli).

    ``order_col`` breaks the last ties (smallest value wins).
    """
    return resolve_candidates(candidate_votes(rows, order_col), confidence_digits)


def resolve_candidates(cand: DataFrame, confidence_digits: int = 3) -> DataFrame:
    """One voted locality per pair from a candidate table (``candidate_votes``)."""
    # The candidates of a pair are few: one array of them, largest votes first, answers every question about its pool.
    entry = F.struct((-F.col("votes")).alias("k"), F.col("rate_center").alias("rc"), "votes", "in_code_state", "best_row")
    pairs = cand.groupBy("clli_query", "clli").agg(F.collect_list(entry).alias("all"), F.max("in_code_state").alias("in_state"))
    pool = pairs.select("clli_query", "clli", "in_state", F.array_sort(
        F.filter("all", lambda e: e["in_code_state"] == F.col("in_state"))).alias("fd"))
    tied = pool.withColumn("top", F.col("fd")[0]["votes"]).withColumn("tied", F.filter("fd", lambda e: e["votes"] == F.col("top")))
    prefix = F.upper(F.substring("clli", 1, 3))
    named = tied.withColumn("prefix_tied", F.filter("tied", lambda e: F.upper(e["rc"]).startswith(prefix)))
    eligible = F.when(F.size("prefix_tied") > 0, F.col("prefix_tied")).otherwise(F.col("tied"))
    agg = named.select(
        "clli_query", "clli", "in_state", "top", "fd",
        F.array_min(F.transform(eligible, lambda e: F.struct(e["best_row"].alias("row"), e["rc"].alias("rc"))))["rc"].alias("rate_center"),
        F.size("tied").alias("n_tied"), F.size("prefix_tied").alias("n_prefix_tied"),
        F.aggregate("fd", F.lit(0).cast("bigint"), lambda n, e: n + e["votes"]).alias("pool_size"),
    )
    method = (
        F.when(F.col("n_tied") == 1, F.when(F.col("in_state"), "state_filtered").otherwise("majority"))
        .when(F.col("n_prefix_tied") == 1, "place_prefix")
        .otherwise("lowest_npa")
    )
    return agg.select(
        "clli_query",
        "clli",
        code_state("clli").alias("state"),
        "rate_center",
        F.map_from_arrays(
            F.transform("fd", lambda e: e["rc"]), F.transform("fd", lambda e: e["votes"])
        ).alias("rate_center_fd"),
        method.alias("resolution_method"),
        rnd(F.col("top") / F.col("pool_size"), confidence_digits).alias("confidence"),
        F.col("pool_size").alias("n_prefixes"),
    )


def resolution_run_profile(resolved: DataFrame, weak_below: float = 0.5) -> DataFrame:
    """One-row run report: rows written, weak rows, mean confidence, methods.

    Aggregates per method first, then folds the few method rows into one.
    """
    per_method = resolved.groupBy("resolution_method").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("confidence") < weak_below).alias("low"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
    )
    return per_method.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("output_rows"),
        F.coalesce(F.sum("low"), F.lit(0)).cast("bigint").alias("low_confidence_rows"),
        (F.sum("conf_sum") / F.sum("conf_n")).alias("mean_confidence"),
        F.map_from_entries(
            F.collect_list(F.struct(F.coalesce("resolution_method", F.lit("null")), "n"))
        ).alias("method_counts"),
    )


def codes_per_state_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct switch codes and searched codes per code state.

    HyperLogLog++ sketches merge map-side, so a hot state costs no more
    than a cold one; ``rsd`` 0.01 keeps estimates within 5%, five standard deviations.
    """
    listed = rows.filter(F.col("clli").isNotNull())
    return listed.groupBy(code_state("clli").alias("code_state")).agg(
        F.approx_count_distinct("clli", rsd).alias("approx_clli"),
        F.approx_count_distinct("clli_query", rsd).alias("approx_queries"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_scrape_rows(rows: DataFrame, time_col: str = "scraped_at") -> DataFrame:
    """Rows of each searched code's latest scrape (its largest ``time_col``).

    A semi-join to the per-code maximum; the maximum is a combinable
    aggregate, and adaptive execution splits a hot code's rows across
    tasks in the semi-join.
    """
    latest = rows.groupBy("clli_query").agg(F.max(time_col).alias("_latest")).withColumnRenamed(
        "clli_query", "_q")
    return rows.join(latest, (rows["clli_query"] == latest["_q"]) & (rows[time_col] == latest["_latest"]),
                     "left_semi")


def resolution_drift(rows: DataFrame, time_col: str = "scraped_at") -> DataFrame:
    """Pairs whose voted locality differs between all rows and the latest scrape alone.

    Re-scraped codes keep their earlier pages in the listing rows; when
    the latest page alone would vote differently, the resolution rests on
    stale listings and is worth a review.  A pair present on one side only
    counts as changed.
    """
    pair = ["clli_query", "clli"]
    full = resolve_rate_centers(rows).select(
        *pair, F.col("rate_center").alias("all_rate_center"), F.col("confidence").alias("all_confidence"),
        F.col("n_prefixes").alias("all_n_prefixes"))
    last = resolve_rate_centers(latest_scrape_rows(rows, time_col)).select(
        *pair, F.col("rate_center").alias("latest_rate_center"), F.col("confidence").alias("latest_confidence"),
        F.col("n_prefixes").alias("latest_n_prefixes"))
    j = full.join(last, pair, "full_outer")
    return j.filter(~F.col("all_rate_center").eqNullSafe(F.col("latest_rate_center")))


def resolution_changes(rows: DataFrame, before: str, after: str, time_col: str = "scraped_at") -> DataFrame:
    """Pairs resolved at both cut-off times whose locality or rounded confidence differs.

    Each side is the resolution of the rows scraped before its cut-off
    (UTC timestamps).  Pairs resolved only at the later one are new, not
    changed.
    """
    def at(cutoff: str, side: str) -> DataFrame:
        resolved = resolve_rate_centers(rows.filter(F.col(time_col) < F.lit(cutoff).cast("timestamp")))
        return resolved.select("clli_query", "clli", F.col("state").alias(f"state_{side}"), *[
            F.col(c).alias(f"{c}_{side}") for c in ("rate_center", "confidence", "n_prefixes")])
    both = at(before, "before").join(at(after, "after"), ["clli_query", "clli"])
    moved = ~F.col("rate_center_before").eqNullSafe(F.col("rate_center_after"))
    return both.filter(moved | ~F.col("confidence_before").eqNullSafe(F.col("confidence_after"))).select(
        "clli_query", "clli", F.col("state_after").alias("state"), "rate_center_before", "rate_center_after",
        "confidence_before", "confidence_after", "n_prefixes_before", "n_prefixes_after", moved.alias("winner_changed"))
