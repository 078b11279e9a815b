"""Relational split of the enriched result into keyed tables, with audits.

The wide frame holds one row per resolved (clli_query, clli), joined to
its locality's enrichment.  Tables keyed by locality take one
representative per (state, rate_center): rows ordered by confidence,
then prefix count, descending (nulls as -1), then wide-frame order.
Representatives are aggregations with ``min_by`` on that order, which
combine map-side, so a locality holding many rows is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["state", "rate_center"]
WIDE_ORDER = ["clli_query", "clli"]


def representative_order(order_cols: list[str] = WIDE_ORDER) -> Column:
    """Ascending sort key equivalent to (confidence desc, n_prefixes desc, wide order)."""
    return F.struct(
        (-F.coalesce(F.col("confidence"), F.lit(-1.0))).alias("_c"),
        (-F.coalesce(F.col("n_prefixes"), F.lit(-1))).alias("_n"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
    )


def representatives(wide: DataFrame, columns: list[str], order_cols: list[str] = WIDE_ORDER,
                    localities: DataFrame | None = None) -> DataFrame:
    """First non-null value of each column per locality, in representative order.

    One output row may mix values of several input rows.  Columns that
    ``wide`` lacks come from ``localities``, whose values hold for all rows
    of a locality: they need no order and are not repeated for every row.
    """
    keyed = wide.filter(F.col("state").isNotNull() & F.col("rate_center").isNotNull())
    order = representative_order(order_cols)
    own = columns if localities is None else [c for c in columns if c in wide.columns]
    reps = keyed.groupBy(*KEY).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in own]
    )
    shared = [c for c in columns if c not in own]
    if not shared:
        return reps
    values = localities.groupBy(*KEY).agg(*[F.first(c, ignorenulls=True).alias(c) for c in shared])
    return reps.join(values, KEY, "left").select(*KEY, *columns)


def representative_rows(wide: DataFrame, columns: list[str], order_cols: list[str] = WIDE_ORDER) -> DataFrame:
    """Whole-row mode: the single first row per locality, columns unchanged."""
    keyed = wide.filter(F.col("state").isNotNull() & F.col("rate_center").isNotNull())
    order = representative_order(order_cols)
    best = keyed.groupBy(*KEY).agg(F.min_by(F.struct(*columns), order).alias("_r"))
    return best.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in columns])


def rate_center_dimension(wide: DataFrame, rep: DataFrame) -> DataFrame:
    """One row per locality: switch-code count and the representative's audit and geography."""
    counts = wide.filter(F.col("state").isNotNull() & F.col("rate_center").isNotNull()).groupBy(*KEY).agg(
        F.count_distinct("clli").alias("n_clli")
    )
    return counts.join(rep, KEY, "left").select(
        *KEY, "n_clli",
        F.col("confidence").alias("rep_confidence"),
        F.col("resolution_method").alias("rep_resolution_method"),
        F.col("n_prefixes").alias("rep_n_prefixes"),
        "lat", "lon", "place_name", "geoid", "geo_match_method",
    )


def clli_resolution(resolved: DataFrame) -> DataFrame:
    """One audit row per listed switch code (smallest clli_query); misses keyed by query."""
    listed = resolved.filter(F.col("clli").isNotNull())
    cols = ["clli_query", "state", "rate_center", "rate_center_fd", "resolution_method", "confidence", "n_prefixes"]
    first = listed.groupBy("clli").agg(F.min_by(F.struct(*cols), F.col("clli_query")).alias("_r")).select(
        "clli", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    misses = resolved.filter(F.col("clli").isNull()).select("clli", *cols)
    return first.unionByName(misses)


def present(df: DataFrame, wanted: list[str], suffixes: tuple[str, ...] = ()) -> list[str]:
    """Listed columns that exist, then any other column ending in one of ``suffixes``."""
    cols = [c for c in wanted if c in df.columns]
    for c in df.columns:
        if suffixes and c.endswith(suffixes) and c not in cols:
            cols.append(c)
    return cols


def job_date_fanout(wide: DataFrame, job_dates: DataFrame, order_cols: list[str] = WIDE_ORDER) -> DataFrame:
    """The first geocoded wide row of each locality expands to one row per job date.

    Other rows stay single with a null date; ungeocoded rows never get
    dates.  The first row is found with an aggregation (``min`` of the
    wide order among geocoded rows), not a sort of the whole frame.  The
    dates meet those first rows (one per locality) in an inner join with
    the dates as the large side, so a locality holding a large share of
    all job dates is split across tasks by adaptive skew handling instead
    of landing in one task.
    """
    geocoded = wide.filter(F.col("lat").isNotNull() & F.col("state").isNotNull() & F.col("rate_center").isNotNull())
    first = geocoded.groupBy(*KEY).agg(F.min(F.struct(*order_cols)).alias("_first")).select(
        F.col("state").alias("_fs"), F.col("rate_center").alias("_fr"), "_first"
    )
    marked = wide.join(
        first, (wide["state"] == first["_fs"]) & (wide["rate_center"] == first["_fr"])
        & (F.struct(*[wide[c] for c in order_cols]) == first["_first"]) & wide["lat"].isNotNull(), "left"
    ).withColumn("_is_first", F.col("_first").isNotNull()).drop("_fs", "_fr", "_first")
    date_cols = [c for c in job_dates.columns if c not in KEY]
    no_dates = [F.lit(None).cast(job_dates.schema[c].dataType).alias(c) for c in date_cols]
    firsts = marked.filter(F.col("_is_first")).drop("_is_first")
    others = marked.filter(~F.col("_is_first")).drop("_is_first").select("*", *no_dates)
    jd = job_dates.select(F.col("state").alias("_js"), F.col("rate_center").alias("_jr"), *date_cols)
    dated = jd.join(firsts, (jd["_js"] == firsts["state"]) & (jd["_jr"] == firsts["rate_center"]), "inner").select(
        *firsts.columns, *date_cols)
    date_keys = job_dates.select(*KEY).distinct()
    undated = firsts.join(date_keys, KEY, "left_anti").select(*firsts.columns, *no_dates)
    return dated.unionByName(undated).unionByName(others)


def weather_table(dated: DataFrame, rep_keys: DataFrame, normals: DataFrame) -> DataFrame:
    """Dated rows plus one normals-only row per locality without dates.

    ``dated`` has state, rate_center, entry_id, job_date and the
    precipitation sums; ``normals`` maps each locality to its annual
    normal; ``rep_keys`` lists the localities.
    """
    lag_cols = [c for c in dated.columns if c.startswith("precip_")]
    n = normals.select(F.col("state").alias("_ns"), F.col("rate_center").alias("_nr"), "prism_ppt_annual_mm")
    dated_rows = dated.join(n, (dated["state"] == n["_ns"]) & (dated["rate_center"] == n["_nr"]), "left").select(
        *KEY, "entry_id", "job_date", "prism_ppt_annual_mm", *lag_cols
    )
    undated = rep_keys.select(*KEY).join(dated.select(*KEY).distinct(), KEY, "left_anti")
    undated = undated.join(n, (undated["state"] == n["_ns"]) & (undated["rate_center"] == n["_nr"]), "left").select(
        *KEY,
        F.lit(None).cast("bigint").alias("entry_id"),
        F.lit(None).cast("string").alias("job_date"),
        "prism_ppt_annual_mm",
        *[F.lit(None).cast("double").alias(c) for c in lag_cols],
    )
    return dated_rows.unionByName(undated)


def county_exposure(localities: DataFrame, switch_codes: DataFrame, high_hazard: int = 4) -> DataFrame:
    """Localities, switch codes and covariates summed up per county_geoid; each locality counts once.

    Means are over the localities that have a value, null where none has.
    """
    with_codes = localities.filter(F.col("county_geoid").isNotNull()).join(switch_codes, KEY, "left")
    return with_codes.groupBy("county_geoid").agg(
        F.count("*").alias("n_rate_centers"),
        F.sum("n_clli").alias("n_clli"),
        F.count("flood_risk_ord").alias("flood_known"),
        F.count_if(F.col("flood_risk_ord") >= high_hazard).alias("high_hazard"),
        F.avg("wtdepannmin_wavg").alias("mean_wtdepannmin_wavg"),
        F.avg("prism_ppt_annual_mm").alias("mean_prism_ppt_annual_mm"))


def consistency_audit(wide: DataFrame, checks: dict[str, list[str]]) -> DataFrame:
    """Localities whose rows disagree: more than one distinct non-null value in a checked column.

    ``min != max`` per column is a combinable aggregate, so the audit
    needs one shuffle on the locality key whatever the group sizes.
    """
    keyed = wide.filter(F.col("state").isNotNull() & F.col("rate_center").isNotNull())
    aggs = []
    for cols in checks.values():
        for c in cols:
            aggs.append((F.min(c) != F.max(c)).alias(f"_d_{c}"))
    g = keyed.groupBy(*KEY).agg(*aggs)
    parts = []
    for name, cols in checks.items():
        disagree = F.filter(
            F.array(*[F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)), F.lit(c)) for c in cols]),
            lambda x: x.isNotNull(),
        )
        parts.append(g.select(F.lit(name).alias("check"), *KEY, disagree.alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.size("columns") > 0)


def key_audit(name: str, table: DataFrame, key: list[str], centers: DataFrame | None) -> DataFrame:
    """Rows, surplus duplicate-key rows and orphan localities of one table.

    One pass over the table: the locality dimension is left-joined as a
    membership flag, then counts and distinct counts are aggregated.
    Null keys are never orphans.
    """
    nonnull = F.lit(True)
    for k in key:
        nonnull = nonnull & F.col(k).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nonnull).alias("_keyed"),
        F.count_distinct(F.when(nonnull, F.struct(*key))).alias("_dk"),
    ]
    t = table
    if centers is None:
        orphans = F.lit(None).cast("bigint")
    else:
        members = centers.select(F.col("state").alias("_ms"), F.col("rate_center").alias("_mr")).distinct() \
            .withColumn("_member", F.lit(True))
        t = table.join(members, (table["state"] == members["_ms"]) & (table["rate_center"] == members["_mr"]), "left")
        loc_ok = F.col("state").isNotNull() & F.col("rate_center").isNotNull() & F.col("_member").isNull()
        aggs.append(F.count_distinct(F.when(loc_ok, F.struct("state", "rate_center"))).alias("_orph"))
        orphans = F.col("_orph")
    return t.agg(*aggs).select(
        F.lit(name).alias("table"), "rows", (F.col("_keyed") - F.col("_dk")).alias("surplus"),
        orphans.alias("orphans"),
    )
