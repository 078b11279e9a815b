"""Survey (ACS) measures: landed responses -> clean measures -> tiered attachment.

Responses are JSON arrays whose row 0 is the header.  Parsing happens
with ``from_json`` and higher-order array functions on the JVM; one
output row per geography and estimate code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import clean_survey_value, fips_state, is_json, rnd, strip_ws
from ..session import run_path
from ..sources.tables import materialize
from .medians import exact_medians


def latest_parsed_responses(responses: DataFrame) -> DataFrame:
    """Latest usable response per (tier, state_fips, year, table_kind).

    Usable: no error and a body that parses as an array of arrays.
    """
    parsed = responses.filter(F.col("error").isNull() & F.col("body").isNotNull()).withColumn(
        "rows", F.from_json("body", "array<array<string>>")
    ).filter(is_json("body") & F.col("rows").isNotNull() & (F.size("rows") >= 1))
    w = Window.partitionBy("tier", "state_fips", "year", "table_kind").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    return parsed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def parse_survey_responses(responses: DataFrame) -> DataFrame:
    """One raw (estimate, margin) string pair per geography and survey code."""
    latest = latest_parsed_responses(responses).select(
        "tier", "year", "table_kind", F.col("rows")[0].alias("header"),
        F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))).alias("data"),
    )
    geo_rows = latest.select("tier", "year", "table_kind", "header", F.explode("data").alias("r"))

    def cell(name: str):
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("r"), (pos - 1).cast("int")))

    place_or_county = F.when(F.col("tier") == "place", cell("place")).when(F.col("tier") == "county", cell("county"))
    geoid = F.when(F.col("tier") == "state", cell("state")).otherwise(F.concat(cell("state"), place_or_county))
    with_geo = geo_rows.select(
        "tier", "year", "table_kind", "header", "r", geoid.alias("geoid"), cell("NAME").alias("acs_name")
    )
    codes = with_geo.select(
        "tier", "year", "table_kind", "geoid", "acs_name", "header", "r",
        F.posexplode("header").alias("pos", "name"),
    ).filter(F.col("name").endswith("E"))
    code = F.expr("substring(name, 1, length(name) - 1)")
    margin_pos = F.array_position(F.col("header"), F.concat(code, F.lit("M")))
    return codes.filter(margin_pos > 0).select(
        "tier", "year", "geoid", "table_kind",
        code.alias("code"),
        "acs_name",
        F.get(F.col("r"), F.col("pos").cast("int")).alias("estimate"),
        F.get(F.col("r"), (margin_pos - 1).cast("int")).alias("margin"),
    )


def _measure_table(spark_df: DataFrame) -> DataFrame:
    rows = [(name, code[:-1], subject) for name, (code, subject) in vocab.SURVEY_MEASURES.items()]
    return spark_df.sparkSession.createDataFrame(rows, "measure string, m_code string, is_subject boolean")


def clean_survey_measures(raw: DataFrame) -> DataFrame:
    """Named measures with sentinels and non-numbers nulled.

    Detail and subject tables of one geography are merged; the name comes
    from the detail table when it has one.
    """
    measures = F.broadcast(_measure_table(raw))
    named = raw.join(measures, raw["code"] == measures["m_code"], "inner")
    kind_rank = F.when(F.col("table_kind") == "detail", 0).otherwise(1)
    geo = Window.partitionBy("tier", "year", "geoid")
    name = F.min_by("acs_name", F.when(F.col("acs_name").isNotNull(), kind_rank)).over(geo)
    per = named.withColumn("geo_name", name)
    return per.groupBy("tier", "year", "geoid", "measure").agg(
        F.first("geo_name").alias("acs_name"),
        F.min_by(F.struct("estimate", "margin"), kind_rank).alias("v"),
    ).select(
        "tier", "year", "geoid", "acs_name", "measure",
        clean_survey_value(F.col("v.estimate")).alias("estimate"),
        clean_survey_value(F.col("v.margin")).alias("moe"),
    )


def moe_ratio(estimate, moe, digits: int = 3):
    """|moe / estimate| rounded, null at a zero or null estimate."""
    e = F.col(estimate) if isinstance(estimate, str) else estimate
    m = F.col(moe) if isinstance(moe, str) else moe
    return F.when((e != 0) & m.isNotNull(), rnd(F.abs(m / e), digits))


def survey_error_ratios(clean: DataFrame, unreliable_above: float = 0.30) -> DataFrame:
    """Relative error of every cleaned estimate and an unreliability flag."""
    r = moe_ratio("estimate", "moe")
    return clean.select(
        "tier", "year", "geoid", "measure", "estimate", "moe",
        r.alias("moe_ratio"), (r > unreliable_above).alias("unreliable"),
    )


def wide_measures(clean: DataFrame, measures: list[str], year: int | None = None) -> DataFrame:
    """One row per (tier, geoid): acs_name plus ``<m>``, ``<m>_moe``, ``<m>_moe_ratio``, and race shares.

    A share of the race total comes with every race count, given the total.
    """
    c = clean if year is None else clean.filter(F.col("year") == year)
    aggs = [F.first("acs_name").alias("acs_name")]
    for m in measures:
        sel = F.col("measure") == m
        aggs += [
            F.max(F.when(sel, F.col("estimate"))).alias(m),
            F.max(F.when(sel, F.col("moe"))).alias(f"{m}_moe"),
        ]
    wide = c.groupBy("tier", "geoid").agg(*aggs)
    for m in measures:
        wide = wide.withColumn(f"{m}_moe_ratio", moe_ratio(m, f"{m}_moe"))
    return wide.withColumns({share: _share_of_total(vocab.RACE_SHARES[share]) for share in share_columns(measures)})


def measure_columns(measures: list[str]) -> list[str]:
    cols = []
    for m in measures:
        cols += [m, f"{m}_moe", f"{m}_moe_ratio"]
    return cols + share_columns(measures)


def share_columns(measures: list[str]) -> list[str]:
    """Race shares that the chosen measures allow."""
    return [share for share, count in vocab.RACE_SHARES.items() if {"race_total", count} <= set(measures)]


def _share_of_total(count: str, digits: int = 2) -> Column:
    total = F.col("race_total")
    return F.when((total > 0) & F.col(count).isNotNull(), rnd(F.col(count) / total * 100, digits))


def race_shares(clean: DataFrame, digits: int = 2) -> DataFrame:
    """Percent of each race/ethnicity count in the geography's race total."""
    counts = list(vocab.RACE_SHARES.values())
    sub = clean.filter(F.col("measure").isin(["race_total", *counts]))
    aggs = [F.max(F.when(F.col("measure") == "race_total", F.lit(True))).alias("has_total"),
            F.max(F.when(F.col("measure") == "race_total", F.col("estimate"))).alias("race_total")]
    aggs += [F.max(F.when(F.col("measure") == c, F.col("estimate"))).alias(c) for c in counts]
    g = sub.groupBy("tier", "year", "geoid").agg(*aggs).filter(F.col("has_total"))
    return g.select("tier", "year", "geoid", *[_share_of_total(c, digits).alias(p) for p, c in vocab.RACE_SHARES.items()])


def attach_survey_tiers(rows: DataFrame, clean: DataFrame, measures: list[str], year: int = 2023,
                        county_fallback: bool = True) -> DataFrame:
    """Attach one tier's whole record: place, else county, else state.

    A tier hits when its key exists in that tier, even if the measures
    are null.  ``geo_level`` names the tier used, or ``none``.  Each tier
    is a left join against a per-geography table (reference data, one
    row per geography); the record is chosen as a struct so values never
    mix between tiers.  ``county_fallback=False`` disables both fallbacks.
    """
    wide = wide_measures(clean, measures, year)
    value_cols = ["acs_name", *measure_columns(measures)]

    def tier(name: str, key: str, alias: str) -> DataFrame:
        t = wide.filter(F.col("tier") == name).select(
            F.col("geoid").alias(f"{alias}_key"), F.struct(*value_cols).alias(alias)
        )
        return t

    out = rows.join(tier("place", "geoid", "t_place"), rows["geoid"] == F.col("t_place_key"), "left")
    if county_fallback:
        out = out.join(tier("county", "county_geoid", "t_county"), F.col("county_geoid") == F.col("t_county_key"), "left")
        out = out.join(tier("state", "state_geoid", "t_state"), F.col("state_geoid") == F.col("t_state_key"), "left")
        level = (F.when(F.col("t_place_key").isNotNull(), "place")
                 .when(F.col("t_county_key").isNotNull(), "county")
                 .when(F.col("t_state_key").isNotNull(), "state")
                 .otherwise("none"))
        rec = F.coalesce(
            F.when(F.col("t_place_key").isNotNull(), F.col("t_place")),
            F.when(F.col("t_county_key").isNotNull(), F.col("t_county")),
            F.when(F.col("t_state_key").isNotNull(), F.col("t_state")),
        )
        drop = ["t_place_key", "t_place", "t_county_key", "t_county", "t_state_key", "t_state"]
    else:
        level = F.when(F.col("t_place_key").isNotNull(), "place").otherwise("none")
        rec = F.when(F.col("t_place_key").isNotNull(), F.col("t_place"))
        drop = ["t_place_key", "t_place"]
    out = out.withColumn("geo_level", level).withColumn("_rec", rec).drop(*drop)
    return out.select("*", *[F.col(f"_rec.{c}").alias(c) for c in value_cols]).drop("_rec")


def county_measures(clean: DataFrame, states_present: DataFrame, measures: list[str], year: int = 2023) -> DataFrame:
    """Every published county of the states present, with measures and error ratios.

    ``states_present`` holds distinct two-digit ``state_geoid`` values.
    The county label is the survey name before its first comma, else
    ``FIPS <geoid>``.
    """
    wide = wide_measures(clean.filter(F.col("tier") == "county"), measures, year)
    st = states_present.select(F.col("state_geoid")).filter(F.col("state_geoid").isNotNull()).distinct()
    c = wide.join(st, F.substring(wide["geoid"], 1, 2) == st["state_geoid"], "left_semi")
    label = strip_ws(F.split_part(F.col("acs_name"), F.lit(","), F.lit(1)))
    name = F.when(F.col("acs_name").isNull() | (label == ""), F.concat(F.lit("FIPS "), F.col("geoid"))).otherwise(label)
    return c.select(
        fips_state(F.substring("geoid", 1, 2)).alias("state"),
        F.col("geoid").alias("county_geoid"),
        name.alias("county_name"),
        *measure_columns(measures),
    )


def county_land_area(county_table: DataFrame, counties: DataFrame, digits: int = 2) -> DataFrame:
    """Land area (km², unrounded) and population density of each county row."""
    cty = counties.select(F.col("geoid").alias("c_geoid"), (F.col("aland").cast("double") / 1e6).alias("land_area_sqkm"))
    cty = cty.groupBy("c_geoid").agg(F.first("land_area_sqkm").alias("land_area_sqkm"))
    j = county_table.join(cty, county_table["county_geoid"] == cty["c_geoid"], "left").drop("c_geoid")
    dens = F.when((F.col("land_area_sqkm") > 0) & F.col("population").isNotNull(),
                  rnd(F.col("population") / F.col("land_area_sqkm"), digits))
    return j.withColumn("pop_density_sqkm", dens)


def county_dimension(county_area: DataFrame) -> DataFrame:
    """One clean row per (state, county_geoid), key columns first."""
    name = F.when(F.col("county_name").isNull() | (strip_ws("county_name") == ""),
                  F.concat(F.lit("FIPS "), F.col("county_geoid"))).otherwise(F.col("county_name"))
    rows = county_area.filter(F.col("state").isNotNull() & F.col("county_geoid").isNotNull()).select(
        "state", "county_geoid", name.alias("county_name"), "population", "land_area_sqkm", "pop_density_sqkm"
    )
    return rows.groupBy("state", "county_geoid").agg(
        *[F.first(c).alias(c) for c in ["county_name", "population", "land_area_sqkm", "pop_density_sqkm"]]
    )


def measure_reliability(rows: DataFrame, measures: list[str], unreliable_above: float = 0.30) -> DataFrame:
    """Per measure: filled count, exact median and count of unreliable estimates."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"),
                 (F.col(f"{m}_moe_ratio") > unreliable_above).alias("wide")) for m in measures
    ]))
    # One row per distinct value: everything else is taken from these counts.
    counts = rows.select(stack.alias("s")).groupBy("s.measure", "s.v").agg(
        F.count("*").alias("n"), F.count_if("s.wide").alias("unreliable"))
    counts = materialize(counts, run_path(rows.sparkSession, "measure-values"))
    totals = counts.groupBy("measure").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.sum("unreliable").alias("unreliable"))
    return totals.join(exact_medians(counts.filter(F.col("v").isNotNull()), "measure", "v", "n"), "measure", "left").select(
        "measure", "filled", "median", "unreliable")


def measure_median_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per (tier, measure) from mergeable quantile sketches."""
    return clean.groupBy("tier", "measure").agg(
        F.count("estimate").alias("filled"),
        F.percentile_approx("estimate", 0.5, accuracy).alias("approx_median"),
    )
