"""Batch jobs over a folder of landed tables.

Each public function takes ``(spark, base)`` — ``base`` is the folder
holding ``<table>.parquet`` datasets — and returns a lazy DataFrame.
Shared stages (resolution, geocoding, the wide frame) are plain
functions, so every job is one declarative plan that Catalyst can prune
and push down end to end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import state_fips
from ..operators import carriers, exposure
from ..operators import covariates as cov
from ..operators import gazetteer as gz
from ..operators import geocode as geo
from ..operators import pages as pg
from ..operators import places as pl
from ..operators import relational as rel
from ..operators import resolve as res
from ..operators import survey as sv
from ..operators import lookups
from ..plans import pipeline
from ..plans.refresh import StoredLocalities
from ..plans.run_report import run_report
from ..session import run_path
from ..sources import csv_tables
from ..sources.gazetteer_files import latest_archives, parse_archives, typed_gazetteer
from ..sources.job_dates import scan_job_dates
from ..sources.tables import Landing, materialize, table_path
from ..streaming import resolution as stream
from ..streaming.page_runs import PageRuns

CORE = vocab.SURVEY_PRESETS["core"]
SURVEY_YEAR = 2023
LAG_DAYS = 3


# ---------------------------------------------------------------------------
# Shared stages
# ---------------------------------------------------------------------------

class SharedStages(Landing):
    """Landed tables for jobs with several outputs: stages that these share are written once, when first used."""

    @cached_property
    def _folder(self) -> str:
        return run_path(self.spark, "stages")

    @cached_property
    def resolved(self) -> DataFrame:
        return materialize(res.resolve_rate_centers(self.prefix_rows), f"{self._folder}/resolved")

    @cached_property
    def geocoded(self) -> DataFrame:
        return materialize(geo.geocode_exact(self.resolved.select("state", "rate_center"), _gazetteer(self)), f"{self._folder}/geocoded")

    @cached_property
    def covariates(self) -> DataFrame:
        return materialize(_point_covariates(self, self.geocoded), f"{self._folder}/covariates")


def _resolved(t: Landing) -> DataFrame:
    return t.resolved if isinstance(t, SharedStages) else res.resolve_rate_centers(t.prefix_rows)


def _gazetteer(t: Landing) -> DataFrame:
    return gz.prepare_gazetteer(t.places)


def _geocoded_exact(t: Landing, resolved: DataFrame | None = None) -> DataFrame:
    if isinstance(t, SharedStages):
        return t.geocoded
    r = _resolved(t) if resolved is None else resolved
    return geo.geocode_exact(r.select("state", "rate_center"), _gazetteer(t))


def _wide(t: Landing, enrichment: DataFrame | None = None) -> DataFrame:
    """Resolved rows left-joined to a per-locality enrichment on (state, rate_center)."""
    r = _resolved(t)
    e = _geocoded_exact(t, r) if enrichment is None else enrichment
    e = e.withColumnRenamed("state", "_es").withColumnRenamed("rate_center", "_er")
    return r.join(e, (r["state"] == e["_es"]) & (r["rate_center"] == e["_er"]), "left").drop("_es", "_er")


def _survey_clean(t: Landing) -> DataFrame:
    return sv.clean_survey_measures(sv.parse_survey_responses(t.survey_responses))


def _with_fallback_keys(t: Landing, geocoded: DataFrame) -> DataFrame:
    with_county = pl.nearest_county(geocoded, t.counties)
    return pl.attach_state_fips(with_county)


def _survey_fallback(t: Landing, geocoded: DataFrame | None = None) -> DataFrame:
    g = _geocoded_exact(t) if geocoded is None else geocoded
    return sv.attach_survey_tiers(_with_fallback_keys(t, g), _survey_clean(t), CORE, SURVEY_YEAR)


def _point_covariates(t: Landing, geocoded: DataFrame | None = None) -> DataFrame:
    if geocoded is None and isinstance(t, SharedStages):
        return t.covariates
    g = _geocoded_exact(t) if geocoded is None else geocoded
    r = t.point_responses
    return cov.point_covariates(
        g, cov.parse_flood_responses(r), cov.parse_soil_responses(r), cov.parse_prism_responses(r)
    )


def _job_dates(t: Landing) -> DataFrame:
    return scan_job_dates(t.job_dates)


def _dated_points(t: Landing, geocoded: DataFrame) -> DataFrame:
    """Job dates of geocoded localities with the locality's point."""
    pts = cov.with_point(geocoded).select(F.col("state").alias("_ps"), F.col("rate_center").alias("_pr"), "lat", "lon")
    jd = _job_dates(t)
    return jd.join(pts, (jd["state"] == pts["_ps"]) & (jd["rate_center"] == pts["_pr"]), "inner").drop("_ps", "_pr")


def _trailing(t: Landing, geocoded: DataFrame | None = None) -> DataFrame:
    dated = _dated_points(t, _geocoded_exact(t) if geocoded is None else geocoded)
    daily = cov.parse_daymet_responses(t.point_responses)
    return cov.trailing_precip(dated, daily, lag=LAG_DAYS)


def _county_measures(t: Landing) -> DataFrame:
    states = _resolved(t).select(state_fips("state").alias("state_geoid"))
    return sv.county_measures(_survey_clean(t), states, CORE, SURVEY_YEAR)


def _county_dimension(t: Landing) -> DataFrame:
    return sv.county_dimension(sv.county_land_area(_county_measures(t), t.counties))


REP_COLUMNS = ["clli", "clli_query", "resolution_method", "confidence", "n_prefixes",
               "lat", "lon", "place_name", "geoid", "geo_match_method"]


def _representatives(t: Landing) -> DataFrame:
    return rel.representatives(_wide(t), REP_COLUMNS)


def _dimension(t: Landing) -> DataFrame:
    wide = _wide(t)
    return rel.rate_center_dimension(wide, rel.representatives(wide, REP_COLUMNS))


GAZ_COLUMNS = ["lat", "lon", "place_name", "geoid", "land_area_sqkm", "geo_match_method", "geo_match_score",
               "county_geoid", "county_name", "state_geoid", "geo_level", "acs_name"]


def _per_locality(enrichment: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of an enrichment, which has one row per locality, without incomplete keys."""
    return enrichment.dropna(subset=list(rel.KEY)).select(*rel.KEY, *columns)


def _gazetteer_table(t: Landing) -> DataFrame:
    return _per_locality(_survey_fallback(t), GAZ_COLUMNS + sv.measure_columns(CORE))


SOIL_COLUMNS = ["fld_zone", "fld_zone_subty", "sfha_tf", "flood_risk_ord", "wtdepannmin_dom",
                "wtdepannmin_wavg", "drainage_class_dom", "n_soil_components"]


def _soil_table(t: Landing) -> DataFrame:
    return _per_locality(_point_covariates(t), SOIL_COLUMNS)


def _weather_table(t: Landing) -> DataFrame:
    normals = _point_covariates(t).select("state", "rate_center", "prism_ppt_annual_mm")
    return rel.weather_table(_trailing(t), _representatives(t), normals)


# ---------------------------------------------------------------------------
# Resolution
# ---------------------------------------------------------------------------

def clean_prefix_rows(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows that can vote, with stripped names and the code state."""
    return res.clean_prefix_rows(Landing(spark, base).prefix_rows).select(
        "row_id", "clli_query", "clli", "npa_nxx", "state", "rate_center", "code_state", "in_code_state"
    )


def resolve_rate_centers(spark: SparkSession, base: str) -> DataFrame:
    """One voted billing locality per searched code and listed switch code."""
    return _resolved(Landing(spark, base))


def rate_center_votes(spark: SparkSession, base: str) -> DataFrame:
    """Vote distribution behind each resolution."""
    return res.rate_center_votes(Landing(spark, base).prefix_rows)


def resolution_run_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows written, weak rows, mean confidence and method counts of a resolution."""
    return res.resolution_run_profile(_resolved(Landing(spark, base)))


def codes_per_state_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct switch codes and searched codes per code state."""
    return res.codes_per_state_approx(Landing(spark, base).prefix_rows)


def resolution_drift(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose locality would change if only each code's latest scrape voted."""
    return res.resolution_drift(Landing(spark, base).prefix_rows)


def resolve_changes_since(spark: SparkSession, base: str, before: str = "2026-04-01", after: str = "2026-07-01") -> DataFrame:
    """Pairs whose locality or confidence changed between two scrape cut-off times."""
    return res.resolution_changes(Landing(spark, base).prefix_rows, f"{before} 00:00:00+00:00", f"{after} 00:00:00+00:00")


def clli_resolution_table(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per listed switch code."""
    return rel.clli_resolution(_resolved(Landing(spark, base))).select(
        "clli", "clli_query", "state", "rate_center", "rate_center_fd", "resolution_method",
        "confidence", "n_prefixes",
    )


# ---------------------------------------------------------------------------
# Pages and code lists
# ---------------------------------------------------------------------------

def latest_page_per_query(spark: SparkSession, base: str) -> DataFrame:
    """Page to use per searched code, with attempts and failures."""
    return pg.latest_page_per_query(Landing(spark, base).result_pages)


def parse_result_pages(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows and switch fields extracted from every landed page."""
    return pg.parse_result_pages(Landing(spark, base).result_pages)


def resolve_pages_with_misses(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Resolution of each query's latest usable page, with miss rows, as appended to the table below ``out_dir``."""
    runs = PageRuns(spark, out_dir or run_path(spark, "resolve_pages_with_misses"))
    runs.add(Landing(spark, base).result_pages, run=1)
    return runs.results().drop("run")


def resumed_scrape_runs(spark: SparkSession, base: str, second_run: str = "2026-04-01") -> DataFrame:
    """Results of two runs over the pages landed before and since a date; the second does only what is left."""
    pages = Landing(spark, base).result_pages
    early = F.col("fetched_at") < F.lit(f"{second_run} 00:00:00+00:00").cast("timestamp")
    runs = PageRuns(spark, run_path(spark, "resumed_scrape_runs"))
    runs.add(pages.filter(early), run=1)
    runs.add(pages.filter(~early), run=2)
    return runs.results()


def miss_records(spark: SparkSession, base: str) -> DataFrame:
    """Queries whose latest usable page has no votable row."""
    return pg.miss_records(Landing(spark, base).result_pages)


def target_list_scan(spark: SparkSession, base: str) -> DataFrame:
    """Codes of the landed code list, first line kept."""
    return pg.scan_target_lines(Landing(spark, base).target_lines)


def pending_targets(spark: SparkSession, base: str) -> DataFrame:
    """Codes from the list without a result yet."""
    t = Landing(spark, base)
    return pg.pending_targets(pg.scan_target_lines(t.target_lines), pg.done_queries(t.prefix_rows, t.result_pages))


# ---------------------------------------------------------------------------
# Gazetteer and geocoding
# ---------------------------------------------------------------------------

def normalize_place_names(spark: SparkSession, base: str) -> DataFrame:
    """Matching keys of every gazetteer place name."""
    return gz.place_name_keys(Landing(spark, base).places)


def rate_center_match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Normalized, expanded and space-free keys of each locality name."""
    return gz.rate_center_match_keys(Landing(spark, base).prefix_rows)


def prepare_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    """Typed matching dimension of the newest gazetteer vintage."""
    return _gazetteer(Landing(spark, base))


def gazetteer_vintage_select(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Gazetteer rows of the requested (or newest earlier) vintage."""
    return gz.select_vintage(Landing(spark, base).places, year)


def gazetteer_file_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the landed gazetteer archives, the latest complete one of each path."""
    return typed_gazetteer(parse_archives(latest_archives(Landing(spark, base).gazetteer_archives)))


def gazetteer_upgrade_impact(spark: SparkSession, base: str, old: int = 2024, new: int = 2025) -> DataFrame:
    """Localities whose geocode changes when the gazetteer moves from one landed vintage to another."""
    t = Landing(spark, base)

    def vintage(year: int) -> DataFrame:
        files = latest_archives(t.gazetteer_archives.filter(F.col("year") == year))
        return gz.prepare_gazetteer(typed_gazetteer(parse_archives(files)).withColumn("year", F.lit(year)))
    centers = _resolved(t).select("state", "rate_center")
    return geo.geocode_changes(centers, vintage(old), vintage(new))


def geocode_exact_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Guards and exact matches per resolved locality."""
    return _geocoded_exact(Landing(spark, base))


def geocode_rate_centers(spark: SparkSession, base: str, min_score: float = 85.0) -> DataFrame:
    """Exact cascade, then the best in-state fuzzy candidate."""
    t = Landing(spark, base)
    return geo.geocode(_resolved(t).select("state", "rate_center"), _gazetteer(t), min_score)


def fuzzy_place_match(spark: SparkSession, base: str) -> DataFrame:
    """Best in-state candidate of every leftover locality, accepted or not."""
    g = geocode_rate_centers(spark, base)
    return g.filter(F.col("geo_match_method").isin("fuzzy", "unmatched"))


def geocode_candidates_topk(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k best in-state candidates of every locality the exact cascade left over."""
    t = Landing(spark, base)
    return geo.fuzzy_candidates_topk(_resolved(t).select("state", "rate_center"), _gazetteer(t), k)


def fuzzy_review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Weakest accepted fuzzy matches and first unmatched localities."""
    return geo.fuzzy_review_queue(geocode_rate_centers(spark, base))


def match_method_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of localities per match method."""
    return geo.method_profile(_geocoded_exact(Landing(spark, base)), "geo_match_method")


def place_population_density(spark: SparkSession, base: str) -> DataFrame:
    """Place population and density of each geocoded locality."""
    t = Landing(spark, base)
    out = pl.attach_place_population(_geocoded_exact(t), t.place_population)
    return out.select("state", "rate_center", "geoid", "land_area_sqkm", "place_population", "pop_density_sqkm")


def nearest_county(spark: SparkSession, base: str) -> DataFrame:
    """Nearest in-state county centroid of each geocoded locality."""
    t = Landing(spark, base)
    return pl.nearest_county(_geocoded_exact(t), t.counties).select(
        "state", "rate_center", "lat", "lon", "county_geoid", "county_name"
    )


def state_fips_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Two-digit state code of each resolved locality."""
    r = _resolved(Landing(spark, base)).select("state", "rate_center").distinct()
    return r.select("state", "rate_center", state_fips("state").alias("state_geoid"))


# ---------------------------------------------------------------------------
# Survey
# ---------------------------------------------------------------------------

def survey_response_parse(spark: SparkSession, base: str) -> DataFrame:
    """Raw estimate and margin strings per geography and survey code."""
    return sv.parse_survey_responses(Landing(spark, base).survey_responses)


def survey_measures_clean(spark: SparkSession, base: str) -> DataFrame:
    """Named measures with sentinels nulled, detail and subject merged."""
    return _survey_clean(Landing(spark, base))


def survey_error_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Relative error of every cleaned survey estimate."""
    return sv.survey_error_ratios(_survey_clean(Landing(spark, base)))


def race_shares(spark: SparkSession, base: str) -> DataFrame:
    """Race and ethnicity shares of each geography's total."""
    return sv.race_shares(_survey_clean(Landing(spark, base)))


def survey_tier_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Survey measures per geocoded locality from place, county or state."""
    out = _survey_fallback(Landing(spark, base))
    return out.select("state", "rate_center", "geo_level", "acs_name", *sv.measure_columns(CORE))


def survey_tier_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many localities took their measures from each tier."""
    return geo.method_profile(_survey_fallback(Landing(spark, base)), "geo_level")


def survey_measure_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Per core measure: filled count, exact median, unreliable count."""
    return sv.measure_reliability(_survey_fallback(Landing(spark, base)), CORE)


def survey_measure_median_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate per-tier medians of every cleaned measure."""
    return sv.measure_median_approx(_survey_clean(Landing(spark, base)))


def county_measures(spark: SparkSession, base: str) -> DataFrame:
    """County survey table for the states present among resolved localities."""
    return _county_measures(Landing(spark, base))


def county_land_area(spark: SparkSession, base: str) -> DataFrame:
    """Land area and density of each county of the county survey table."""
    t = Landing(spark, base)
    return sv.county_land_area(_county_measures(t), t.counties).select(
        "county_geoid", "population", "land_area_sqkm", "pop_density_sqkm"
    )


def county_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One clean row per state and county."""
    return _county_dimension(Landing(spark, base))


# ---------------------------------------------------------------------------
# Covariates
# ---------------------------------------------------------------------------

def flood_response_parse(spark: SparkSession, base: str) -> DataFrame:
    """Hazard attributes per landed flood lookup."""
    return cov.parse_flood_responses(Landing(spark, base).point_responses)


def soil_response_parse(spark: SparkSession, base: str) -> DataFrame:
    """Dominant and weighted soil values per landed soil lookup."""
    return cov.parse_soil_responses(Landing(spark, base).point_responses)


def prism_annual_precip(spark: SparkSession, base: str) -> DataFrame:
    """Annual precipitation normal per landed climate lookup."""
    return cov.parse_prism_responses(Landing(spark, base).point_responses)


def daily_precip_parse(spark: SparkSession, base: str) -> DataFrame:
    """Daily precipitation series per point."""
    return cov.parse_daymet_responses(Landing(spark, base).point_responses)


def flood_hazard_rank(spark: SparkSession, base: str) -> DataFrame:
    """Ordinal hazard rank of every flood polygon."""
    from ..functions.columns import flood_rank
    p = Landing(spark, base).flood_polygons
    return p.select("polygon_id", "fld_zone", "zone_subty", flood_rank("fld_zone", "zone_subty").alias("flood_risk_ord"))


def flood_point_in_polygon(spark: SparkSession, base: str) -> DataFrame:
    """First flood polygon containing each geocoded point."""
    t = Landing(spark, base)
    pts = cov.with_point(_geocoded_exact(t)).select("state", "rate_center", "lat", "lon")
    return cov.flood_polygon_join(pts, t.flood_polygons).select(
        "state", "rate_center", "polygon_id", "fld_zone", "zone_subty", "sfha_tf", "flood_risk_ord"
    )


def flood_source_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Localities per (polygon hazard rank, landed service hazard rank) pair.

    Both ranks describe the same geocoded point: one from the mapped
    hazard polygons, one from the landed flood-service answers.  The
    diagonal is agreement; the rest shows where the two sources differ.
    """
    t = Landing(spark, base)
    g = _geocoded_exact(t)
    pts = cov.with_point(g).select("state", "rate_center", "lat", "lon")
    poly = cov.flood_polygon_join(pts, t.flood_polygons).select(
        "state", "rate_center", F.col("flood_risk_ord").alias("polygon_rank"))
    svc = _point_covariates(t, g).select("state", "rate_center", F.col("flood_risk_ord").alias("service_rank"))
    both = poly.join(svc, ["state", "rate_center"], "left")
    return both.groupBy("polygon_rank", "service_rank").agg(F.count(F.lit(1)).alias("localities"))


def soil_raster_sample(spark: SparkSession, base: str) -> DataFrame:
    """Map-unit key under each geocoded point."""
    t = Landing(spark, base)
    pts = cov.with_point(_geocoded_exact(t)).select("state", "rate_center", "lat", "lon")
    return cov.raster_sample(pts, t.soil_raster_tiles).select("state", "rate_center", "mukey")


def soil_map_unit_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Soil covariates of each sampled point from its map unit."""
    t = Landing(spark, base)
    pts = cov.with_point(_geocoded_exact(t)).select("state", "rate_center", "lat", "lon")
    sampled = cov.raster_sample(pts, t.soil_raster_tiles).select("state", "rate_center", "mukey")
    return cov.soil_map_unit_attributes(sampled, t.soil_map_units)


def raster_soil_components(spark: SparkSession, base: str) -> DataFrame:
    """Soil of each sampled point, weighted over the components of its map unit."""
    components = cov.soil_component_attributes(soil_raster_sample(spark, base), Landing(spark, base).soil_components)
    return components.select("state", "rate_center", "mukey", "n_soil_components", "drainage_class_dom",
                             "wtdepannmin_dom", "wtdepannmin_wavg")


def areal_site_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Shares of each locality's land area in high flood hazard and on each drainage class."""
    t = Landing(spark, base)
    areas = exposure.areal_exposure(_geocoded_exact(t), t.flood_polygons, t.soil_raster_tiles, t.soil_map_units)
    return areas.select("state", "rate_center", "land_area_sqkm", "high_hazard_share", "soil_known_share", "drainage_shares")


def point_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Flood, soil and annual precipitation per geocoded locality."""
    out = _point_covariates(Landing(spark, base))
    return out.select("state", "rate_center", *SOIL_COLUMNS, "prism_ppt_annual_mm")


def job_dates_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed job-date list with required columns checked."""
    return _job_dates(Landing(spark, base))


def trailing_precip_sum(spark: SparkSession, base: str) -> DataFrame:
    """Job-day and trailing precipitation per dated locality."""
    out = _trailing(Landing(spark, base))
    return out.select("entry_id", "state", "rate_center", "job_date", "precip_jobday_mm", f"precip_{LAG_DAYS}d_sum_mm")


def job_rain_rank(spark: SparkSession, base: str) -> DataFrame:
    """How wet the days before each job were, ranked among all days at the same point."""
    t = Landing(spark, base)
    ranked = cov.rain_rank(_dated_points(t, _geocoded_exact(t)), cov.parse_daymet_responses(t.point_responses), lag=LAG_DAYS)
    return ranked.select("entry_id", "state", "rate_center", "job_date", f"precip_{LAG_DAYS}d_sum_mm", "n_days", "rain_rank")


def job_date_fanout(spark: SparkSession, base: str) -> DataFrame:
    """First geocoded row of each locality expanded to its job dates."""
    t = Landing(spark, base)
    out = rel.job_date_fanout(_wide(t), _job_dates(t).select("state", "rate_center", "job_date"))
    return out.select("clli_query", "clli", "state", "rate_center", "job_date")


def top_flood_zones(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """The k most frequent flood zones among enriched localities."""
    return cov.top_flood_zones(_point_covariates(Landing(spark, base)), k)


def covariate_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Filled count and share per covariate, plus high-hazard localities."""
    return cov.covariate_coverage(_point_covariates(Landing(spark, base)))


# ---------------------------------------------------------------------------
# Relational split and audits
# ---------------------------------------------------------------------------

def representative_records(spark: SparkSession, base: str) -> DataFrame:
    """First non-null value per column per locality, in representative order."""
    return _representatives(Landing(spark, base)).select(*rel.KEY, *REP_COLUMNS)


def representative_rows_whole(spark: SparkSession, base: str) -> DataFrame:
    """One whole input row per locality."""
    cols = ["clli", "clli_query", "confidence", "n_prefixes", "lat", "lon"]
    return rel.representative_rows(_wide(Landing(spark, base)), cols)


def rate_center_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Locality dimension with switch-code count and representative audit."""
    return _dimension(Landing(spark, base))


def gazetteer_table(spark: SparkSession, base: str) -> DataFrame:
    """Geography and survey measures per locality."""
    return _gazetteer_table(Landing(spark, base))


def soil_table(spark: SparkSession, base: str) -> DataFrame:
    """Flood and soil covariates per locality."""
    return _soil_table(Landing(spark, base))


def weather_table(spark: SparkSession, base: str) -> DataFrame:
    """Dated precipitation rows plus normals-only rows."""
    return _weather_table(SharedStages(spark, base))


def consistency_audit(spark: SparkSession, base: str) -> DataFrame:
    """Localities whose rows disagree on geography or covariates."""
    t = SharedStages(spark, base)
    g = _geocoded_exact(t)
    pc = _point_covariates(t).select(
        F.col("state").alias("_cs"), F.col("rate_center").alias("_cr"),
        "flood_risk_ord", "drainage_class_dom", "wtdepannmin_dom",
    )
    wide = _wide(t, g)
    wide = wide.join(pc, (wide["state"] == pc["_cs"]) & (wide["rate_center"] == pc["_cr"]), "left").drop("_cs", "_cr")
    checks = {"geo": ["lat", "lon", "geoid"], "covariates": ["flood_risk_ord", "drainage_class_dom", "wtdepannmin_dom"]}
    return rel.consistency_audit(wide, checks)


def split_tables(t: Landing) -> dict[str, DataFrame]:
    """The keyed tables of the relational split, by table name."""
    return {
        "rate_center": _dimension(t),
        "clli_resolution": rel.clli_resolution(_resolved(t)),
        "enrich_gazetteer": _gazetteer_table(t),
        "enrich_soil": _soil_table(t),
        "enrich_weather": _weather_table(t),
        "enrich_county": _county_dimension(t),
    }


TABLE_KEYS = {
    "rate_center": ["state", "rate_center"],
    "clli_resolution": ["_clli_key"],
    "enrich_gazetteer": ["state", "rate_center"],
    "enrich_soil": ["state", "rate_center"],
    "enrich_weather": ["state", "rate_center", "entry_id"],
    "enrich_county": ["state", "county_geoid"],
}


def schema_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, surplus duplicate keys and orphans of every split table."""
    tables = split_tables(SharedStages(spark, base))
    tables["rate_center"] = materialize(tables["rate_center"], run_path(spark, "audited-centers"))
    centers = tables["rate_center"].select(*rel.KEY)
    parts = []
    for name, df in tables.items():
        if name == "clli_resolution":
            df = df.withColumn("_clli_key", F.coalesce("clli", "clli_query"))
        ref = None if name == "enrich_county" else centers
        parts.append(rel.key_audit(name, df, TABLE_KEYS[name], ref))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analysis_frame(spark: SparkSession, base: str) -> DataFrame:
    """Locality dimension joined to its geography, soil and weather tables."""
    t = SharedStages(spark, base)
    dim = _dimension(t).select(*rel.KEY, "n_clli")
    gaz = _gazetteer_table(t).select(*rel.KEY, "lat", "lon", "geo_level", "population")
    soil = _soil_table(t).select(*rel.KEY, "flood_risk_ord", "drainage_class_dom")
    wx = _weather_table(t).select(*rel.KEY, "job_date", f"precip_{LAG_DAYS}d_sum_mm")
    # The weather rows are the large, possibly skewed side (one locality can
    # hold many job dates), so they lead the joins; localities without a
    # weather row are added back once.
    with_wx = wx.join(dim, rel.KEY, "inner").unionByName(
        dim.join(wx.select(*rel.KEY).distinct(), rel.KEY, "left_anti").select(
            *rel.KEY, F.lit(None).cast("string").alias("job_date"),
            F.lit(None).cast("double").alias(f"precip_{LAG_DAYS}d_sum_mm"), "n_clli"))
    return with_wx.join(gaz, rel.KEY, "left").join(soil, rel.KEY, "left").select(
        *rel.KEY, "n_clli", "lat", "lon", "geo_level", "population", "flood_risk_ord", "drainage_class_dom",
        "job_date", f"precip_{LAG_DAYS}d_sum_mm",
    )


def county_analysis_frame(spark: SparkSession, base: str) -> DataFrame:
    """Localities joined to their county's measures, county columns prefixed."""
    t = Landing(spark, base)
    gaz = _gazetteer_table(t).select(*rel.KEY, "county_geoid", "population")
    cty = _county_dimension(t).select(
        F.col("state").alias("_cs"), F.col("county_geoid").alias("_cg"),
        F.col("population").alias("county_population"),
        F.col("land_area_sqkm").alias("county_land_area_sqkm"),
        F.col("pop_density_sqkm").alias("county_pop_density_sqkm"),
    )
    j = gaz.join(cty, (gaz["state"] == cty["_cs"]) & (gaz["county_geoid"] == cty["_cg"]), "left")
    return j.select(*rel.KEY, "county_geoid", "population", "county_population", "county_land_area_sqkm",
                    "county_pop_density_sqkm")


def county_model_frame(spark: SparkSession, base: str) -> DataFrame:
    """Published measures and race shares of each county beside the exposure of its localities."""
    t = Landing(spark, base)
    measures = _county_measures(t)
    area = sv.county_dimension(sv.county_land_area(measures, t.counties)).drop("population")
    shares = sv.race_shares(_survey_clean(t)).filter((F.col("tier") == "county") & (F.col("year") == SURVEY_YEAR)).select(
        F.col("geoid").alias("county_geoid"), *vocab.RACE_SHARES)
    localities = _point_covariates(t, pl.nearest_county(_geocoded_exact(t), t.counties))
    exposure = rel.county_exposure(localities, _dimension(t).select(*rel.KEY, "n_clli"))
    joined = (area.join(measures.select("county_geoid", *CORE), "county_geoid", "left")
              .join(shares, "county_geoid", "left").join(exposure, "county_geoid", "left"))
    counts = ["n_rate_centers", "n_clli", "flood_known", "high_hazard"]
    return joined.fillna(0, counts).select(
        "state", "county_geoid", "county_name", "land_area_sqkm", "pop_density_sqkm", *CORE, *vocab.RACE_SHARES,
        *counts, "mean_wtdepannmin_wavg", "mean_prism_ppt_annual_mm")


def relational_split(spark: SparkSession, base: str, out_dir: str | None = None, prefix: str = "") -> DataFrame:
    """Write the keyed tables of the enriched result; one row per table written."""
    return pipeline.relational_split(spark, base, out_dir, prefix)


def layered_enrichment(spark: SparkSession, base: str, **layers) -> DataFrame:
    """The whole enrichment run, with flood and soil from the landed maps; returns the enriched wide table."""
    mapped = pipeline.RunSettings(flood_source="polygons", soil_source="raster")
    return pipeline.layered_enrichment(spark, base, **{"settings": mapped} | layers)


def _enriched_rows(resolved: DataFrame, localities: DataFrame) -> DataFrame:
    """Resolved rows with the columns of their locality; a missing state or name is a key like any other."""
    e = localities.withColumnsRenamed({"state": "_es", "rate_center": "_er"})
    on = resolved["state"].eqNullSafe(e["_es"]) & resolved["rate_center"].eqNullSafe(e["_er"])
    return resolved.join(e, on, "left").drop("_es", "_er")


def enriched_run(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Resolved rows with the geocode, survey measures and point covariates of their locality, written to ``path``."""
    t = SharedStages(spark, base)
    covariates = t.covariates.select(*rel.KEY, *SOIL_COLUMNS, "prism_ppt_annual_mm")
    return materialize(_enriched_rows(_enriched_rows(t.resolved, _survey_fallback(t)), covariates), path)


def csv_enrichment(spark: SparkSession, base: str, listings: str, populations: str, out_dir: str, prefix: str = "") -> DataFrame:
    """Resolve and enrich listings from CSV files and write every result as CSV below ``out_dir``.

    ``listings`` and ``populations`` are CSV files or folders of them; the
    reference tables and service answers are those of ``base``.  Writes
    ``resolved``, the wide table ``enriched`` and the keyed tables, named
    ``prefix`` plus table name.  Returns the wide table as read back.
    """
    rows = csv_tables.read_raw_prefixes(spark, listings).dropna(subset=["clli_query", "clli"])
    # Without numbers of their own, rows are ordered by their position in the files.
    order = F.col("row_id").try_cast("bigint") if "row_id" in rows.columns else F.col("row_pos")
    t = SharedStages(spark, base, prefix_rows=rows.withColumn("row_id", order),
                     place_population=csv_tables.read_population(spark, populations))
    csv_tables.write_csv(t.resolved, f"{out_dir}/resolved")
    return _csv_results(t, out_dir, prefix)


def csv_enrichment_of_resolved(spark: SparkSession, base: str, resolved: str, populations: str, out_dir: str, prefix: str = "") -> DataFrame:
    """The same from a resolved table in CSV files; fails when it has no rate_center column."""
    t = SharedStages(spark, base, resolved=csv_tables.read_resolved(spark, resolved),
                     place_population=csv_tables.read_population(spark, populations))
    return _csv_results(t, out_dir, prefix)


def _csv_results(t: SharedStages, out_dir: str, prefix: str) -> DataFrame:
    covariates = t.covariates.select(*rel.KEY, *SOIL_COLUMNS, "prism_ppt_annual_mm")
    people = pl.attach_place_population(t.geocoded, t.place_population)
    wide = materialize(_enriched_rows(_enriched_rows(t.resolved, people), covariates), run_path(t.spark, "enriched-rows"))
    csv_tables.write_csv(wide, f"{out_dir}/enriched")
    geography = ["lat", "lon", "place_name", "geoid", "land_area_sqkm", "geo_match_method", "geo_match_score", "place_population", "pop_density_sqkm"]
    reps = materialize(rel.representatives(wide, list(dict.fromkeys([*REP_COLUMNS, *geography, *SOIL_COLUMNS]))), run_path(t.spark, "representatives"))
    tables = {"rate_center": rel.rate_center_dimension(wide, reps), "clli_resolution": rel.clli_resolution(t.resolved),
              "enrich_gazetteer": reps.select(*rel.KEY, *geography), "enrich_soil": reps.select(*rel.KEY, *SOIL_COLUMNS)}
    for name, table in tables.items():
        csv_tables.write_csv(table, f"{out_dir}/{prefix}{name}")
    return csv_tables.read_typed_csv(t.spark, f"{out_dir}/enriched", wide.schema)


def finished_run_report(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Report on the wide table of a finished run at ``stored``; without one, a run is made first."""
    return run_report(spark.read.parquet(stored) if stored else enriched_run(spark, base, run_path(spark, "finished-run")))


# ---------------------------------------------------------------------------
# Directories from the listings
# ---------------------------------------------------------------------------

def locality_carriers(spark: SparkSession, base: str) -> DataFrame:
    """Carriers of each locality with their prefixes, switch codes and share."""
    t = Landing(spark, base)
    return carriers.locality_carriers(carriers.resolved_listings(t.prefix_rows, _resolved(t)))


def phone_prefix_directory(spark: SparkSession, base: str) -> DataFrame:
    """Switch, carrier, locality and point that each telephone prefix belongs to now."""
    t = SharedStages(spark, base)
    return carriers.prefix_directory(carriers.resolved_listings(t.prefix_rows, t.resolved), t.geocoded)


def place_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per place with all spellings that geocode to it, its codes, jobs and people."""
    t = SharedStages(spark, base)
    return carriers.place_rollup(t.geocoded, t.resolved, _job_dates(t), pl.attach_place_population(t.geocoded, t.place_population))


# ---------------------------------------------------------------------------
# Incremental runs
# ---------------------------------------------------------------------------

REFRESHED_COLUMNS = ["n_clli", "rep_confidence", "rep_resolution_method", "rep_n_prefixes", "lat", "lon", "place_name", "geoid", "geo_match_method",
                     "county_geoid", "geo_level", "population", "flood_risk_ord", "wtdepannmin_wavg", "drainage_class_dom", "prism_ppt_annual_mm"]


def stored_localities(spark: SparkSession, base: str, root: str) -> StoredLocalities:
    """The table of enriched localities below ``root``, refreshed with the reference tables of ``base``."""
    t = Landing(spark, base)

    def enrich(resolved: DataFrame) -> DataFrame:
        geocoded = materialize(_geocoded_exact(t, resolved), run_path(spark, "refreshed-localities"))
        e = geocoded.withColumnsRenamed({"state": "_es", "rate_center": "_er"})
        wide = resolved.join(e, (resolved["state"] == e["_es"]) & (resolved["rate_center"] == e["_er"]), "left").drop("_es", "_er")
        dimension = rel.rate_center_dimension(wide, rel.representatives(wide, REP_COLUMNS))
        survey = _survey_fallback(t, geocoded).select(*rel.KEY, "county_geoid", "geo_level", "population")
        points = _point_covariates(t, geocoded).select(*rel.KEY, *SOIL_COLUMNS, "prism_ppt_annual_mm")
        return dimension.join(survey, rel.KEY, "left").join(points, rel.KEY, "left").select(*rel.KEY, *REFRESHED_COLUMNS)
    return StoredLocalities(spark, root, enrich)


def refresh_changed_localities(spark: SparkSession, base: str, root: str | None = None, second_run: str = "2026-06-25") -> DataFrame:
    """The stored localities after a run over the listings scraped before a date and a refresh with all others."""
    store = stored_localities(spark, base, root or run_path(spark, "refresh_changed_localities"))
    listings = Landing(spark, base).prefix_rows
    if not store.last_run():
        store.refresh(listings.filter(F.col("scraped_at") < F.lit(f"{second_run} 00:00:00+00:00").cast("timestamp")))
    store.refresh(listings)
    return store.table().select(*rel.KEY, "run", *REFRESHED_COLUMNS)



def incremental_point_lookup(spark: SparkSession, base: str, clear_errors: bool = False, path: str | None = None) -> DataFrame:
    """One answer per service and key, in the lookup table at ``path`` after the landed responses are added."""
    path = path or run_path(spark, "incremental_point_lookup")
    return lookups.store_answers(Landing(spark, base).point_responses, path, clear_errors).select(*lookups.LOOKUP_COLUMNS)


def pending_point_requests(spark: SparkSession, base: str, retry_failed: bool = False) -> DataFrame:
    """Flood, soil and climate lookups that localities and job dates need and no response answers."""
    t = Landing(spark, base)
    g = _geocoded_exact(t)
    return lookups.pending_requests(lookups.needed_requests(cov.with_point(g), _dated_points(t, g), LAG_DAYS), t.point_responses, retry_failed)


def resolve_prefix_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the listing rows into a resolved table; returns the table after the stream drains."""
    folder = run_path(spark, "resolve_prefix_stream")
    q = stream.start_prefix_resolution(spark, table_path(base, "prefix_rows"), f"{folder}/out",
                                       f"{folder}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return stream.resolved_prefixes(spark, f"{folder}/out")


def resolve_page_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed pages into a resolved table with miss rows; returns it after the stream drains."""
    folder = run_path(spark, "resolve_page_stream")
    q = stream.start_page_resolution(spark, table_path(base, "result_pages"), f"{folder}/out",
                                     f"{folder}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return stream.resolved_pages(spark, f"{folder}/out")
