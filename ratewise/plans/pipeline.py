"""End-to-end jobs: the layered enrichment run and the relational split.

Both compute their shared stages once: the resolved table, the geocoded
localities and the representatives are written as tables below the
run folder and read back, so every output derives from the same rows
and a failure later in the run recomputes from those tables, not from
the raw listings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import state_fips
from ..operators import covariates as cov
from ..operators import gazetteer as gz
from ..operators import geocode as geo
from ..operators import places as pl
from ..operators import relational as rel
from ..operators import resolve as res
from ..operators import survey as sv
from ..session import run_path
from ..sources.job_dates import scan_job_dates
from ..sources.tables import Landing, materialize

DIMENSION_COLUMNS = ["clli", "clli_query", "resolution_method", "confidence", "n_prefixes",
                     "lat", "lon", "place_name", "geoid", "geo_match_method"]
GEOGRAPHY_COLUMNS = ["lat", "lon", "place_name", "geoid", "land_area_sqkm", "geo_match_method",
                     "geo_match_score", "county_geoid", "county_name", "state_geoid", "geo_level", "acs_name"]
SOIL_COLUMNS = ["fld_zone", "fld_zone_subty", "sfha_tf", "flood_risk_ord", "wtdepannmin_dom",
                "wtdepannmin_wavg", "drainage_class_dom", "n_soil_components"]
#: What the soil map tells beyond the soil service.
MAPPED_SOIL_COLUMNS = ["wtdepaprjunmin_cm", "drainage_class_wettest", "flood_freq_dcd", "ponding_freq_pct_class"]


@dataclass(frozen=True)
class RunSettings:
    """Years and sources of one run.

    ``gazetteer_year`` takes that vintage or the newest before it, None the
    newest of all.  Flood and soil values come from landed service answers
    (``service``), or from flood ``polygons`` and the soil ``raster``.
    """

    survey_year: int = 2023
    gazetteer_year: int | None = None
    lag_days: int = 3
    flood_source: str = "service"
    soil_source: str = "service"

    def __post_init__(self):
        if self.flood_source not in ("service", "polygons") or self.soil_source not in ("service", "raster"):
            raise ValueError(f"unknown source: flood {self.flood_source}, soil {self.soil_source}")

    @property
    def dated_columns(self) -> list[str]:
        return ["entry_id", "job_date", "precip_jobday_mm", f"precip_{self.lag_days}d_sum_mm"]

    @property
    def soil_columns(self) -> list[str]:
        return SOIL_COLUMNS + (MAPPED_SOIL_COLUMNS if self.soil_source == "raster" else [])


def _unique(cols: list[str]) -> list[str]:
    return list(dict.fromkeys(cols))


@dataclass
class Stages:
    """Shared, written stages of one run."""

    resolved: DataFrame
    localities: DataFrame        # one row per (state, rate_center) with every enrichment column
    dated: DataFrame | None      # trailing precipitation per job-date entry
    has_survey: bool
    has_covariates: bool
    measures: list[str]
    settings: RunSettings
    survey: DataFrame | None = None    # clean survey measures, if the survey layer ran


def locality_covariates(t: Landing, points: DataFrame, settings: RunSettings) -> DataFrame:
    """Flood, soil and annual precipitation of each locality from the chosen sources."""
    r = t.point_responses
    flood = cov.parse_flood_responses(r) if settings.flood_source == "service" else None
    soil = cov.parse_soil_responses(r) if settings.soil_source == "service" else None
    out = cov.point_covariates(points, flood, soil, cov.parse_prism_responses(r))
    if settings.flood_source == "polygons":
        mapped = cov.flood_polygon_join(cov.with_point(points), t.flood_polygons).withColumnRenamed("zone_subty", "fld_zone_subty")
        out = _with_columns(out, mapped, SOIL_COLUMNS[:4])
    if settings.soil_source == "raster":
        keys = cov.raster_sample(cov.with_point(points), t.soil_raster_tiles)
        out = _with_columns(out, cov.soil_map_unit_attributes(keys, t.soil_map_units), SOIL_COLUMNS[4:] + MAPPED_SOIL_COLUMNS)
    return out.select(*rel.KEY, *settings.soil_columns, "prism_ppt_annual_mm")


def _with_columns(rows: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with ``columns`` of another table of localities."""
    return rows.join(values.select(*rel.KEY, *columns), rel.KEY, "left")


def build_stages(t: Landing, folder: str, reprocess: bool = True, resolved: DataFrame | None = None,
                 fuzzy: bool = False, min_score: float = 85.0, population: bool = False,
                 counties: bool = True, survey: bool = True, covariates: bool = True,
                 measures: list[str] | None = None, settings: RunSettings = RunSettings()) -> Stages:
    """Resolve (or take ``resolved``), geocode and enrich every locality once.

    Layers after the match are optional; a layer whose landed input is
    missing is skipped.  Survey fallback to county and state needs the
    county layer.  ``measures`` names survey measures or presets (the
    core preset by default).
    """
    measures = vocab.measures_of(measures)
    if reprocess or resolved is None:
        resolved = res.resolve_rate_centers(t.prefix_rows)
    resolved = materialize(resolved, f"{folder}/resolved")
    centers = resolved.select("state", "rate_center").filter(F.col("state").isNotNull())
    gaz = gz.prepare_gazetteer(t.places, settings.gazetteer_year)
    loc = geo.geocode(centers, gaz, min_score) if fuzzy else geo.geocode_exact(centers, gaz)
    loc = materialize(loc, f"{folder}/geocoded")
    if population and t.exists("place_population"):
        loc = pl.attach_place_population(loc, t.place_population)
    counties = counties and t.exists("counties")
    if counties:
        loc = pl.attach_state_fips(pl.nearest_county(loc, t.counties))
    has_survey = survey and t.exists("survey_responses")
    clean = None
    if has_survey:
        clean = materialize(sv.clean_survey_measures(sv.parse_survey_responses(t.survey_responses)), f"{folder}/survey")
        loc = sv.attach_survey_tiers(loc, clean, measures, settings.survey_year, county_fallback=counties)
    has_cov = covariates and t.exists("point_responses")
    dated = None
    if has_cov:
        pc = locality_covariates(t, loc.select(*rel.KEY, "lat", "lon"), settings).withColumnsRenamed(
            {"state": "_cs", "rate_center": "_cr"})
        loc = loc.join(pc, (loc["state"] == pc["_cs"]) & (loc["rate_center"] == pc["_cr"]), "left").drop("_cs", "_cr")
    loc = materialize(loc, f"{folder}/localities")
    if has_cov and t.exists("job_dates"):
        pts = loc.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            F.col("state").alias("_ps"), F.col("rate_center").alias("_pr"), "lat", "lon")
        jd = scan_job_dates(t.job_dates)
        on_points = jd.join(pts, (jd["state"] == pts["_ps"]) & (jd["rate_center"] == pts["_pr"]), "inner")
        dated = cov.trailing_precip(on_points.drop("_ps", "_pr"), cov.parse_daymet_responses(t.point_responses),
                                    lag=settings.lag_days)
        dated = materialize(dated.select(*rel.KEY, *settings.dated_columns), f"{folder}/dated")
    return Stages(resolved, loc, dated, has_survey, has_cov, measures, settings, clean)


def wide_frame(stages: Stages) -> DataFrame:
    """Resolved rows left-joined to their locality's enrichment."""
    r, loc = stages.resolved, stages.localities
    e = loc.withColumnRenamed("state", "_es").withColumnRenamed("rate_center", "_er")
    return r.join(e, (r["state"] == e["_es"]) & (r["rate_center"] == e["_er"]), "left").drop("_es", "_er")


def split_from(stages: Stages, folder: str, counties: DataFrame | None,
               survey_responses: DataFrame | None) -> dict[str, DataFrame]:
    """The keyed tables of one run, from representatives computed once."""
    resolved = stages.resolved
    measure_cols = sv.measure_columns(stages.measures) if stages.has_survey else []
    soil_cols = stages.settings.soil_columns if stages.has_covariates else []
    rep_cols = rel.present(wide_frame(stages), _unique(DIMENSION_COLUMNS + GEOGRAPHY_COLUMNS + measure_cols + soil_cols))
    reps = materialize(rel.representatives(resolved, rep_cols, localities=stages.localities), f"{folder}/representatives")
    tables = {
        "rate_center": rel.rate_center_dimension(resolved, reps),
        "clli_resolution": rel.clli_resolution(resolved),
        "enrich_gazetteer": reps.select(*rel.KEY, *rel.present(reps, GEOGRAPHY_COLUMNS + measure_cols)),
    }
    if stages.has_covariates:
        tables["enrich_soil"] = reps.select(*rel.KEY, *stages.settings.soil_columns)
        normals = stages.localities.select(*rel.KEY, "prism_ppt_annual_mm")
        dated = stages.dated
        if dated is None:
            types = zip(stages.settings.dated_columns, ["bigint", "string", "double", "double"])
            dated = stages.localities.limit(0).select(*rel.KEY, *[F.lit(None).cast(kind).alias(c) for c, kind in types])
        tables["enrich_weather"] = rel.weather_table(dated, reps.select(*rel.KEY), normals)
    if counties is not None and survey_responses is not None:
        clean = stages.survey
        if clean is None:
            clean = sv.clean_survey_measures(sv.parse_survey_responses(survey_responses))
        present_states = resolved.select("state").distinct().select(state_fips("state").alias("state_geoid"))
        cm = sv.county_measures(clean, present_states, stages.measures, stages.settings.survey_year)
        tables["enrich_county"] = sv.county_dimension(sv.county_land_area(cm, counties))
    return tables


def write_tables(tables: dict[str, DataFrame], out_dir: str, prefix: str = "") -> DataFrame:
    """Write each table to ``<out_dir>/<prefix><name>`` (overwrite); rows written per output.

    The returned frame counts the written tables themselves.
    """
    parts = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{prefix}{name}"
        df.write.mode("overwrite").parquet(path)
        written = df.sparkSession.read.parquet(path)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{prefix}{name}").alias("name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reprocess(spark: SparkSession, base: str, out_path: str, weak_below: float = 0.5) -> DataFrame:
    """Rebuild the resolved table from every listing row and overwrite ``out_path``.

    Returns the run report (rows written, rows below ``weak_below``
    confidence) computed from the written table.
    """
    resolved = res.resolve_rate_centers(Landing(spark, base).prefix_rows)
    written = materialize(resolved, out_path)
    return res.resolution_run_profile(written, weak_below)


def relational_split(spark: SparkSession, base: str, out_dir: str | None = None, prefix: str = "") -> DataFrame:
    """Normalize the enriched result into keyed tables under ``out_dir``.

    ``rate_center`` and ``clli_resolution`` are always written; the
    gazetteer, soil, weather and county tables when their inputs are
    landed.  Returns one row per written table with its row count.
    """
    t = Landing(spark, base)
    folder = run_path(spark, "relational_split")
    out_dir = out_dir or f"{folder}/tables"
    stages = build_stages(t, f"{folder}/stages")
    have_county = t.exists("counties") and t.exists("survey_responses")
    tables = split_from(stages, f"{folder}/stages", t.counties if have_county else None,
                        t.survey_responses if have_county else None)
    return write_tables(tables, out_dir, prefix)


def layered_enrichment(spark: SparkSession, base: str, out_dir: str | None = None,
                       population: bool = True, counties: bool = True, survey: bool = True,
                       covariates: bool = True, split: bool = True, reprocess: bool = True,
                       resolved_path: str | None = None, min_score: float = 85.0,
                       prefix: str = "", measures: list[str] | None = None,
                       settings: RunSettings = RunSettings()) -> DataFrame:
    """The enrichment run: match, then optional population, county, survey,
    covariate and split layers, returning the enriched wide table.

    With ``reprocess`` the resolved table is first rebuilt from all
    listing rows (and overwritten below ``out_dir``); otherwise it is read
    from ``resolved_path``.  ``settings`` names the years, the lag and the
    flood and soil sources.  The wide table has one row per resolved pair;
    with job dates, the first geocoded row of each locality expands to one
    row per job date with its precipitation.
    """
    t = Landing(spark, base)
    folder = run_path(spark, "layered_enrichment")
    out_dir = (out_dir or f"{folder}/out").rstrip("/")
    given = None if reprocess else spark.read.parquet(resolved_path)
    stages = build_stages(t, f"{folder}/stages", reprocess=reprocess, resolved=given, fuzzy=True,
                          min_score=min_score, population=population, counties=counties,
                          survey=survey, covariates=covariates, measures=measures, settings=settings)
    if reprocess:
        stages.resolved.write.mode("overwrite").parquet(f"{out_dir}/resolved")
    wide = wide_frame(stages)
    if stages.dated is not None:
        wide = rel.job_date_fanout(wide, stages.dated)
    wide.write.mode("overwrite").parquet(f"{out_dir}/enriched")
    if split:
        have_county = counties and t.exists("counties") and t.exists("survey_responses")
        tables = split_from(stages, f"{folder}/stages", t.counties if have_county else None,
                            t.survey_responses if have_county else None)
        write_tables(tables, f"{out_dir}/tables", prefix)
    return spark.read.parquet(f"{out_dir}/enriched")
