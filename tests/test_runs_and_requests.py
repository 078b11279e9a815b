"""Appended page runs, stored lookups, pending requests, county exposure and run settings."""

from __future__ import annotations

import datetime as dt

import pytest

from ratewise.operators import lookups
from ratewise.operators import relational as rel
from ratewise.operators import survey as sv
from ratewise.plans import pipeline
from ratewise.streaming.page_runs import PageRuns

CELLS = ["214-200", "TX", "A CO", "1", "2", "3", "{name}", "{code}", "01/01/2020", "Prefix Type: X"]


def _page(code: str, *names: str) -> str:
    """An invented result page with one listing row per name."""
    rows = ("<tr class='results'>" + "".join(f"<td>{c}</td>" for c in CELLS).format(name=n, code=code) + "</tr>" for n in names)
    return f"<table class='resultstable'>{''.join(rows)}</table>"


def _pages(spark, rows):
    data = [(i, code, dt.datetime(2026, 1, day), status, html) for i, code, day, status, html in rows]
    return spark.createDataFrame(data, "page_id long, clli_query string, fetched_at timestamp, http_status int, html string")


def _stored(runs: PageRuns) -> list[tuple]:
    return sorted((r.run, r.clli_query, r.rate_center) for r in runs.results().collect())


def test_runs_append_only_queries_without_a_stored_row(spark, scratch):
    runs = PageRuns(spark, f"{scratch}/pages")
    first = _pages(spark, [(1, "DLLSTXAA", 1, 200, _page("DLLSTXAA", "ALPHA")), (2, "HSTNTXBB", 1, 200, _page("HSTNTXBB")),
                           (3, "WACOTXCC", 1, 500, None)])
    second = _pages(spark, [(4, " dllstxaa ", 2, 200, _page("DLLSTXAA", "BETA")), (5, "hstntxbb", 2, 200, _page("HSTNTXBB", "BETA")),
                            (6, "WACOTXCC", 2, 200, _page("WACOTXCC", "GAMMA", "N/A"))])
    runs.add(first, run=1, keep_rows=True)
    after_first = [(1, "DLLSTXAA", "ALPHA"), (1, "HSTNTXBB", None)]
    assert _stored(runs) == after_first
    runs.add(first, run=1, keep_rows=True)
    assert _stored(runs) == after_first
    PageRuns(spark, f"{scratch}/pages").add(second, run=2, keep_rows=True)
    assert _stored(runs) == [*after_first, (2, "WACOTXCC", "GAMMA")]
    assert sorted((r.page_id, r.row_no) for r in runs.listing_rows().collect()) == [(1, 1), (6, 1), (6, 2)]
    runs.restart()
    assert _stored(runs) == [] and runs.listing_rows().count() == 0
    runs.add(second, run=1)
    assert [q for _, q, _ in _stored(runs)] == ["DLLSTXAA", "HSTNTXBB", "WACOTXCC"]


def _responses(spark, rows):
    data = [(i, source, key, dt.datetime(2026, 1, i), None if error else "{}", error) for i, source, key, error in rows]
    return spark.createDataFrame(data, "response_id long, source string, request_key string, fetched_at timestamp, body string, error string")


def test_stored_lookups_grow_by_unseen_keys(spark, scratch):
    def stored(frame):
        return {r.request_key: r.response_id for r in frame.collect()}
    path = f"{scratch}/lookups"
    log = _responses(spark, [(1, "flood", "1,1", "timeout"), (2, "flood", "2,2", None), (3, "flood", "1,1", None), (4, "flood", "3,3", "timeout")])
    assert stored(lookups.store_answers(log.filter("response_id <= 2"), path)) == {"1,1": 1, "2,2": 2}
    assert stored(lookups.store_answers(log, path)) == {"1,1": 1, "2,2": 2, "3,3": 4}
    assert stored(lookups.store_answers(log, path, clear_errors=True)) == {"1,1": 3, "2,2": 2}
    assert stored(lookups.store_answers(log, path)) == {"1,1": 3, "2,2": 2, "3,3": 4}
    assert spark.read.parquet(path).count() == 4


def test_requests_that_no_response_answers(spark):
    points = spark.createDataFrame([("TX", "A", 30.123455, -97.5), ("TX", "B", 30.123454, -97.5)], "state string, rate_center string, lat double, lon double")
    dated = points.filter("rate_center = 'A'").selectExpr("*", "explode(array(DATE'2024-01-02', DATE'2024-05-01', NULL)) AS job_day")
    landed = _responses(spark, [(1, "flood", "30.12345,-97.50000", "timeout"), (2, "prism", "30.1235,-97.5", None),
                                (3, "daymet", "30.1235,-97.5|2024", None), (4, "soil", "30.12346,-97.5", None)])
    needed = lookups.needed_requests(points, dated)

    def pending(**options):
        return sorted((r.source, r.lat, r.lon, r.year, r.localities) for r in lookups.pending_requests(needed, landed, **options).collect())
    open_ones = [("daymet", 30.1235, -97.5, 2023, 1), ("soil", 30.12345, -97.5, None, 2)]
    assert pending() == open_ones
    assert pending(retry_failed=True) == [open_ones[0], ("flood", 30.12345, -97.5, None, 2), open_ones[1]]


def test_county_exposure_counts_each_locality_once(spark):
    localities = spark.createDataFrame(
        [("TX", "A", "48001", 4, 10.0, None), ("TX", "B", "48001", 1, None, None), ("TX", "C", "48001", None, 20.0, None), ("TX", "D", None, 5, 1.0, 1.0)],
        "state string, rate_center string, county_geoid string, flood_risk_ord int, wtdepannmin_wavg double, prism_ppt_annual_mm double")
    codes = spark.createDataFrame([("TX", "A", 3), ("TX", "B", 2), ("TX", "D", 7)], "state string, rate_center string, n_clli long")
    assert [tuple(r) for r in rel.county_exposure(localities, codes).collect()] == [("48001", 3, 5, 2, 1, 15.0, None)]


def test_race_shares_come_with_the_counts(spark):
    clean = spark.createDataFrame(
        [("place", 2023, "4800001", "P", "race_total", 300.0, 1.0), ("place", 2023, "4800001", "P", "race_hispanic", 100.0, 1.0)],
        "tier string, year int, geoid string, acs_name string, measure string, estimate double, moe double")
    row = sv.wide_measures(clean, ["race_total", "race_hispanic"]).first()
    assert row["pct_hispanic"] == 33.33 and "pct_white_nh" not in row.asDict()
    assert "pct_hispanic" not in sv.wide_measures(clean, ["race_hispanic"]).columns


def test_enrichment_with_mapped_sources_and_split(spark, sf0001, scratch):
    settings = pipeline.RunSettings(gazetteer_year=2024, lag_days=5, flood_source="polygons", soil_source="raster")
    wide = pipeline.layered_enrichment(spark, sf0001, out_dir=f"{scratch}/out", measures=["demographics"], settings=settings)
    assert {"pct_hispanic", "precip_5d_sum_mm", "flood_freq_dcd", "flood_risk_ord"} <= set(wide.columns)
    located = wide.filter("lat IS NOT NULL")
    assert located.count() > 0 and located.filter("flood_risk_ord IS NULL").count() == 0
    soil = spark.read.parquet(f"{scratch}/out/tables/enrich_soil")
    assert "flood_freq_dcd" in soil.columns and soil.count() == soil.select("state", "rate_center").distinct().count()
    with pytest.raises(ValueError):
        pipeline.RunSettings(soil_source="map")


def test_landed_answers_of_coordinates_near_a_half(spark):
    """30.123455 is stored just below the half and asked as 30.12345; scaling it first would give 30.12346."""
    from ratewise.operators import covariates

    rows = spark.createDataFrame([("TX", "A", 30.123455, -97.0), ("TX", "B", None, None)], "state string, rate_center string, lat double, lon double")
    responses = [("flood", "30.12345,-97.00000", '{"features":[{"attributes":{"FLD_ZONE":"AE"}}]}'), ("flood", "30.12346,-97.00000", '{"features":[]}'),
                 ("soil", "30.12345,-97.00000", '{"Table":[["1","60","Well","50"],["2","40","Poor","100"],["3","","",""]]}'),
                 ("prism", "30.1235,-97.0000", "a,b,c,10.5\na,b,c,1.25\nhead,x\na,b,c,n/a")]
    landed = spark.createDataFrame([(i, *r) for i, r in enumerate(responses)], "response_id long, source string, request_key string, body string").selectExpr(
        "*", "timestamp'2026-01-01' AS fetched_at", "CAST(NULL AS string) AS error")
    found = covariates.point_covariates(rows, covariates.parse_flood_responses(landed), covariates.parse_soil_responses(landed), covariates.parse_prism_responses(landed))
    by_name = {r["rate_center"]: r for r in found.collect()}
    a = by_name["A"]
    assert (a["fld_zone"], a["drainage_class_dom"], a["wtdepannmin_dom"], a["wtdepannmin_wavg"], a["n_soil_components"]) == ("AE", "Well", 50.0, 70.0, 3)
    assert a["prism_ppt_annual_mm"] == 11.8 and by_name["B"]["fld_zone"] is None
