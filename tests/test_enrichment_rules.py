"""What parsers, attachments and audits return for small tables made up here, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import clean_survey_value
from ratewise.operators import covariates, geocode, pages, places, relational, survey

KEY = "state string, rate_center string"


def responses(spark, rows):
    """Point responses given as (source, request_key, body, error); later ones are newer."""
    full = [(i, s, k, dt.datetime(2026, 1, 1 + i), b, e) for i, (s, k, b, e) in enumerate(rows)]
    return spark.createDataFrame(full, "response_id long, source string, request_key string, fetched_at timestamp, body string, error string")


def survey_response(i, tier, kind, rows, state="48"):
    return (i, tier, state, 2023, kind, dt.datetime(2026, 1, i), json.dumps(rows), None)


SURVEY = "response_id long, tier string, state_fips string, year int, table_kind string, fetched_at timestamp, body string, error string"


def test_survey_responses_to_clean_measures(spark):
    """The population has a margin sentinel, the median age no margin column; the profile table adds a share."""
    detail = [["NAME", "B01003_001E", "B01003_001M", "B01002_001E", "state", "place"], ["Plano city, Texas", "100", "-555555555", "30.5", "48", "58016"],
              [None, None, "7", "31", "48", "00001"]]
    subject = [["NAME", "S1701_C03_001E", "S1701_C03_001M", "state", "place"], ["Plano", "12.5", "x", "48", "58016"], ["Only here", "-666666666", "2", "48", "00002"]]
    raw = survey.parse_survey_responses(spark.createDataFrame(
        [survey_response(1, "place", "detail", [["NAME"]]), survey_response(2, "place", "detail", detail), survey_response(3, "place", "subject", subject)], SURVEY))
    found = {(r["geoid"], r["code"]): (r["acs_name"], r["estimate"], r["margin"]) for r in raw.collect()}
    assert found == {("4858016", "B01003_001"): ("Plano city, Texas", "100", "-555555555"), ("4800001", "B01003_001"): (None, None, "7"),
                     ("4858016", "S1701_C03_001"): ("Plano", "12.5", "x"), ("4800002", "S1701_C03_001"): ("Only here", "-666666666", "2")}
    clean = {(r["geoid"], r["measure"]): (r["acs_name"], r["estimate"], r["moe"]) for r in survey.clean_survey_measures(raw).collect()}
    assert clean[("4858016", "population")] == ("Plano city, Texas", 100.0, None) and clean[("4800002", "pct_poverty")] == ("Only here", None, 2.0)
    assert clean[("4858016", "pct_poverty")] == ("Plano city, Texas", 12.5, None) and len(clean) == 4


def test_survey_sentinels(spark):
    texts = ["-666666666", "-999999999", "-888888888.0", "-555555555", "-333333333", "-1", "n/a", None]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(clean_survey_value(F.col("t"))).collect()] == [None] * 5 + [-1.0, None, None]


CLEAN = "tier string, year int, geoid string, acs_name string, measure string, estimate double, moe double"


def test_survey_tiers_are_taken_whole(spark):
    """A place without values hides its county; each next locality misses one more tier."""
    clean = spark.createDataFrame([("place", 2023, "4800001", "P", "population", None, None), ("county", 2023, "48001", "C", "population", 50.0, 20.0),
                                   ("state", 2023, "48", "S", "population", 900.0, 9.0), ("place", 2022, "4800002", "old", "population", 1.0, 1.0)], CLEAN)
    rows = spark.createDataFrame([("a", "4800001", "48001", "48"), ("b", "4800002", "48001", "48"), ("c", None, "48999", "48"), ("d", None, None, None)],
                                 "n string, geoid string, county_geoid string, state_geoid string")
    found = {r["n"]: (r["geo_level"], r["acs_name"], r["population"], r["population_moe_ratio"]) for r in survey.attach_survey_tiers(rows, clean, ["population"]).collect()}
    assert found == {"a": ("place", "P", None, None), "b": ("county", "C", 50.0, 0.4), "c": ("state", "S", 900.0, 0.01), "d": ("none", None, None, None)}
    without = survey.attach_survey_tiers(rows, clean, ["population"], county_fallback=False)
    assert {r["geo_level"] for r in without.collect()} == {"place", "none"}


def test_counties_of_the_states_present(spark):
    """Texas is present, New York is not; a county without a name is called by its code, one without area has no density."""
    clean = spark.createDataFrame([("county", 2023, "48001", " Anderson County , Texas", "population", 50.0, 5.0), ("county", 2023, "48003", None, "population", 30.0, None),
                                   ("county", 2023, "36001", "Albany", "population", 1.0, 1.0), ("county", 2022, "48005", "old", "population", 1.0, 1.0)], CLEAN)
    table = survey.county_measures(clean, spark.createDataFrame([("48",), ("48",), (None,)], "state_geoid string"), ["population"])
    assert {(r["state"], r["county_geoid"], r["county_name"], r["population_moe_ratio"]) for r in table.collect()} == {
        ("TX", "48001", "Anderson County", 0.1), ("TX", "48003", "FIPS 48003", None)}
    area = survey.county_land_area(table, spark.createDataFrame([("48001", 3e6), ("48003", 0.0)], "geoid string, aland double"))
    assert {tuple(r) for r in survey.county_dimension(area).collect()} == {
        ("TX", "48001", "Anderson County", 50.0, 3.0, 16.67), ("TX", "48003", "FIPS 48003", 30.0, 0.0, None)}


def test_flood_answers(spark):
    """The newest answer of the first point is an error and the one before is cut short, so its oldest one counts."""
    def feature(zone, subtype=None):
        return json.dumps({"features": [{"attributes": {"FLD_ZONE": zone, "ZONE_SUBTY": subtype, "SFHA_TF": "T"}}, {"attributes": {"FLD_ZONE": "V"}}]})
    rows = [("flood", "30.1,-97.2", feature("ae"), None), ("flood", "30.1,-97.2", feature("X")[:-5], None), ("flood", "30.1,-97.2", None, "timeout"),
            ("flood", "1,2", '{"features": []}', None), ("flood", "3,4", None, "timeout"), ("flood", "5,6", feature("X", "0.2 PCT"), None), ("flood", "7,8", feature("VE"), None)]
    found = {r["request_key"]: (r["lat"], r["fld_zone"], r["flood_risk_ord"]) for r in covariates.parse_flood_responses(responses(spark, rows)).collect()}
    assert found == {"30.1,-97.2": (30.1, "ae", 4), "1,2": (1.0, None, 0), "3,4": (3.0, None, None), "5,6": (5.0, "X", 1), "7,8": (7.0, "VE", 5)}


def test_soil_answers(spark):
    """Mean depth of the first point: (60 * 50 + 30 * 80) / 90 = 60; a depth that is no number voids the second."""
    def table(*rows):
        return json.dumps({"Table": rows})
    rows = [("soil", "a", table(["1", "60", "Well", "50"], ["2", "30", "Poor", "80"], ["3", "10", None, ""]), None), ("soil", "b", table(["1", "60", "Well", "deep"]), None),
            ("soil", "c", table(), None), ("soil", "d", table(["1", "", None, "20"], ["2", None, "Poor", None]), None)]
    found = {r["request_key"]: tuple(r)[1:] for r in covariates.parse_soil_responses(responses(spark, rows)).collect()}
    assert found == {"a": (3, "Well", 50.0, 60.0), "b": (None,) * 4, "c": (None,) * 4, "d": (2, None, 20.0, None)}


def test_climate_answers(spark):
    """Monthly lines add up to a normal; the last line of a repeated day wins, and day 366 of 2023 is January 1."""
    rows = [("prism", "1,2", "month,a,b,ppt\n2020-01,x,y,10.25\r\n2020-02,x,y, 20.5\nshort,1", None), ("prism", "3,4", "nothing", None),
            ("daymet", "1,2|2023", "year,yday,prcp\n2023,1,5\n2023,1,7.5\n2023,366,1\n2023,x,9\n2023,2", None)]
    landed = responses(spark, rows)
    assert {tuple(r) for r in covariates.parse_prism_responses(landed).collect()} == {("1,2", 30.8), ("3,4", None)}
    assert {tuple(r) for r in covariates.parse_daymet_responses(landed).collect()} == {
        (1.0, 2.0, dt.date(2023, 1, 1), 7.5), (1.0, 2.0, dt.date(2024, 1, 1), 1.0)}


def test_populations_of_repaired_ids(spark):
    """100124.0 lacks its zero; the second id has two values, of which the larger counts."""
    people = spark.createDataFrame([("100124.0", 30.0), ("1600000US4858016", 90.0), ("4858016", 100.0), ("4858017", None)], "geoid string, population double")
    rows = spark.createDataFrame([("0100124", 4.0), ("4858016", 0.0), ("4858017", 1.0), (None, 1.0)], "geoid string, land_area_sqkm double")
    found = {r["geoid"]: (r["place_population"], r["pop_density_sqkm"]) for r in places.attach_place_population(rows, people).collect()}
    assert found == {"0100124": (30.0, 7.5), "4858016": (100.0, None), "4858017": (None, None), None: (None, None)}


def test_raster_cells_by_position(spark):
    """Two overlapping tiles of 2 x 2 cells: 0 stands for no data and lets the second tile answer; edges belong to the last cells."""
    tiles = spark.createDataFrame([(1, 0.0, 0.0, 2.0, 2.0, 1.0, 2, 2, 0, [11, 0, 13, 14]), (2, 1.0, 0.0, 3.0, 2.0, 1.0, 2, 2, 0, [21, 22, 0, 24])],
                                  "tile_ord int, left double, bottom double, right double, top double, cell_size double, n_rows int, n_cols int, nodata long, cells array<long>")
    points = spark.createDataFrame([(1.5, 0.5), (1.5, 1.5), (0.0, 2.0), (0.5, 3.0), (9.0, 9.0)], "lat double, lon double")
    for block in (1, 3, 1024):
        found = {(r["lat"], r["lon"]): r["mukey"] for r in covariates.raster_sample(points, tiles, block=block).collect()}
        assert found == {(1.5, 0.5): "11", (1.5, 1.5): "21", (0.0, 2.0): "14", (0.5, 3.0): "24", (9.0, 9.0): None}
    units = spark.createDataFrame([("11", 5.0, 6.0, "Well", "Poor", "None", "0")],
                                  "mukey string, wtdepannmin double, wtdepaprjunmin double, drclassdcd string, drclasswettest string, flodfreqdcd string, pondfreqprs string")
    soil = {r["mukey"]: (r["wtdepannmin_dom"], r["drainage_class_dom"], r["wtdepaprjunmin_cm"]) for r in covariates.soil_map_unit_attributes(
        spark.createDataFrame([("11",), ("21",), (None,)], "mukey string"), units).collect()}
    assert soil == {"11": (5.0, "Well", 6.0), "21": (None, None, None), None: (None, None, None)}


def test_codes_still_to_fetch(spark):
    """A no-results page finishes a code, a failed fetch does not."""
    lines = spark.createDataFrame([(1, " dllstx01\r"), (2, "# note"), (3, "WACOTX01"), (4, ""), (5, "DLLSTX01"), (6, "ELPSTX01"), (7, "PLANTX01")], "line_no long, line string")
    fetched = spark.createDataFrame([("wacotx01 ", 200, "<html>"), ("ELPSTX01", 503, None)], "clli_query string, http_status int, html string")
    pending = pages.pending_targets(pages.scan_target_lines(lines), pages.done_queries(spark.createDataFrame([("PLANTX01",)], "clli_query string"), fetched))
    assert {tuple(r) for r in pending.collect()} == {("DLLSTX01", 1), ("ELPSTX01", 6)}


def test_locality_dimension_and_weather(spark):
    """The best row of PLANO has no point, so its point comes from the next one; WACO has no job date."""
    wide = spark.createDataFrame(
        [("TX", "PLANO", "Q1", "A", "majority", 0.9, 5, None), ("TX", "PLANO", "Q2", "A", "lowest_npa", 0.5, 9, 33.0), ("TX", "PLANO", "Q3", "B", "majority", 0.9, 4, 34.0),
         ("TX", "WACO", "Q4", None, "no_results", None, None, None), (None, "X", "Q5", "C", "majority", 1.0, 1, 1.0)],
        KEY + ", clli_query string, clli string, resolution_method string, confidence double, n_prefixes long, lat double").selectExpr(
        "*", "lat AS lon", "'p' AS place_name", "'g' AS geoid", "'exact' AS geo_match_method")
    columns = ["resolution_method", "confidence", "n_prefixes", "lat", "lon", "place_name", "geoid", "geo_match_method"]
    reps = relational.representatives(wide, columns)
    found = {r["rate_center"]: tuple(r)[2:7] for r in relational.rate_center_dimension(wide, reps).collect()}
    assert found == {"PLANO": (2, 0.9, "majority", 5, 34.0), "WACO": (0, None, "no_results", None, None)}
    dated = spark.createDataFrame([("TX", "PLANO", 1, "2024-01-01", 2.0, 3.0), ("TX", "PLANO", 2, "2024-01-01", 2.0, 3.0)],
                                  KEY + ", entry_id long, job_date string, precip_jobday_mm double, precip_3d_sum_mm double")
    normals = spark.createDataFrame([("TX", "PLANO", 900.0), ("TX", "WACO", 800.0)], KEY + ", prism_ppt_annual_mm double")
    rows = {tuple(r)[1:] for r in relational.weather_table(dated, reps, normals).collect()}
    assert rows == {("PLANO", 1, "2024-01-01", 900.0, 2.0, 3.0), ("PLANO", 2, "2024-01-01", 900.0, 2.0, 3.0), ("WACO", None, None, 800.0, None, None)}


def test_representatives_take_shared_values_from_the_localities(spark):
    """Values that hold for a whole locality need not be repeated on its rows, nor be unique; the result is that of the wide table."""
    pairs = spark.createDataFrame(
        [("TX", "PLANO", "Q1", "A", None, 5), ("TX", "PLANO", "Q2", "B", 0.5, 9), ("TX", "WACO", "Q3", None, None, None), ("TX", "GONE", "Q4", "C", 1.0, 1), ("TX", None, "Q5", "D", 1.0, 1)],
        KEY + ", clli_query string, clli string, confidence double, n_prefixes long")
    localities = spark.createDataFrame([("TX", "PLANO", 33.0, "g"), ("TX", "PLANO", 33.0, "g"), ("TX", "WACO", None, "h"), ("TX", None, 1.0, "i")], KEY + ", lat double, geoid string")
    columns = ["clli", "lat", "confidence", "geoid"]
    found = relational.representatives(pairs, columns, localities=localities)
    assert found.columns == ["state", "rate_center", *columns]
    rows = {tuple(r) for r in found.collect()}
    assert rows == {("TX", "PLANO", "B", 33.0, 0.5, "g"), ("TX", "WACO", None, None, None, "h"), ("TX", "GONE", "C", None, 1.0, None)}
    wide = pairs.join(localities, ["state", "rate_center"], "left")
    assert rows == {tuple(r) for r in relational.representatives(wide, columns).collect()}


def test_audits_find_what_is_wrong(spark):
    """PLANO disagrees on its point and soil; the audited table repeats a key twice and names a locality that does not exist."""
    wide = spark.createDataFrame([("TX", "PLANO", 33.0, "g", "Well"), ("TX", "PLANO", 34.0, None, "Poor"), ("TX", "PLANO", None, "g", None), ("TX", "WACO", 1.0, "h", "Well"),
                                  ("TX", "WACO", 1.0, "h", "Well")], KEY + ", lat double, geoid string, drainage_class_dom string")
    found = {(r["check"], r["rate_center"], tuple(r["columns"])) for r in relational.consistency_audit(wide, {"geo": ["lat", "geoid"], "soil": ["drainage_class_dom"]}).collect()}
    assert found == {("geo", "PLANO", ("lat",)), ("soil", "PLANO", ("drainage_class_dom",))}
    table = spark.createDataFrame([("TX", "PLANO"), ("TX", "PLANO"), ("TX", "PLANO"), ("TX", "GONE"), ("TX", None), (None, None)], KEY)
    centers = spark.createDataFrame([("TX", "PLANO"), ("TX", "WACO")], KEY)
    assert tuple(relational.key_audit("t", table, ["state", "rate_center"], centers).first()) == ("t", 6, 2, 1)
    assert tuple(relational.key_audit("t", table, ["state", "rate_center"], None).first()) == ("t", 6, 2, None)


def test_profiles_and_review_queues(spark):
    rows = [("TX", f"F{i:02}", "fuzzy", 85.0 + i % 3, "c", "p", "g") for i in range(10)] + [("TX", f"U{i:02}", "unmatched", 50.0, "c", None, None) for i in range(9, -1, -1)]
    table = spark.createDataFrame(rows + [("TX", "E", "exact", 100.0, None, "p", "g")], KEY + ", geo_match_method string, geo_match_score double, geo_match_candidate string, place_name string, geoid string")
    assert {r[0]: (r[1], round(r[2], 3)) for r in geocode.method_profile(table).collect()} == {"fuzzy": (10, 0.476), "unmatched": (10, 0.476), "exact": (1, 0.048)}
    queues = [(r["queue"], r["position"], r["rate_center"]) for r in geocode.fuzzy_review_queue(table).collect()]
    weakest = ["F00", "F03", "F06", "F09", "F01", "F04", "F07", "F02"]
    assert sorted(queues) == [("unmatched", i + 1, f"U{i:02}") for i in range(8)] + [("weakest_fuzzy", i + 1, n) for i, n in enumerate(weakest)]


def test_coverage_and_zones_of_any_frame(spark):
    zones = ["AE", "X", "X", None, "B", "A"]
    rows = spark.createDataFrame([(z, 4 if z == "AE" else None) for z in zones], "fld_zone string, flood_risk_ord int")
    assert {r["covariate"]: (r["filled"], r["share"]) for r in covariates.covariate_coverage(rows).collect()} == {
        "fld_zone": (5, pytest.approx(5 / 6)), "flood_risk_ord": (1, pytest.approx(1 / 6)), "high_flood_risk": (1, pytest.approx(1 / 6))}
    assert [tuple(r) for r in covariates.top_flood_zones(rows, 3).collect()] == [("X", 2), ("A", 1), ("AE", 1)]


def test_days_are_collected_without_sorting_lines(spark):
    """Two keys that write one point: the value of the larger key wins, and days are collected by hashing."""
    body = "year,yday,prcp\n2023,{},{}\n2023,2,{}"
    rows = [("daymet", "1.0,2|2023", body.format(1, 5, 6), None), ("daymet", "1,2|2023", body.format(3, 7, 8), None)]
    days = covariates.parse_daymet_responses(responses(spark, rows))
    assert {(r["day"].day, r["prcp"]) for r in days.collect()} == {(1, 5.0), (2, 6.0), (3, 7.0)}
    after_lines = days._jdf.queryExecution().sparkPlan().toString().split("Generate")[0]
    assert "HashAggregate" in after_lines and "SortAggregate" not in after_lines
