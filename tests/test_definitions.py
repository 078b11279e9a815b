"""Edge cases of parsers, keys and joins, each with an answer worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ratewise.functions.columns import npa_key, to_double
from ratewise.functions.fuzzy import token_set_ratio, weighted_ratio
from ratewise.operators import covariates, places, resolve
from ratewise.operators.survey import latest_parsed_responses
from ratewise.sources.html_rows import extract_rows


def test_only_decimal_notation_is_a_number(spark):
    texts = ["12", " -1.5 ", ".5", "2.", "1e3", "30f", "1d", "0x1p3", "nan", "", "1 2", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double("t")).collect()
    assert [r[0] for r in rows] == [12.0, -1.5, 0.5, 2.0, 1000.0] + [None] * 7


def test_prefixes_of_any_length_compare_as_integers(spark):
    prefixes = ["10-1", "9" * 45, "0009-5", "9-5-1", "none"]
    ordered = spark.createDataFrame([(p,) for p in prefixes], "p string").orderBy(npa_key("p")).collect()
    assert [r[0] for r in ordered] == ["0009-5", "9-5-1", "10-1", "none", "9" * 45]


def test_usual_prefixes_have_the_key_of_their_digits(spark):
    """A leading space keeps a prefix from being read by place."""
    usual = ["214-200", "214-200-0XXX", "781-324-6XXX", "781-324-6"]
    other = ["014-200", "214-020", "214-200-12XX", "214-2001", "214-200\n"]
    keys = spark.createDataFrame([(p, " " + p) for p in usual + other], "p string, spaced string").select(npa_key("p"), npa_key("spaced")).collect()
    assert all(at == spaced for at, spaced in keys)


def test_damaged_survey_body_does_not_displace_an_older_one(spark):
    rows = [(1, "2026-01-01", '[["NAME"],["a"]]'), (2, "2026-01-02", '[["NAME"],["b"]] cut')]
    frame = spark.createDataFrame(rows, "response_id long, fetched_at string, body string").selectExpr(
        "*", "'place' AS tier", "'01' AS state_fips", "2023 AS year", "'detail' AS table_kind", "string(null) AS error")
    assert [r["response_id"] for r in latest_parsed_responses(frame).collect()] == [1]


def test_words_that_differ_are_judged_within_the_whole_names():
    # One letter of LAKE differs: 2 edits over twice the 10 characters of both names.
    assert token_set_ratio("LAKE NORTH", "NORTH QAKE") == pytest.approx(90.0)
    assert weighted_ratio("LAKE NORTH", "NORTH QAKE") == pytest.approx(85.5)


def _page(cells: str, more: str = "") -> str:
    """A made-up result page with one full row, and whatever follows it."""
    row = "".join(f"<td>{i}" for i in range(7)) + cells + "<td>8<td>9"
    return f"<table class=resultstable><tr class=results>{row}{more}</table>"


def test_a_second_link_ends_the_first():
    assert extract_rows(_page("<td><a>ABC<a>DEF"))[0][7] == "ABC"


def test_a_table_between_rows_ends_the_results():
    row = "<tr class=results>" + "<td>x" * 10
    assert len(extract_rows(_page("<td>c", row))) == 2
    assert len(extract_rows(_page("<td>c", "</tr><table><tr><td>in</table>" + row))) == 1
    assert len(extract_rows(_page("<td>c", "<td><table><tr><td>in</table></td>" + row))) == 2


def test_landed_keys_match_only_in_their_own_precision(spark):
    points = spark.createDataFrame([(30.12346, -97.5)], "lat double, lon double")
    flood = spark.createDataFrame([("30.1234567,-97.5", 30.1234567, -97.5, "AE"), ("30.12346,-97.5", 30.12346, -97.5, "X")],
                                  "request_key string, lat double, lon double, fld_zone string").selectExpr(
        "*", "'' AS fld_zone_subty", "'' AS sfha_tf", "1 AS flood_risk_ord")
    soil = spark.createDataFrame([], "request_key string, wtdepannmin_dom double, wtdepannmin_wavg double, drainage_class_dom string, n_soil_components int")
    prism = spark.createDataFrame([], "request_key string, prism_ppt_annual_mm double")
    assert [r["fld_zone"] for r in covariates.point_covariates(points, flood, soil, prism).collect()] == ["X"]
    assert covariates.point_covariates(points, flood.limit(1), soil, prism).first()["fld_zone"] is None


def test_polygons_with_a_hole_and_overlap(spark):
    def square(low, high):
        return [(low, low), (high, low), (high, high), (low, high), (low, low)]
    shapes = spark.createDataFrame([(2, "X", [square(0.0, 4.0)]), (1, "AE", [square(0.0, 2.0), square(0.5, 1.5)])],
                                   "polygon_id long, fld_zone string, rings array<array<struct<x double, y double>>>").selectExpr(
        "*", "'' AS zone_subty", "'' AS sfha_tf")
    points = spark.createDataFrame([(0.2, 0.2), (1.0, 1.0), (3.0, 3.0), (5.0, 5.0)], "lat double, lon double")
    found = {r["lat"]: r["polygon_id"] for r in covariates.flood_polygon_join(points, shapes).collect()}
    assert found == {0.2: 1, 1.0: 2, 3.0: 2, 5.0: None}


def test_raster_edges_overlap_and_nodata(spark):
    tiles = spark.createDataFrame([(1, 0.0, 0.0, 2.0, 2.0, 1.0, 2, 2, -1, [11, 12, -1, 14]), (2, 0.0, 0.0, 2.0, 2.0, 1.0, 2, 2, -1, [21, 22, 23, 24])],
                                  "tile_ord int, left double, bottom double, right double, top double, cell_size double, n_rows int, n_cols int, nodata long, cells array<long>")
    points = spark.createDataFrame([(1.5, 0.5), (0.5, 0.5), (0.0, 2.0), (2.1, 0.5)], "lat double, lon double")
    found = {(r["lat"], r["lon"]): r["mukey"] for r in covariates.raster_sample(points, tiles).collect()}
    assert found == {(1.5, 0.5): "11", (0.5, 0.5): "23", (0.0, 2.0): "14", (2.1, 0.5): None}


def test_nearest_county_prefers_the_smaller_id_on_a_tie(spark):
    counties = spark.createDataFrame([("48003", "East", "TX", 30.0, -97.0), ("48001", "West", "TX", 30.0, -99.0), ("40001", "Near", "OK", 30.0, -98.0)],
                                     "geoid string, name string, usps string, intptlat double, intptlong double")
    rows = spark.createDataFrame([("TX", 30.0, -98.0), ("TX", 30.0, -97.4), ("TX", None, -97.4)], "state string, lat double, lon double")
    found = [r["county_geoid"] for r in places.nearest_county(rows, counties).orderBy(F.col("lat").desc_nulls_last(), "lon").collect()]
    assert found == ["48001", "48003", None]


def test_distinct_counts_are_close_by_default(spark):
    rows = spark.range(50_000).selectExpr("concat('ABCDTX', id) AS clli", "concat('ABCDTX', id % 20000) AS clli_query")
    r = resolve.codes_per_state_approx(rows).first()
    assert r["approx_clli"] == pytest.approx(50_000, rel=0.05) and r["approx_queries"] == pytest.approx(20_000, rel=0.05)
