"""Refreshing stored localities, run reports, CSV runs and directories, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.operators import carriers
from ratewise.operators.medians import exact_medians
from ratewise.plans import jobs
from ratewise.plans.refresh import StoredLocalities, changed_localities
from ratewise.plans.run_report import run_report
from ratewise.sources import csv_tables

RESOLVED = "clli_query string, clli string, state string, rate_center string, rate_center_fd map<string,bigint>, confidence double"


def test_changed_localities(spark):
    """Q1 keeps its row, Q2 moves from B to C, Q3 counts differently, Q4 is new and Q5 gone."""
    before = [("Q1", "X", "TX", "A", {"A": 2, "B": 1}, 1.0), ("Q2", "X", "TX", "B", {"B": 1}, 1.0), ("Q3", "X", "TX", "D", {"D": 1}, 1.0),
              ("Q5", "X", "TX", "F", {"F": 1}, 1.0), ("Q6", "X", None, "G", {"G": 1}, 1.0)]
    after = [("Q1", "X", "TX", "A", {"B": 1, "A": 2}, 1.0), ("Q2", "X", "TX", "C", {"C": 1}, 1.0), ("Q3", "X", "TX", "D", {"D": 2}, 1.0),
             ("Q4", "X", "TX", "E", {"E": 1}, 1.0)]
    found = changed_localities(spark.createDataFrame(before, RESOLVED), spark.createDataFrame(after, RESOLVED)).collect()
    assert sorted(r["rate_center"] for r in found) == ["B", "C", "D", "E", "F"]


def test_refresh_enriches_only_what_changed(spark, scratch):
    """Row 3 moves pair Q2 from PLANO to WACO, which leaves PLANO without codes."""
    rows = [(1, "Q1", "DLLSTX01", "214-200", "TX", "DALLAS"), (2, "Q2", "PLANTX01", "214-201", "TX", "PLANO"),
            (3, "Q2", "PLANTX01", "214-100", "TX", "WACO"), (4, "Q2", "PLANTX01", "214-101", "TX", "WACO")]
    listings = spark.createDataFrame(rows, "row_id long, clli_query string, clli string, npa_nxx string, state string, rate_center string")
    enriched = []

    def enrich(resolved):
        enriched.append({r["rate_center"] for r in resolved.collect()})
        return resolved.groupBy("state", "rate_center").count()
    store = StoredLocalities(spark, scratch, enrich)
    assert store.refresh(listings.filter("row_id < 3")) == 2
    assert store.refresh(listings) == 2 and enriched == [{"DALLAS", "PLANO"}, {"WACO"}]
    table = {(r["rate_center"], r["run"], r["count"]) for r in store.table().collect()}
    assert table == {("DALLAS", 1, 1), ("WACO", 2, 1)}
    assert store.refresh(listings) == 0 and store.last_run() == 2 and len(enriched) == 2


def test_exact_medians(spark):
    values = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 4.0, 2.0, 9.0], "copies": [5.0] * 7 + [1.0, 2.0], "one": [7.0], "halves": [1.0, 1.0, 2.0, 2.0],
              "many": [float(i) for i in range(2000)]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").count()
    found = {r["k"]: r["median"] for r in exact_medians(counts, "k", "v", "count").collect()}
    assert found == {"odd": 2.0, "even": 3.0, "copies": 5.0, "one": 7.0, "halves": 1.5, "many": 999.5}


def test_report_of_a_stored_run(spark):
    """Seven zones of which the report keeps six; no survey layer except one measure."""
    rows = [(0.4, "exact", 10.0, 0.5, "X", 1), (None, "exact", 20.0, 0.3, "X", 4), (0.5, "fuzzy", None, None, None, None)]
    rows += [(1.0, None, 40.0, None, z, 5) for z in ("A", "B", "C", "D", "E", "F")]
    wide = spark.createDataFrame(rows, "confidence double, geo_match_method string, population double, population_moe_ratio double, fld_zone string, flood_risk_ord int")
    found = {(r["section"], r["item"]): (r["n"], r["median"]) for r in run_report(wide).collect()}
    assert found == {("run", "rows"): (9, None), ("run", "low_confidence"): (1, None), ("match", "exact"): (2, None), ("match", "fuzzy"): (1, None),
                     ("measure", "population"): (8, 40.0), ("unreliable", "population"): (1, None), ("covariate", "flood_risk_ord"): (8, None),
                     ("covariate", "high_hazard"): (7, None), ("zone", "X"): (2, None), **{("zone", z): (1, None) for z in "ABCDE"}}
    shares = {r["item"]: r["share"] for r in run_report(wide).collect() if r["section"] == "match"}
    assert shares["exact"] == pytest.approx(2 / 9)


def test_csv_keeps_every_text(spark, scratch):
    """Texts full of separators, made up for the test."""
    texts = ['a,b', '"quoted" \\" text', " outer space\t", "two\nlines\r\nand\rmore", "007", "\\", "é|;'"]
    rows = [(t, {"b": 2, "a": 2, "c": 9}, 0.1 + i, None) for i, t in enumerate(texts)] + [(None, None, None, 5), ("", {}, 1e-9, 5)]
    df = spark.createDataFrame(rows, "name string, counts map<string,bigint>, x double, n int")
    csv_tables.write_csv(df, f"{scratch}/t")
    back = csv_tables.read_typed_csv(spark, f"{scratch}/t", df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, [*df.filter("name <> ''").collect(), *spark.createDataFrame([rows[-2], (None, *rows[-1][1:])], df.schema).collect()]))
    assert csv_tables.read_csv(spark, f"{scratch}/t").filter("name = '007'").first()["counts"] == '{"c":9,"a":2,"b":2}'
    with pytest.raises(ValueError, match="rate_center"):
        csv_tables.read_resolved(spark, f"{scratch}/t")


def test_csv_files_have_bounded_rows(spark, scratch):
    """A partition with more rows than one file takes is written as several files, so that no task reads them all."""
    n = csv_tables.ROWS_PER_FILE + 1
    csv_tables.write_csv(spark.range(n).coalesce(1), f"{scratch}/many")
    rows = csv_tables.read_csv(spark, f"{scratch}/many").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in rows) == [1, n - 1]


def listings(spark, rows):
    """Listings given as (row_id, clli, npa_nxx, ocn, company, day)."""
    full = [(i, "Q1", c, n, o, name, dt.datetime(2026, 1, day)) for i, c, n, o, name, day in rows]
    return spark.createDataFrame(full, "row_id long, clli_query string, clli string, npa_nxx string, ocn string, company string, scraped_at timestamp")


def test_carriers_and_prefixes(spark):
    rows = listings(spark, [(1, "A", "214-200", "11", "Old name", 1), (2, "A", " 214-200 ", "11 ", "New name", 2), (3, "A", "214-200-0XXX", "11", "Old name", 1),
                            (4, "A", "214-300", "22", "Other", 1), (5, "B", "214-300", "11", "Old name", 3), (6, "A", "none", "33", "Bad", 1),
                            (7, "A", "214-400", " ", "Blank", 1), (8, "C", "214-500", "11", "Unresolved", 9)])
    resolved = spark.createDataFrame([("Q1", "A", "TX", "PLANO"), ("Q1", "B", "TX", "WACO"), ("Q1", "C", None, "X")], "clli_query string, clli string, state string, rate_center string")
    kept = carriers.resolved_listings(rows, resolved)
    found = {(r["rate_center"], r["ocn"]): (r["company"], r["prefixes"], r["n_clli"], round(r["share"], 3)) for r in carriers.locality_carriers(kept).collect()}
    assert found == {("PLANO", "11"): ("Old name", 2, 1, 0.667), ("PLANO", "22"): ("Other", 1, 1, 0.333), ("WACO", "11"): ("Old name", 1, 1, 1.0)}
    points = spark.createDataFrame([("TX", "WACO", 31.5, -97.1, "4876000")], "state string, rate_center string, lat double, lon double, geoid string")
    prefixes = {r["npa_nxx"]: tuple(r)[1:] for r in carriers.prefix_directory(kept, points).collect()}
    assert prefixes == {"214-200": ("A", "11 ", "New name", "TX", "PLANO", None, None, None, 1), "214-200-0XXX": ("A", "11", "Old name", "TX", "PLANO", None, None, None, 1),
                        "214-300": ("B", "11", "Old name", "TX", "WACO", 31.5, -97.1, "4876000", 2), "214-400": ("A", " ", "Blank", "TX", "PLANO", None, None, None, 1)}


def test_places_over_their_spellings(spark):
    key = "state string, rate_center string, "
    geocoded = spark.createDataFrame([("TX", "FT WORTH", "48270", "Fort Worth", 32.7, -97.3), ("TX", "ft worth", "48270", "Fort Worth", 32.7, -97.3),
                                      ("TX", "NOWHERE", None, None, None, None)], key + "geoid string, place_name string, lat double, lon double")
    resolved = spark.createDataFrame([("TX", "FT WORTH", "A"), ("TX", "ft worth", "A"), ("TX", "ft worth", "B"), ("TX", "NOWHERE", "C")], key + "clli string")
    dates = spark.createDataFrame([("TX", "FT WORTH"), ("TX", "FT WORTH"), ("TX", "ft worth"), ("TX", "Ft Worth")], key[:-2])
    people = geocoded.selectExpr("geoid", "IF(geoid IS NULL, NULL, 900.0D) AS place_population")
    assert [tuple(r) for r in carriers.place_rollup(geocoded, resolved, dates, people).collect()] == [
        ("48270", "TX", "Fort Worth", 32.7, -97.3, ["FT WORTH", "ft worth"], 2, 3, 900.0)]


def test_refreshed_table_equals_a_full_run(spark, sf0001, scratch):
    """Refreshed after a second scrape, the stored localities are those of one run over all listings."""
    refreshed = jobs.refresh_changed_localities(spark, sf0001, f"{scratch}/two").drop("run")
    whole = jobs.stored_localities(spark, sf0001, f"{scratch}/one")
    whole.refresh(spark.read.parquet(f"{sf0001}/prefix_rows.parquet"))
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, whole.table().select(*refreshed.columns).collect()))
