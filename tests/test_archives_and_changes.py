"""Landed archives, gazetteer upgrades, changed resolutions and soil components."""

from __future__ import annotations

import io
import zipfile

from ratewise.operators import covariates, geocode, resolve
from ratewise.operators.gazetteer import prepare_gazetteer
from ratewise.plans import jobs
from ratewise.sources.gazetteer_files import latest_archives, parse_archives, typed_gazetteer

COLUMNS = ["geoid", "usps", "name", "aland", "awater", "intptlat", "intptlong", "year"]


def _zip(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("places.txt", text.encode("latin-1"))
    return out.getvalue()


def test_landed_archives_hold_the_places(spark, sf001):
    """Two of the landed vintages are the rows of the places table."""
    places = spark.read.parquet(f"{sf001}/places.parquet").select(*COLUMNS)
    scanned = jobs.gazetteer_file_scan(spark, sf001).select(*COLUMNS).filter("year != 2024")
    assert scanned.exceptAll(places).count() == places.exceptAll(scanned).count() == 0


def test_latest_complete_archive_of_each_path(spark):
    """The newest landing is cut short on purpose."""
    head = "USPS|GEOID|NAME |ALAND|AWATER|INTPTLAT|INTPTLONG\n"
    old, good = _zip(head + "TX|0100001|Old|1|0|30|-97\n"), _zip(head + "TX|0100001|Ca\xf1on|1|0|30|-97\n")
    frame = spark.createDataFrame([(1, "a_2024.zip", 2024, "2026-01-01", old), (2, "a_2024.zip", 2024, "2026-01-02", good),
                                   (3, "a_2024.zip", 2024, "2026-01-03", good[:-30])],
                                  "archive_id long, path string, year int, fetched_at string, content binary")
    rows = typed_gazetteer(parse_archives(latest_archives(frame))).collect()
    assert [(r["geoid"], r["name"], r["intptlat"], r["year"]) for r in rows] == [("0100001", "Ca\xf1on", 30.0, 2024)]


def test_place_lines_are_split_at_delimiters_alone(spark):
    """Made-up lines with quote signs, separators at the end, missing fields and other columns first."""
    text = 'X\t NAME\tgeoid \tALAND\tusps\r\nx\t"Quo\t0100001\t1.5\tTX\t\t\r\n\r\ny\tO\'Fallon "old" city\t0100002\tn/a\r\nz\t \t0100003\t7\tTX'
    files = spark.createDataFrame([("2024_places.zip", _zip(text)), ("2023_places.zip", _zip(""))], "path string, content binary")
    rows = typed_gazetteer(parse_archives(files)).select("geoid", "name", "usps", "aland", "intptlat", "year").orderBy("geoid").collect()
    assert [tuple(r) for r in rows] == [("0100001", '"Quo', "TX", 1.5, None, 2024), ("0100002", 'O\'Fallon "old" city', None, None, None, 2024),
                                        ("0100003", None, "TX", 7.0, None, 2024)]


def test_geocodes_that_an_upgrade_changes(spark):
    def gazetteer(rows):
        return prepare_gazetteer(spark.createDataFrame([(*r, 1.0, 2025) for r in rows],
                                                       "geoid string, usps string, name string, intptlat double, intptlong double, aland double, year int"))
    old = gazetteer([("1", "TX", "Same city", 30.0, -97.0), ("2", "TX", "Moved city", 31.0, -97.0), ("3", "TX", "Gone city", 32.0, -97.0)])
    new = gazetteer([("1", "TX", "Same town", 30.0, -97.0), ("2", "TX", "Moved city", 31.5, -97.0)])
    centers = spark.createDataFrame([("TX", "SAME"), ("TX", "MOVED"), ("TX", "GONE")], "state string, rate_center string")
    found = {r["rate_center"]: r for r in geocode.geocode_changes(centers, old, new).collect()}
    assert set(found) == {"MOVED", "GONE"}
    assert (found["MOVED"]["old_lat"], found["MOVED"]["new_lat"]) == (31.0, 31.5)
    assert (found["GONE"]["old_method"], found["GONE"]["new_method"], found["GONE"]["new_geoid"]) == ("exact", "needs_fuzzy", None)


def test_resolutions_that_changed_between_two_times(spark):
    """A pair moves from ALPHA to BETA, one keeps its winner with less confidence, one stays, one is new."""
    def row(clli, center, day):
        return ("AAAATX01", clli, "TX", center, "214-200", f"2026-0{day}-01 00:00:00")
    rows = [row("MOVETX01", "ALPHA", 1), *[row("MOVETX01", "BETA", 5)] * 2, *[row("WEAKTX01", "ALPHA", 2)] * 2, row("WEAKTX01", "BETA", 6),
            row("SAMETX01", "ALPHA", 1), row("SAMETX01", "ALPHA", 5), row("LATETX01", "ALPHA", 5)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "row_id long, clli_query string, clli string, state string, rate_center string, npa_nxx string, scraped_at string").selectExpr(
        "* except (scraped_at)", "timestamp(scraped_at) AS scraped_at")
    found = {r["clli"]: r for r in resolve.resolution_changes(frame, "2026-04-01", "2026-07-01").collect()}
    assert set(found) == {"MOVETX01", "WEAKTX01"}
    assert found["MOVETX01"]["winner_changed"] and found["MOVETX01"]["confidence_after"] == 0.667
    assert not found["WEAKTX01"]["winner_changed"] and found["WEAKTX01"]["n_prefixes_after"] == 3


def test_soil_of_the_components_of_a_map_unit(spark):
    sampled = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None), ("d", "9")], "rate_center string, mukey string")
    components = spark.createDataFrame([(5, "1", 40.0, "Well", None), (4, "1", 40.0, "Poor", 10.0), (3, "1", 20.0, None, 40.0), (6, "2", None, "Well", 5.0)],
                                       "cokey long, mukey string, comppct_r double, drainagecl string, wtdepannmin double")
    found = {r["rate_center"]: tuple(r)[2:] for r in covariates.soil_component_attributes(sampled, components).collect()}
    # (40 * 10 + 20 * 40) / 60 = 20
    assert found == {"a": (3, "Poor", 10.0, 20.0), "b": (1, "Well", 5.0, None), "c": (None,) * 4, "d": (None,) * 4}
