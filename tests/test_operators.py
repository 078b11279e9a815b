"""Edge cases of the operators, on small frames built here with hand-derived answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import expand_abbrev, flood_rank, normalize_place, state_fips
from ratewise.functions.fuzzy import weighted_ratio
from ratewise.operators import covariates as cov
from ratewise.operators import geocode as geo
from ratewise.operators import gazetteer as gz
from ratewise.operators import relational as rel
from ratewise.operators import resolve as res
from ratewise.operators import survey as sv

PREFIX_SCHEMA = "row_id long, clli_query string, clli string, npa_nxx string, state string, rate_center string"


def _votes(spark, rows, clli="DLLSTXAA"):
    """Listing rows (name, state[, npa]) for one code, numbered in order."""
    data = []
    for i, r in enumerate(rows):
        name, state = r[0], r[1]
        npa = r[2] if len(r) > 2 else "214-200"
        data.append((i, clli, clli, npa, state, name))
    return spark.createDataFrame(data, PREFIX_SCHEMA)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_state_filtered_majority(spark):
    rows = [("ALPHA", "TX")] * 2 + [("BETA", "TX")] + [("GAMMA", "OK")] * 5
    r = _one(res.resolve_rate_centers(_votes(spark, rows)))
    assert (r.rate_center, r.resolution_method, r.confidence, r.n_prefixes) == ("ALPHA", "state_filtered", 0.667, 3)
    assert dict(r.rate_center_fd) == {"ALPHA": 2, "BETA": 1}


def test_majority_when_no_row_in_code_state(spark):
    rows = [("GAMMA", "OK")] * 2 + [("BETA", "OK")]
    r = _one(res.resolve_rate_centers(_votes(spark, rows)))
    assert (r.rate_center, r.resolution_method, r.state) == ("GAMMA", "majority", "TX")


def test_place_prefix_tie_break(spark):
    r = _one(res.resolve_rate_centers(_votes(spark, [("DLLSNORTH", "TX"), ("BETA", "TX")])))
    assert (r.rate_center, r.resolution_method, r.confidence) == ("DLLSNORTH", "place_prefix", 0.5)


def test_lowest_npa_tie_break(spark):
    rows = [("ALPHA", "TX", "214-200-0XXX"), ("BETA", "TX", "214-200")]
    r = _one(res.resolve_rate_centers(_votes(spark, rows)))
    assert (r.rate_center, r.resolution_method) == ("BETA", "lowest_npa")


def test_placeholders_never_vote(spark):
    # Padded, tabbed and lower-case placeholders, plus a null name.
    rows = [("XXXXXXXXXX", "TX"), (" n/a\t", "TX"), ("na", "TX"), ("", "TX"), (None, "TX"), (" ALPHA ", "tx")]
    r = _one(res.resolve_rate_centers(_votes(spark, rows)))
    assert (r.rate_center, r.n_prefixes, r.resolution_method) == ("ALPHA", 1, "state_filtered")


def test_votes_rank_and_share(spark):
    rows = [("A", "TX")] * 2 + [("B", "TX")] * 2 + [("C", "TX")]
    got = {r.rate_center: (r.votes, r.rank, r.share) for r in res.rate_center_votes(_votes(spark, rows)).collect()}
    assert got == {"A": (2, 1, 0.4), "B": (2, 1, 0.4), "C": (1, 3, 0.2)}


def test_resolution_survives_repartitioning(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    a = res.resolve_rate_centers(rows)
    b = res.resolve_rate_centers(rows.repartition(7, "row_id"))
    cols = ["clli_query", "clli", "rate_center", "resolution_method", "confidence", "n_prefixes"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()


def test_candidate_tables_merge_like_their_union(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    one = res.candidate_votes(rows.filter("row_id % 3 = 0"))
    two = res.candidate_votes(rows.filter("row_id % 3 <> 0"))
    merged = res.resolve_candidates(res.merge_candidates(one, two))
    whole = res.resolve_rate_centers(rows)
    cols = ["clli_query", "clli", "rate_center", "resolution_method", "confidence", "n_prefixes"]
    assert merged.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert merged.count() == whole.count()


@pytest.mark.parametrize("name, key", [
    ("St. Louis city", "ST LOUIS"),
    ("Kansas City city", "KANSAS"),
    ("O'Fallon city", "OFALLON"),
    ("Coeur d`Alene town", "COEUR DALENE"),
])
def test_normalize_place(spark, name, key):
    assert spark.range(1).select(normalize_place(F.lit(name))).first()[0] == key


@pytest.mark.parametrize("name, expanded", [
    ("WALNUT SPG", "WALNUT SPRINGS"),
    ("SULPHURSPG", "SULPHUR SPRINGS"),
    ("WILLSPOINT", "WILLS POINT"),
    ("BIRTHRIGHT", "BIRTHRIGHT"),
    ("FT WORTH", "FORT WORTH"),
])
def test_expand_abbreviations(spark, name, expanded):
    assert spark.range(1).select(expand_abbrev(normalize_place(F.lit(name)))).first()[0] == expanded


def _gazetteer(spark):
    places = spark.createDataFrame([
        ("4827000", "Fort Worth city", "TX", 32.75, -97.33, 900e6, 2025),
        ("4824000", "El Paso city", "TX", 31.76, -106.49, 660e6, 2025),
        ("4899999", "Fort Worth CDP", "TX", 1.0, 1.0, 1.0, 2025),
        ("4811111", "Dallas city", "TX", None, -96.8, 1.0, 2025),
    ], "geoid string, name string, usps string, intptlat double, intptlong double, aland double, year int")
    return gz.prepare_gazetteer(places)


def test_exact_cascade_methods(spark):
    centers = spark.createDataFrame(
        [("TX", "FT WORTH"), ("TX", "ELPASO"), ("TX", "DFW ARPT"), ("TX", None), ("WY", "CODY"), ("TX", "DALLAS"),
         ("TX", "EL PASO")],
        "state string, rate_center string")
    got = {(r.rate_center): (r.geo_match_method, r.geoid, r.geo_match_score)
           for r in geo.geocode_exact(centers, _gazetteer(spark)).collect()}
    assert got["FT WORTH"] == ("expanded", "4827000", 100.0)
    assert got["ELPASO"] == ("expanded_nospace", "4824000", 100.0)
    assert got["EL PASO"] == ("exact", "4824000", 100.0)
    assert got["DFW ARPT"][0] == "non_place"
    assert got[None][0] == "no_rate_center"
    assert got["CODY"][0] == "no_state_candidates"
    assert got["DALLAS"] == ("needs_fuzzy", None, None)


def test_fuzzy_match_threshold(spark):
    centers = spark.createDataFrame([("TX", "FORT WORHT"), ("TX", "ZZQ")], "state string, rate_center string")
    got = {r.rate_center: r for r in geo.geocode(centers, _gazetteer(spark)).collect()}
    assert got["FORT WORHT"].geo_match_method == "fuzzy"
    assert got["FORT WORHT"].geoid == "4827000"
    assert got["ZZQ"].geo_match_method == "unmatched"
    assert got["ZZQ"].geoid is None and got["ZZQ"].geo_match_candidate is not None


def test_weighted_ratio_known_values():
    assert weighted_ratio("FORT WORTH", "FORT WORTH") == 100
    assert weighted_ratio("", "ABC") == 0
    assert 0 < weighted_ratio("FORT WORHT", "FORT WORTH") < 100


def test_flood_rank(spark):
    zones = [("VE", None), ("ae", None), ("D", None), ("X", "0.2 PCT ANNUAL CHANCE"), ("X", None),
             ("OPEN WATER", None), (None, None)]
    df = spark.createDataFrame(zones, "z string, s string")
    assert [r[0] for r in df.select(flood_rank("z", "s")).collect()] == [5, 4, 2, 1, 0, 3, 0]


def test_state_codes(spark):
    df = spark.createDataFrame([(" tx\t",), ("PR",), ("ZZ",), (None,)], "s string")
    assert [r[0] for r in df.select(state_fips("s")).collect()] == ["48", "72", None, None]


def test_moe_ratio(spark):
    df = spark.createDataFrame([(200.0, 70.0), (0.0, 5.0), (100.0, None)], "e double, m double")
    assert [r[0] for r in df.select(sv.moe_ratio("e", "m")).collect()] == [0.35, None, None]


def test_trailing_precip_crosses_year(spark):
    days = [(40.0, -100.0, dt.date(2023, 12, 30) + dt.timedelta(days=i), 1.0) for i in range(5)]
    daily = spark.createDataFrame(days, "lat double, lon double, day date, prcp double")
    dated = spark.createDataFrame([(1, 40.0, -100.0, dt.date(2024, 1, 2))],
                                  "entry_id long, lat double, lon double, job_day date")
    a = _one(cov.trailing_precip(dated, daily, lag=3))
    b = _one(cov.trailing_precip(dated, daily, lag=3, same_year_only=True))
    assert (a.precip_jobday_mm, a.precip_3d_sum_mm) == (1.0, 4.0)
    assert b.precip_3d_sum_mm == 2.0


def test_representatives_first_non_null_and_whole_row(spark):
    wide = spark.createDataFrame(
        [("Q1", "C1", "TX", "A", 0.9, 3, None), ("Q2", "C2", "TX", "A", 0.5, 9, 32.0)],
        "clli_query string, clli string, state string, rate_center string, confidence double, "
        "n_prefixes long, lat double")
    mixed = _one(rel.representatives(wide, ["confidence", "lat", "clli"]))
    whole = _one(rel.representative_rows(wide, ["confidence", "lat", "clli"]))
    assert (mixed.confidence, mixed.lat, mixed.clli) == (0.9, 32.0, "C1")
    assert (whole.confidence, whole.lat, whole.clli) == (0.9, None, "C1")


def test_job_date_fanout_once_per_locality(spark):
    wide = spark.createDataFrame(
        [("Q1", "C1", "TX", "A", 1.0), ("Q2", "C2", "TX", "A", 1.0), ("Q3", "C3", "TX", "B", None)],
        "clli_query string, clli string, state string, rate_center string, lat double")
    dates = spark.createDataFrame([("TX", "A", "2024-01-01"), ("TX", "A", "2024-02-01"), ("TX", "B", "2024-01-01")],
                                  "state string, rate_center string, job_date string")
    out = sorted((r.clli_query, r.job_date or "") for r in rel.job_date_fanout(wide, dates).collect())
    assert out == [("Q1", "2024-01-01"), ("Q1", "2024-02-01"), ("Q2", ""), ("Q3", "")]


def test_clli_resolution_keeps_misses_by_query(spark):
    resolved = spark.createDataFrame(
        [("Q2", "C1", "TX", "A"), ("Q1", "C1", "TX", "B"), ("Q3", None, None, None), ("Q4", None, None, None)],
        "clli_query string, clli string, state string, rate_center string"
    ).withColumn("rate_center_fd", F.lit(None).cast("map<string,bigint>")).withColumn(
        "resolution_method", F.lit("x")).withColumn("confidence", F.lit(1.0)).withColumn("n_prefixes", F.lit(1))
    out = sorted((r.clli or "", r.clli_query) for r in rel.clli_resolution(resolved).collect())
    assert out == [("", "Q3"), ("", "Q4"), ("C1", "Q1")]


def test_vintage_choice(spark):
    places = spark.createDataFrame([("1", 2023), ("1", 2025), ("2", 2025), ("3", 2018)], "geoid string, year int")
    assert sorted(r.geoid for r in gz.select_vintage(places, 2025).collect()) == ["1", "2"]
    assert [r.year for r in gz.select_vintage(places, 2024).collect()] == [2023]
    assert sorted(r.year for r in gz.newest_vintage(places).collect()) == [2025, 2025]
    with pytest.raises(Exception, match="no gazetteer vintage"):
        gz.select_vintage(places.filter("year = 2018"), 2025).collect()


def test_approximate_distinct_counts_within_bound(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    got = {r.code_state: r for r in res.codes_per_state_approx(rows).collect()}
    listed = rows.filter(F.col("clli").isNotNull()).withColumn(
        "cs", F.when(F.length("clli") >= 6, F.upper(F.substring("clli", 5, 2))))
    exact = {r.cs: r for r in listed.groupBy("cs").agg(
        F.count_distinct("clli").alias("c"), F.count_distinct("clli_query").alias("q"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k].approx_clli - e.c) <= 0.05 * e.c
        assert abs(got[k].approx_queries - e.q) <= 0.05 * e.q
        assert got[k].rows == e.n


def test_approximate_median_rank_bound(spark, sf0001):
    clean = sv.clean_survey_measures(sv.parse_survey_responses(
        spark.read.parquet(f"{sf0001}/survey_responses.parquet")))
    values: dict[tuple, list[float]] = {}
    for r in clean.filter(F.col("estimate").isNotNull()).select("tier", "measure", "estimate").collect():
        values.setdefault((r.tier, r.measure), []).append(r.estimate)
    for r in sv.measure_median_approx(clean).collect():
        vals = sorted(values.get((r.tier, r.measure), []))
        assert r.filled == len(vals)
        if not vals:
            assert r.approx_median is None
            continue
        ideal = -(-len(vals) // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        assert ranks and min(abs(k - ideal) for k in ranks) <= 0.01 * len(vals)


def test_code_list_file_keeps_first_line_order(spark, scratch):
    from ratewise.operators.pages import dry_run, read_target_file
    # Invented code list: comments, blanks, padding, repeats and mixed case.
    lines = ["# codes", "", " dllstxaa ", "FTWOTXBB\r", "dllstxaa", "\t#x", "ELPSTXCC"] * 1
    lines += [f"C{i:07d}" for i in range(5000)] + ["ftwotxbb", "ZZZZTXZZ"]
    path = f"{scratch}/codes.txt"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits of one file
    try:
        codes = read_target_file(spark, path)
        assert codes.count() == 5004
        first = [r.code for r in dry_run(codes, 5, "first_seen").collect()]
        last = codes.orderBy(F.desc("first_seen")).first().code
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert first == ["DLLSTXAA", "FTWOTXBB", "ELPSTXCC", "C0000000", "C0000001"]
    assert last == "ZZZZTXZZ"


def test_resolution_drift_flags_stale_votes(spark):
    # Made-up scrapes: code A re-scraped with a new winner, code B re-scraped unchanged.
    rows = spark.createDataFrame([
        (1, "DLLSTXAA", "DLLSTXAA", "214-200", "TX", "OLD", "2026-01-01 00:00:00"),
        (2, "DLLSTXAA", "DLLSTXAA", "214-201", "TX", "OLD", "2026-01-01 00:00:00"),
        (3, "DLLSTXAA", "DLLSTXAA", "214-202", "TX", "NEW", "2026-03-01 00:00:00"),
        (4, "PLNOTXBB", "PLNOTXBB", "972-200", "TX", "PLANO", "2026-01-01 00:00:00"),
        (5, "PLNOTXBB", "PLNOTXBB", "972-200", "TX", "PLANO", "2026-02-01 00:00:00"),
    ], "row_id long, clli_query string, clli string, npa_nxx string, state string, rate_center string, "
       "scraped_at string").withColumn("scraped_at", F.to_timestamp("scraped_at"))
    got = [(r.clli_query, r.all_rate_center, r.latest_rate_center) for r in res.resolution_drift(rows).collect()]
    assert got == [("DLLSTXAA", "OLD", "NEW")]


def test_job_date_csv_requires_columns_and_parses_strictly(spark, scratch):
    from ratewise.sources.job_dates import read_job_dates_csv, scan_job_dates
    good, bad = f"{scratch}/jobs.csv", f"{scratch}/nojobs.csv"
    with open(good, "w") as f:
        f.write("state,rate_center,job_date\ntx,DALLAS,2024-02-29\nTX,DALLAS,2023-02-29\nTX,PLANO,2024-6-2\nTX,PLANO,2024-06-02\n")
    with open(bad, "w") as f:
        f.write("state,rate_center\nTX,DALLAS\n")
    rows = scan_job_dates(read_job_dates_csv(spark, good)).orderBy("job_date").collect()
    assert [r.state for r in rows] == ["TX"] * 4
    assert [str(r.job_day) if r.job_day else None for r in rows] == [None, "2024-02-29", "2024-06-02", None]
    assert len({r.entry_id for r in rows}) == 4
    with pytest.raises(ValueError, match="job_date"):
        read_job_dates_csv(spark, bad)


def test_pools_are_resolved_without_windows(spark, sf001):
    """One aggregation by pair is enough; windows would sort the votes of all pairs several times."""
    resolved = res.resolve_rate_centers(spark.read.parquet(f"{sf001}/prefix_rows.parquet"))
    assert "Window" not in resolved._jdf.queryExecution().optimizedPlan().toString()
