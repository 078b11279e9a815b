"""Incremental runs and sources: streams, lookup tables, gazetteer files, the split job."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from ratewise.operators import lookups
from ratewise.operators.pages import resolve_pages
from ratewise.operators.resolve import candidate_votes, resolve_rate_centers
from ratewise.plans import pipeline
from ratewise.sources.gazetteer_files import read_gazetteer_files, typed_gazetteer
from ratewise.operators.pages import latest_usable_pages
from ratewise.sources.html_rows import parse_pages
from ratewise.streaming.resolution import raw_rows, resolved_pages, resolved_prefixes, start_page_resolution, start_prefix_resolution, store_pages, store_votes

RESOLVED = ["clli_query", "clli", "state", "rate_center", "resolution_method", "confidence", "n_prefixes"]


def _same(a, b, cols):
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def _fd(df):
    return {(r.clli_query, r.clli): dict(r.rate_center_fd or {}) for r in df.collect()}


def test_prefix_stream_with_restart_equals_batch(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # Later scrapes land first: the first files hold the newest rows.
    first = rows.filter(F.col("scraped_at") >= "2026-04-01")
    rest = rows.filter(F.col("scraped_at") < "2026-04-01")
    first.repartition(3, "row_id").write.parquet(f"{src}/part=1")
    start_prefix_resolution(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    partial = resolved_prefixes(spark, out)
    _same(partial, resolve_rate_centers(first), RESOLVED)
    # The job stops; more files land; a restart picks up only the new files.
    rest.repartition(2, "row_id").write.parquet(f"{src}/part=2")
    start_prefix_resolution(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got, want = resolved_prefixes(spark, out), resolve_rate_centers(rows)
    _same(got, want, RESOLVED)
    assert _fd(got) == _fd(want)
    # A rerun with nothing new changes nothing.
    start_prefix_resolution(spark, src, out, ck).awaitTermination()
    _same(resolved_prefixes(spark, out), want, RESOLVED)


def test_page_stream_late_pages_equal_batch(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/result_pages.parquet")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # Newest fetches arrive first, older ones after them.
    newest = pages.filter(F.col("page_id") % 2 == 0)
    older = pages.filter(F.col("page_id") % 2 == 1)
    newest.write.parquet(f"{src}/landed=1")
    older.repartition(3).write.parquet(f"{src}/landed=2")
    start_page_resolution(spark, src, out, ck, max_files_per_trigger=1, keep_raw=True).awaitTermination()
    _same(resolved_pages(spark, out), resolve_pages(pages), RESOLVED)
    # Raw rows hold every row of each query's final page (and of pages it replaced).
    kept = raw_rows(spark, out).select("page_id", "row_no")
    final = parse_pages(latest_usable_pages(pages)).select("page_id", "row_no")
    assert final.exceptAll(kept).count() == 0


def test_lookup_table_appends_only_unseen_keys(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/point_responses.parquet")
    cut = log.agg(F.percentile_approx(F.col("fetched_at").cast("long"), 0.5)).first()[0]
    early = log.filter(F.col("fetched_at").cast("long") <= cut)
    late = log.filter(F.col("fetched_at").cast("long") > cut)
    table = lookups.first_answers(early)
    table = table.unionByName(lookups.append_unseen(table, late))
    _same(table, lookups.first_answers(log), lookups.LOOKUP_COLUMNS)
    cleared = lookups.clear_error_entries(table)
    cleared = cleared.unionByName(lookups.append_unseen(cleared, log.filter(F.col("error").isNull())))
    _same(cleared, lookups.first_answers(log, clear_errors=True), lookups.LOOKUP_COLUMNS)


def test_lookup_keeps_first_failure(spark):
    log = spark.createDataFrame([
        (1, "flood", "1,1", "2026-01-01 00:00:00", None, "boom"),
        (2, "flood", "1,1", "2026-01-02 00:00:00", "{}", None),
        (3, "flood", "2,2", "2026-01-01 00:00:00", "{}", None),
    ], "response_id long, source string, request_key string, fetched_at string, body string, error string"
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    kept = {r.request_key: (r.response_id, r.ok) for r in lookups.first_answers(log).collect()}
    cleared = {r.request_key: (r.response_id, r.ok) for r in lookups.first_answers(log, True).collect()}
    assert kept == {"1,1": (1, False), "2,2": (3, True)}
    assert cleared == {"1,1": (2, True), "2,2": (3, True)}


def _zip(path, member, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, text.encode("latin-1"))
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_gazetteer_files_pipe_and_tab(spark, scratch):
    folder = f"{scratch}/gaz"
    os.makedirs(folder)
    # Invented places; one name has an accented letter, one id a leading zero.
    _zip(f"{folder}/2025_places.zip", "a.txt",
         " GEOID|USPS|NAME|ALAND|INTPTLAT|INTPTLONG \n0100124|AL|Abbeville city|40.5|31.5|-85.2\n")
    _zip(f"{folder}/2023_places.zip", "b.txt",
         "usps\tgeoid\tname\taland\tintptlat\tintptlong\nPR\t7200001\tAñasco\tx\t18.2\t-67.1\n")
    got = {r.geoid: r for r in typed_gazetteer(read_gazetteer_files(spark, folder)).collect()}
    assert got["0100124"].name == "Abbeville city" and got["0100124"].year == 2025
    assert got["0100124"].intptlong == -85.2
    assert got["7200001"].name == "Añasco" and got["7200001"].aland is None and got["7200001"].year == 2023


def test_relational_split_writes_each_table(spark, sf0001, scratch):
    counts = {r.name: r.rows for r in pipeline.relational_split(spark, sf0001, f"{scratch}/t", "clli_").collect()}
    assert set(counts) == {"clli_rate_center", "clli_clli_resolution", "clli_enrich_gazetteer",
                           "clli_enrich_soil", "clli_enrich_weather", "clli_enrich_county"}
    for name, n in counts.items():
        assert spark.read.parquet(f"{scratch}/t/{name}").count() == n
    centers = spark.read.parquet(f"{scratch}/t/clli_rate_center")
    assert centers.select("state", "rate_center").distinct().count() == counts["clli_rate_center"]
    # A second run overwrites the outputs instead of adding to them.
    again = {r.name: r.rows for r in pipeline.relational_split(spark, sf0001, f"{scratch}/t", "clli_").collect()}
    assert again == counts


def test_reprocess_overwrites_and_reports(spark, sf0001, scratch):
    first = pipeline.reprocess(spark, sf0001, f"{scratch}/resolved").first()
    again = pipeline.reprocess(spark, sf0001, f"{scratch}/resolved").first()
    written = spark.read.parquet(f"{scratch}/resolved")
    assert first.output_rows == again.output_rows == written.count()
    assert first.low_confidence_rows == written.filter("confidence < 0.5").count()


def test_csv_tables_round_trip(spark, sf0001, scratch):
    from ratewise.sources import csv_tables
    resolved = resolve_rate_centers(spark.read.parquet(f"{sf0001}/prefix_rows.parquet"))
    resolved.withColumn("rate_center_fd", F.to_json("rate_center_fd")).write.option("header", True) \
        .option("escape", '"').csv(f"{scratch}/resolved_csv")
    back = csv_tables.read_resolved(spark, f"{scratch}/resolved_csv")
    # CSV cannot tell an empty string from a missing value: both read back as null.
    resolved = resolved.withColumn("clli", F.when(F.col("clli") != "", F.col("clli")))
    _same(back, resolved, RESOLVED)
    assert _fd(back) == _fd(resolved)
    raw = spark.read.parquet(f"{sf0001}/prefix_rows.parquet").drop("row_id", "scraped_at")
    raw.write.option("header", True).option("escape", '"').csv(f"{scratch}/raw_csv")
    rows = csv_tables.read_raw_prefixes(spark, f"{scratch}/raw_csv")
    got = resolve_rate_centers(rows, order_col="row_pos")
    nulled = spark.read.parquet(f"{sf0001}/prefix_rows.parquet").select(
        "row_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    _same(got, resolve_rate_centers(nulled), RESOLVED)


def test_layered_enrichment_with_chosen_measures(spark, sf0001, scratch):
    wide = pipeline.layered_enrichment(spark, sf0001, out_dir=f"{scratch}/out", covariates=False,
                                       split=False, measures=["housing", "population"])
    for col in ("median_home_value", "median_gross_rent_moe_ratio", "geo_level", "county_geoid"):
        assert col in wide.columns
    assert "pct_broadband" not in wide.columns
    resolved = spark.read.parquet(f"{scratch}/out/resolved")
    assert wide.count() == resolved.count()


def test_replayed_batch_overwrites_its_own_votes(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    first, whole = candidate_votes(rows.filter("row_id % 2 = 0")), candidate_votes(rows)
    store_votes(scratch)(first, 0)
    store_votes(scratch)(whole, 1)
    store_votes(scratch)(whole, 1)  # the same batch delivered again after a failure
    _same(resolved_prefixes(spark, scratch), resolve_rate_centers(rows), RESOLVED)


def test_a_batch_writes_only_what_it_changes(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    one = rows.filter(F.col("clli_query") == rows.agg(F.min("clli_query")).first()[0])
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    rows.write.parquet(f"{src}/part=1")
    start_prefix_resolution(spark, src, out, ck).awaitTermination()
    before = spark.read.parquet(f"{out}/votes").count()
    one.write.parquet(f"{src}/part=2")
    start_prefix_resolution(spark, src, out, ck).awaitTermination()
    assert before == candidate_votes(rows).count()
    assert spark.read.parquet(f"{out}/votes").count() - before == candidate_votes(one).count()
    _same(resolved_prefixes(spark, out), resolve_rate_centers(rows.unionByName(one)), RESOLVED)


def test_page_batches_survive_replay_and_restart(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/result_pages.parquet")
    first, second = pages.filter("page_id % 2 = 0"), pages.filter("page_id % 2 = 1")
    store_pages(scratch)(first, 0)
    again = store_pages(scratch)  # a new process after a stop
    again(second, 1)
    again(second, 1)
    again(second.limit(0), 2)
    found, want = resolved_pages(spark, scratch), resolve_pages(pages)
    assert found.columns == want.columns
    _same(found, want, RESOLVED)


def test_plain_gazetteer_text_with_sniffed_delimiter(spark, scratch):
    from ratewise.sources.gazetteer_files import read_gazetteer_text, typed_gazetteer
    # Invented places; Latin-1 bytes for the accented name.
    path = f"{scratch}/gaz.txt"
    with open(path, "wb") as f:
        f.write("GEOID\tUSPS\tNAME\tALAND\tINTPTLAT\tINTPTLONG \n0100124\tAL\tAbbeville city\t40.5\t31.5\t-85.2\n"
                "7200001\tPR\tAñasco\t\t18.2\t-67.1\n".encode("latin-1"))
    got = {r.geoid: r for r in typed_gazetteer(read_gazetteer_text(spark, path)).collect()}
    assert got["0100124"].intptlong == -85.2 and got["0100124"].aland == 40.5
    assert got["7200001"].name == "Añasco" and got["7200001"].aland is None
