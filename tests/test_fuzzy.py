"""Fuzzy geocoding against a brute-force scan of every in-state candidate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratewise.functions import fuzzy
from ratewise.functions.fuzzy import weighted_ratio, weighted_ratio_bound
from ratewise.operators import geocode as geo
from ratewise.operators import gazetteer as gz
from ratewise.operators.resolve import resolve_rate_centers


def _rnd1(x: float) -> float:
    """One decimal, halves to even on the scaled binary value."""
    return float(np.rint(x * 10.0) / 10.0)


def test_fuzzy_matches_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    centers = resolve_rate_centers(rows).select("state", "rate_center")
    gaz = gz.prepare_gazetteer(spark.read.parquet(f"{sf0001}/places.parquet"))
    cascade = geo.exact_cascade(centers, gaz).filter(F.col("geo_match_method") == "needs_fuzzy")
    leftovers = cascade.select("state", "rate_center", "expanded").collect()
    candidates: dict[str, dict[str, str]] = {}
    for r in gaz.select("state", "norm", "geoid").collect():
        by_norm = candidates.setdefault(r.state, {})
        if r.norm not in by_norm or r.geoid < by_norm[r.norm]:
            by_norm[r.norm] = r.geoid
    want = {}
    for r in leftovers:
        scored = [(-weighted_ratio(r.expanded, norm), geoid) for norm, geoid in candidates.get(r.state, {}).items()]
        neg, geoid = min(scored)
        want[(r.state, r.rate_center)] = ("fuzzy" if -neg >= 85 else "unmatched", geoid, -neg)
    got = {(r.state, r.rate_center): r for r in geo.geocode(centers, gaz).collect()
           if r.geo_match_method in ("fuzzy", "unmatched")}
    assert set(got) == set(want)
    for key, (method, geoid, score) in want.items():
        g = got[key]
        assert g.geo_match_method == method
        assert g.geo_match_score == _rnd1(score)
        if method == "fuzzy":
            assert g.geoid == geoid
        else:
            assert g.geoid is None and g.geo_match_candidate is not None


def test_topk_candidates_match_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/prefix_rows.parquet")
    centers = resolve_rate_centers(rows).select("state", "rate_center")
    gaz = gz.prepare_gazetteer(spark.read.parquet(f"{sf0001}/places.parquet"))
    leftovers = geo.exact_cascade(centers, gaz).filter(F.col("geo_match_method") == "needs_fuzzy") \
        .select("state", "rate_center", "expanded").collect()
    candidates: dict[str, dict[str, str]] = {}
    for r in gaz.select("state", "norm", "geoid").collect():
        by_norm = candidates.setdefault(r.state, {})
        if r.norm not in by_norm or r.geoid < by_norm[r.norm]:
            by_norm[r.norm] = r.geoid
    want = {}
    for r in leftovers:
        scored = sorted((-weighted_ratio(r.expanded, n), g) for n, g in candidates.get(r.state, {}).items())
        for rank, (neg, g) in enumerate(scored[:3], start=1):
            want[(r.state, r.rate_center, rank)] = (g, _rnd1(-neg))
    got = {(r.state, r.rate_center, r.rank): (r.geoid, r.score)
           for r in geo.fuzzy_candidates_topk(centers, gaz, 3).collect()}
    assert got == want


def test_bound_is_never_below_the_score(spark):
    """Made-up names of one to four words from few letters, so that words and letters are often shared or repeated."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("ABCDEN"), rng.integers(1, 9))) for _ in range(60)]
    names = [" ".join(rng.choice(words, rng.integers(1, 5))) for _ in range(4000)]
    pairs = spark.createDataFrame(list(zip(names[::2], names[1::2])), "a string, b string")
    for r in pairs.withColumn("bound", weighted_ratio_bound(F.col("a"), F.col("b"))).collect():
        assert weighted_ratio(r.a, r.b) <= r.bound + 1e-6, r


def _made_up_names(count: int, seed: int) -> list[str]:
    """Distinct made-up names that share words, repeat them, are cut short or very long."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("ABCDENORT"), rng.integers(1, 10))) for _ in range(count // 4)]
    names = [" ".join(rng.choice(words, n)) for n in rng.choice([1, 2, 2, 3, 4, 14], count)]
    return sorted({n[:rng.integers(3, 90)].strip() for n in names})


def test_few_candidates_are_scored_one_by_one(monkeypatch):
    names, candidates = _made_up_names(24, 1), fuzzy.Candidates(["", *_made_up_names(400, 1)])
    want = [sorted((-weighted_ratio(n, c), i) for i, c in enumerate(candidates.names))[:3] for n in names]
    scored = []
    monkeypatch.setattr(fuzzy, "weighted_ratio", lambda a, b: scored.append(a) or weighted_ratio(a, b))
    assert [[(-score, i) for i, score in candidates.best(n, 3)] for n in names] == want
    plain = [n for n in names if len(n) <= fuzzy.LONGEST_PATTERN and len(set(n.split())) == len(n.split())]
    assert sum(n in set(plain) for n in scored) < 0.1 * len(plain) * len(candidates.names)


def test_candidates_in_several_blocks(spark, monkeypatch):
    """Made-up places of one state; every name must meet the candidates of all blocks."""
    places = [(f"{i:07d}", "TX", n, 30.0, -99.0, 1.0, n, n.replace(" ", "")) for i, n in enumerate(_made_up_names(60, 2))]
    gaz = spark.createDataFrame(places, "geoid string, state string, place_name string, lat double, lon double, land_area_sqkm double, norm string, nospace string")
    centers = spark.createDataFrame([("TX", n) for n in _made_up_names(20, 3)], "state string, rate_center string")
    whole = sorted(geo.fuzzy_candidates_topk(centers, gaz).collect())
    monkeypatch.setattr(geo, "NAMES_IN_BLOCK", 4)
    monkeypatch.setattr(geo, "CANDIDATES_IN_BLOCK", 7)
    assert whole and sorted(geo.fuzzy_candidates_topk(centers, gaz).collect()) == whole
