"""Properties of resolution over generated listing rows (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.operators import resolve as res

NAMES = st.sampled_from(["ALPHA", "BETA", "DLLSNORTH", "DLLSOUTH", "GAMMA", " ALPHA", "N/A", "", None])
STATES = st.sampled_from(["TX", "tx ", "OK", None])
NPAS = st.sampled_from(["214-200", "214-200-0XXX", "972-1", "", None, "9-99-999"])
CODES = st.sampled_from(["DLLSTXAA", "DLLSTXAB", "OKCYOKXA", "SHORT"])
ROWS = st.lists(st.tuples(CODES, NAMES, STATES, NPAS), min_size=1, max_size=25)


def _frame(spark, rows):
    data = [(i, code, code, npa, state, name) for i, (code, name, state, npa) in enumerate(rows)]
    return spark.createDataFrame(
        data, "row_id long, clli_query string, clli string, npa_nxx string, state string, rate_center string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_resolution_invariants(spark, rows):
    df = _frame(spark, rows)
    out = res.resolve_rate_centers(df).collect()
    keys = [(r.clli_query, r.clli) for r in out]
    assert len(keys) == len(set(keys))
    for r in out:
        fd = dict(r.rate_center_fd)
        assert sum(fd.values()) == r.n_prefixes
        assert fd[r.rate_center] == max(fd.values())
        assert abs(r.confidence - max(fd.values()) / r.n_prefixes) <= 0.0005
        assert r.resolution_method in ("state_filtered", "majority", "place_prefix", "lowest_npa")
    shuffled = res.resolve_rate_centers(df.repartition(3)).collect()
    assert sorted(map(tuple, shuffled), key=str) == sorted(map(tuple, out), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(min_value=0, max_value=25))
def test_candidate_merge_equals_whole(spark, rows, cut):
    df = _frame(spark, rows)
    one = res.candidate_votes(df.filter(f"row_id < {cut}"))
    two = res.candidate_votes(df.filter(f"row_id >= {cut}"))
    merged = res.resolve_candidates(res.merge_candidates(one, two)).collect()
    whole = res.resolve_rate_centers(df).collect()
    assert sorted(map(tuple, merged), key=str) == sorted(map(tuple, whole), key=str)
