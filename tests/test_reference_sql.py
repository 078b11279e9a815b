"""Every job that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same
from ratewise.plans import jobs
from ratewise.plans.reference_sql import load_all

SQL = load_all()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])
