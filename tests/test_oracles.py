"""Jobs against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from pinloom.plans import jobs, oracles
from tests.compare import bag, duck_rows


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_equals_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duck_rows(sf001, oracles.ORACLES[name])
    assert len(got) == len(want)
    assert bag(got) == bag(want)
