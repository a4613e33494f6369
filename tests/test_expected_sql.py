"""Every deterministic job equals its expected-result SQL (DuckDB) on the sf0.01 tables."""

import pytest

from fleetpulse import jobs
from fleetpulse.sql import expected_sql
from sql_compare import compare, duck_connection

# Rounded scores near a rounding edge may differ by one in their last place.
TOLERANCE = {"fault_code_zscore": 0.0015, "partner_risk_score": 0.0000015}

CASES = sorted(n for n in expected_sql() if hasattr(jobs, n))


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    assert compare(df, duck, expected_sql()[name], TOLERANCE.get(name, 0.0)) is None
