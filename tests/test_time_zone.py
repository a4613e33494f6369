"""Results do not depend on the session time zone."""

import pytest

from fleetpulse import jobs
from fleetpulse.sql import expected_sql
from sql_compare import compare, duck_connection


@pytest.mark.parametrize("name", ["review_override_trend", "late_arrival_report", "dq_recent_summary",
                                  "run_quality_checks", "log_prediction_distribution"])
def test_same_result_in_another_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf001)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert compare(spark.createDataFrame(rows, df.schema), duck_connection(sf001), expected_sql()[name]) is None
