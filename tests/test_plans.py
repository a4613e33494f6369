"""Plan shape: no Python evaluation, no single-partition step over asset rows,
filters and column pruning reach the Parquet scan."""

import pytest

from fleetpulse import jobs

ASSET_ROW_JOBS = [
    "curated_snapshot", "dq_duplicate_asset_id", "dq_unknown_asset_type", "quality_scorecard_by_snapshot",
    "key_check", "raw_dedup_latest", "row_fingerprint", "dq_percent_ranges", "hash_split_uniform",
    "asset_risk_overview", "risk_tier_summary", "model_quality_backtest", "recall_threshold",
    "foreign_key_check", "feedback_labels", "fault_code_zscore", "maintenance_recency_quintile",
    "approx_recency_quintile", "maintenance_queue", "score_upsert", "tier_migration", "stale_scores",
    "extract_parse_errors", "approx_feature_quantiles", "fleet_health_trend",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ASSET_ROW_JOBS)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition"):
        assert marker not in plan, marker


def test_snapshot_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(jobs.dq_invalid_utilization(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-09-01)" in plan
    assert "ReadSchema: struct<asset_id:string,utilization_rate_pct:decimal(5,1),snapshot_date:date>" in plan
