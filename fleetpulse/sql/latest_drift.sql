-- The ten most recent drift checks.
SELECT feature_name, baseline_mean, current_mean, pct_change, drift_flag, checked_at
FROM drift_log ORDER BY checked_at DESC, feature_name LIMIT 10
