-- The drift log without its id.
SELECT feature_name, baseline_mean, current_mean, pct_change, drift_flag, checked_at FROM drift_log
