-- The ten most recent distribution log rows.
SELECT * FROM distribution_log ORDER BY logged_at DESC, risk_tier NULLS LAST, log_id LIMIT 10
