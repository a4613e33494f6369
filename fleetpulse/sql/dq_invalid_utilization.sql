-- Utilisation outside [0, 100]; the value as text with one decimal.
SELECT asset_id, 'invalid_utilization_pct' AS rule_violated,
       CAST(utilization_rate_pct AS VARCHAR) AS detail
FROM fleet_snapshot
WHERE snapshot_date = DATE '2026-09-01' AND (utilization_rate_pct < 0 OR utilization_rate_pct > 100)
