-- After the whole stream: the four rules per snapshot date, with the date.
SELECT asset_id, snapshot_date, 'missing_asset_type' AS rule_violated, 'asset_type is null' AS detail
FROM fleet_snapshot WHERE asset_type IS NULL
UNION ALL
SELECT asset_id, snapshot_date, 'invalid_utilization_pct', CAST(utilization_rate_pct AS VARCHAR)
FROM fleet_snapshot WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
UNION ALL
SELECT asset_id, snapshot_date, 'duplicate_asset_id', 'count>1'
FROM fleet_snapshot GROUP BY snapshot_date, asset_id HAVING count(*) > 1
UNION ALL
SELECT asset_id, snapshot_date, 'unknown_asset_type', asset_type
FROM fleet_snapshot WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
