-- Raw rows of the snapshot with no asset type.
SELECT asset_id, 'missing_asset_type' AS rule_violated, 'asset_type is null' AS detail
FROM fleet_snapshot
WHERE snapshot_date = DATE '2026-09-01' AND asset_type IS NULL
