-- Raw rows whose type is NULL or not exactly in the dimension.
SELECT asset_id, 'unknown_asset_type' AS rule_violated, asset_type AS detail
FROM fleet_snapshot
WHERE snapshot_date = DATE '2026-09-01'
  AND (asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim))
