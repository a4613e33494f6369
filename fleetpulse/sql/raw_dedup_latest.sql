-- Current version per (asset, date): copies once, latest load time wins (ties all kept).
WITH d AS (SELECT DISTINCT * FROM fleet_snapshot WHERE asset_id IS NOT NULL),
m AS (SELECT asset_id, snapshot_date, max(loaded_at) AS t FROM d GROUP BY asset_id, snapshot_date)
SELECT d.* FROM d JOIN m ON m.asset_id = d.asset_id AND m.snapshot_date = d.snapshot_date AND d.loaded_at = m.t
