-- One row per asset id (NULL grouped) seen on two or more rows of the snapshot.
SELECT asset_id, 'duplicate_asset_id' AS rule_violated, 'count>1' AS detail
FROM fleet_snapshot
WHERE snapshot_date = DATE '2026-09-01'
GROUP BY asset_id
HAVING count(*) > 1
