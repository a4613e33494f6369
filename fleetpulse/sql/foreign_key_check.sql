-- Scores and reviews naming no asset curated on any snapshot date.
WITH bad AS (
    SELECT snapshot_date, asset_id FROM fleet_snapshot WHERE asset_type IS NULL
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot GROUP BY snapshot_date, asset_id HAVING count(*) > 1
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot
        WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
),
c AS (
    SELECT f.* FROM fleet_snapshot f
    WHERE f.asset_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.snapshot_date = f.snapshot_date AND b.asset_id = f.asset_id)
      AND f.asset_id NOT IN (SELECT asset_id FROM quarantine_log WHERE asset_id IS NOT NULL)
),
k AS (SELECT DISTINCT asset_id FROM c)
SELECT 'fleet_scores' AS child_table, asset_id, NULL::BIGINT AS review_id
FROM fleet_scores WHERE asset_id NOT IN (SELECT asset_id FROM k)
UNION ALL
SELECT 'review_feedback', asset_id, review_id
FROM review_feedback WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM k)
