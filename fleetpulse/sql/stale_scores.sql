-- Stored scores whose asset is not curated in the latest snapshot.
WITH r AS (SELECT * FROM fleet_snapshot WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_snapshot)),
bad AS (
    SELECT asset_id FROM r WHERE asset_type IS NULL
    UNION ALL SELECT asset_id FROM r WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
    UNION ALL SELECT asset_id FROM r GROUP BY asset_id HAVING count(*) > 1
    UNION ALL SELECT asset_id FROM r WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
    UNION ALL SELECT asset_id FROM quarantine_log
),
c AS (
    SELECT * FROM r
    WHERE asset_id IS NOT NULL
      AND asset_id NOT IN (SELECT asset_id FROM bad WHERE asset_id IS NOT NULL)
),
seen AS (SELECT asset_id, max(snapshot_date) AS last_seen_snapshot FROM fleet_snapshot
         WHERE asset_id IS NOT NULL GROUP BY asset_id)
SELECT s.asset_id, s.model_version, s.risk_tier, s.scored_at, seen.last_seen_snapshot
FROM fleet_scores s LEFT JOIN seen ON seen.asset_id = s.asset_id
WHERE s.asset_id NOT IN (SELECT asset_id FROM c)
