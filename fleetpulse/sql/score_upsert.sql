-- Stored scores after merging a rule-based scoring run of the snapshot.
WITH r AS (SELECT * FROM fleet_snapshot WHERE snapshot_date = DATE '2026-09-01'),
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
p AS (
    SELECT asset_id,
           least(0.99999, (2 * coalesce(active_fault_code_count, 0) + 3 * coalesce(unscheduled_repair_count_last_12m, 0))::DECIMAL(20,5) / 20) AS p
    FROM c
),
new AS (
    SELECT asset_id, 'fixed_v0' AS model_version, p::DECIMAL(6,5) AS predicted_probability,
           CASE WHEN p > 0.5 THEN 1 ELSE 0 END::SMALLINT AS predicted_class,
           CASE WHEN p >= 0.60 THEN 'Critical' WHEN p >= 0.35 THEN 'High'
                WHEN p >= 0.15 THEN 'Medium' ELSE 'Low' END AS risk_tier,
           TIMESTAMPTZ '2027-01-02 00:00:00+00' AS scored_at
    FROM p
),
merged AS (
    SELECT coalesce(n.asset_id, s.asset_id) AS asset_id,
           CASE WHEN n.asset_id IS NOT NULL THEN n.model_version ELSE s.model_version END AS model_version,
           CASE WHEN n.asset_id IS NOT NULL THEN n.predicted_probability ELSE s.predicted_probability END AS predicted_probability,
           CASE WHEN n.asset_id IS NOT NULL THEN n.predicted_class ELSE s.predicted_class END AS predicted_class,
           CASE WHEN n.asset_id IS NOT NULL THEN n.risk_tier ELSE s.risk_tier END AS risk_tier,
           s.top_contributing_feature,
           CASE WHEN n.asset_id IS NOT NULL THEN n.scored_at ELSE s.scored_at END AS scored_at
    FROM fleet_scores s FULL OUTER JOIN new n ON n.asset_id = s.asset_id
)
SELECT * FROM merged
