-- Baseline after upserting the two drift-feature means of the snapshot.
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
m AS (SELECT CASE WHEN count(active_fault_code_count) = 0 THEN NULL ELSE
        (sign(((sum(CAST(active_fault_code_count AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(active_fault_code_count AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(active_fault_code_count)) // (count(active_fault_code_count) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS a, CASE WHEN count(days_since_last_maintenance) = 0 THEN NULL ELSE
        (sign(((sum(CAST(days_since_last_maintenance AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(days_since_last_maintenance AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(days_since_last_maintenance)) // (count(days_since_last_maintenance) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS d FROM c),
new AS (
    SELECT 'active_fault_code_count' AS feature_name, a AS baseline_mean FROM m
    UNION ALL SELECT 'days_since_last_maintenance', d FROM m
)
SELECT feature_name, baseline_mean::DECIMAL(24,12) AS baseline_mean FROM feature_baseline
WHERE feature_name NOT IN (SELECT feature_name FROM new)
UNION ALL SELECT feature_name, baseline_mean FROM new
