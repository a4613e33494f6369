-- Unscheduled repairs per lifetime maintenance event, exact, 3 places.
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
)
SELECT asset_id, CASE WHEN unscheduled_repair_count_last_12m IS NULL OR total_maintenance_events_lifetime IS NULL OR total_maintenance_events_lifetime = 0 THEN NULL
         ELSE (sign((CAST(unscheduled_repair_count_last_12m AS DECIMAL(38,0)) * 1000)::HUGEINT) * sign((CAST(total_maintenance_events_lifetime AS DECIMAL(38,0)) * 1)::HUGEINT) * ((abs((CAST(unscheduled_repair_count_last_12m AS DECIMAL(38,0)) * 1000)::HUGEINT) + abs((CAST(unscheduled_repair_count_last_12m AS DECIMAL(38,0)) * 1000)::HUGEINT) + abs((CAST(total_maintenance_events_lifetime AS DECIMAL(38,0)) * 1)::HUGEINT)) // (abs((CAST(total_maintenance_events_lifetime AS DECIMAL(38,0)) * 1)::HUGEINT) + abs((CAST(total_maintenance_events_lifetime AS DECIMAL(38,0)) * 1)::HUGEINT))))::DECIMAL(38,0)
              * CAST(1 AS DECIMAL(38,3)) / 1000
    END::DECIMAL(18,3) AS unscheduled_repair_ratio
FROM c
