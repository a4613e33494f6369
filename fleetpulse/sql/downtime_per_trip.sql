-- Downtime hours (12 months) per trip (90 days), exact, 3 places.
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
SELECT asset_id, CASE WHEN downtime_hours_last_12m IS NULL OR total_trips_last_90d IS NULL OR total_trips_last_90d = 0 THEN NULL
         ELSE (sign((CAST(downtime_hours_last_12m AS DECIMAL(38,1)) * 10000)::HUGEINT) * sign((CAST(total_trips_last_90d AS DECIMAL(38,0)) * 10)::HUGEINT) * ((abs((CAST(downtime_hours_last_12m AS DECIMAL(38,1)) * 10000)::HUGEINT) + abs((CAST(downtime_hours_last_12m AS DECIMAL(38,1)) * 10000)::HUGEINT) + abs((CAST(total_trips_last_90d AS DECIMAL(38,0)) * 10)::HUGEINT)) // (abs((CAST(total_trips_last_90d AS DECIMAL(38,0)) * 10)::HUGEINT) + abs((CAST(total_trips_last_90d AS DECIMAL(38,0)) * 10)::HUGEINT))))::DECIMAL(38,0)
              * CAST(1 AS DECIMAL(38,3)) / 1000
    END::DECIMAL(18,3) AS downtime_per_trip
FROM c
