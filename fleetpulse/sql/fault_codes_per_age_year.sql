-- Active fault codes per year of age, exact, 3 places.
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
SELECT asset_id, CASE WHEN active_fault_code_count IS NULL OR asset_age_years IS NULL OR asset_age_years = 0 THEN NULL
         ELSE (sign((CAST(active_fault_code_count AS DECIMAL(38,0)) * 100000)::HUGEINT) * sign((CAST(asset_age_years AS DECIMAL(38,2)) * 100)::HUGEINT) * ((abs((CAST(active_fault_code_count AS DECIMAL(38,0)) * 100000)::HUGEINT) + abs((CAST(active_fault_code_count AS DECIMAL(38,0)) * 100000)::HUGEINT) + abs((CAST(asset_age_years AS DECIMAL(38,2)) * 100)::HUGEINT)) // (abs((CAST(asset_age_years AS DECIMAL(38,2)) * 100)::HUGEINT) + abs((CAST(asset_age_years AS DECIMAL(38,2)) * 100)::HUGEINT))))::DECIMAL(38,0)
              * CAST(1 AS DECIMAL(38,3)) / 1000
    END::DECIMAL(18,3) AS fault_codes_per_age_year
FROM c
