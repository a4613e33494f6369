-- Average 12-month repair cost per purchase cost, exact, 4 places.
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
SELECT asset_id, CASE WHEN avg_repair_cost_last_12m_usd IS NULL OR purchase_cost_usd IS NULL OR purchase_cost_usd = 0 THEN NULL
         ELSE (sign((CAST(avg_repair_cost_last_12m_usd AS DECIMAL(38,2)) * 100000000)::HUGEINT) * sign((CAST(purchase_cost_usd AS DECIMAL(38,2)) * 10000)::HUGEINT) * ((abs((CAST(avg_repair_cost_last_12m_usd AS DECIMAL(38,2)) * 100000000)::HUGEINT) + abs((CAST(avg_repair_cost_last_12m_usd AS DECIMAL(38,2)) * 100000000)::HUGEINT) + abs((CAST(purchase_cost_usd AS DECIMAL(38,2)) * 10000)::HUGEINT)) // (abs((CAST(purchase_cost_usd AS DECIMAL(38,2)) * 10000)::HUGEINT) + abs((CAST(purchase_cost_usd AS DECIMAL(38,2)) * 10000)::HUGEINT))))::DECIMAL(38,0)
              * CAST(1 AS DECIMAL(38,4)) / 10000
    END::DECIMAL(18,4) AS repair_cost_to_asset_value_ratio
FROM c
