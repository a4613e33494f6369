-- Fault-code count standardised within asset type (sample deviation), 3 places.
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
s AS (
    SELECT asset_type, avg(active_fault_code_count::DOUBLE) AS m,
           stddev_samp(active_fault_code_count::DOUBLE) AS sd, count(active_fault_code_count) AS n
    FROM c GROUP BY asset_type
)
SELECT c.asset_id, c.asset_type,
       CASE WHEN c.active_fault_code_count IS NULL OR s.n < 2 OR s.sd = 0 THEN NULL
            ELSE round((c.active_fault_code_count - s.m) / s.sd, 3) END::DOUBLE AS fault_codes_z_within_type
FROM c JOIN s ON s.asset_type IS NOT DISTINCT FROM c.asset_type
