-- What each asset's earlier curated snapshots tell, looked up row by row.
WITH bad AS (
    SELECT snapshot_date, asset_id FROM fleet_snapshot WHERE asset_type IS NULL
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot GROUP BY snapshot_date, asset_id HAVING count(*) > 1
    UNION ALL SELECT snapshot_date, asset_id FROM fleet_snapshot
        WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
),
h AS (
    SELECT f.* FROM fleet_snapshot f
    WHERE f.asset_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.snapshot_date = f.snapshot_date AND b.asset_id = f.asset_id)
      AND f.asset_id NOT IN (SELECT asset_id FROM quarantine_log WHERE asset_id IS NOT NULL)
),
past AS (
    SELECT h.asset_id, h.snapshot_date, count(e.asset_id)::INTEGER AS snapshots_before,
           max(e.snapshot_date) AS previous, avg(e.active_fault_code_count) AS fault_codes_avg_before,
           count(*) FILTER (e.failure_within_30d = 1 AND e.snapshot_date + 30 <= h.snapshot_date)::INTEGER AS known_failures
    FROM h LEFT JOIN h e ON e.asset_id = h.asset_id AND e.snapshot_date < h.snapshot_date
    GROUP BY h.asset_id, h.snapshot_date
)
SELECT h.asset_id, h.snapshot_date, snapshots_before, (h.snapshot_date - p.snapshot_date)::INTEGER AS days_since_previous,
       (h.active_fault_code_count - p.active_fault_code_count)::BIGINT AS fault_codes_change,
       (h.brake_wear_pct - p.brake_wear_pct)::DECIMAL(6, 1) AS brake_wear_change, fault_codes_avg_before, known_failures
FROM h JOIN past USING (asset_id, snapshot_date)
LEFT JOIN h p ON p.asset_id = h.asset_id AND p.snapshot_date = past.previous
