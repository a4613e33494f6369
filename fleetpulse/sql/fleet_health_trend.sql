-- Per snapshot date and asset type over the curated history: wear and observed failure rate.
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
)
SELECT snapshot_date, asset_type, count(*)::BIGINT AS assets,
       round(avg(active_fault_code_count::DOUBLE), 4) AS mean_fault_codes,
       round(avg(brake_wear_pct::DOUBLE), 4) AS mean_brake_wear_pct,
       count(failure_within_30d)::BIGINT AS labelled_assets,
       avg(failure_within_30d::DOUBLE) AS failure_rate
FROM c GROUP BY snapshot_date, asset_type
