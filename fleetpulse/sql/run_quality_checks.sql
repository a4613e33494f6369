-- Violations of the snapshot appended at T, then log rows per rule newer than T - 1 hour.
WITH r AS (SELECT * FROM fleet_snapshot WHERE snapshot_date = DATE '2026-09-01'),
new AS (
    SELECT 'missing_asset_type' AS rule_violated FROM r WHERE asset_type IS NULL
    UNION ALL SELECT 'invalid_utilization_pct' FROM r WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
    UNION ALL SELECT 'duplicate_asset_id' FROM r GROUP BY asset_id HAVING count(*) > 1
    UNION ALL SELECT 'unknown_asset_type' FROM r
        WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
),
logged AS (
    SELECT rule_violated FROM quarantine_log WHERE quarantined_at > TIMESTAMPTZ '2027-01-02 00:00:00+00' - INTERVAL 1 HOUR
    UNION ALL SELECT rule_violated FROM new
)
SELECT rule_violated, count(*)::BIGINT AS violation_count FROM logged GROUP BY rule_violated
