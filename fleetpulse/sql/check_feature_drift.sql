-- Current means of the snapshot's features against each stored baseline, logged at T.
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
fx AS (SELECT *, CASE WHEN open_recall_flag = 'Y' THEN 1 ELSE 0 END AS open_recall_flag_num FROM c),
means AS (SELECT CASE WHEN count(active_fault_code_count) = 0 THEN NULL ELSE
        (sign(((sum(CAST(active_fault_code_count AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(active_fault_code_count AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(active_fault_code_count)) // (count(active_fault_code_count) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_active_fault_code_count,
           CASE WHEN count(days_since_last_maintenance) = 0 THEN NULL ELSE
        (sign(((sum(CAST(days_since_last_maintenance AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(days_since_last_maintenance AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(days_since_last_maintenance)) // (count(days_since_last_maintenance) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_days_since_last_maintenance,
           CASE WHEN count(unscheduled_repair_count_last_12m) = 0 THEN NULL ELSE
        (sign(((sum(CAST(unscheduled_repair_count_last_12m AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(unscheduled_repair_count_last_12m AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(unscheduled_repair_count_last_12m)) // (count(unscheduled_repair_count_last_12m) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_unscheduled_repair_count_last_12m,
           CASE WHEN count(brake_wear_pct) = 0 THEN NULL ELSE
        (sign(((sum(CAST(brake_wear_pct AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(brake_wear_pct AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(brake_wear_pct)) // (count(brake_wear_pct) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_brake_wear_pct,
           CASE WHEN count(vibration_index) = 0 THEN NULL ELSE
        (sign(((sum(CAST(vibration_index AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(vibration_index AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(vibration_index)) // (count(vibration_index) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_vibration_index,
           CASE WHEN count(open_recall_flag_num) = 0 THEN NULL ELSE
        (sign(((sum(CAST(open_recall_flag_num AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * ((abs(((sum(CAST(open_recall_flag_num AS DECIMAL(38,6))) * 1000000)::HUGEINT * 1000000)) * 2 + count(open_recall_flag_num)) // (count(open_recall_flag_num) * 2)))::DECIMAL(38,0) * CAST(1 AS DECIMAL(38,12)) / 1000000000000
    END::DECIMAL(24,12) AS m_open_recall_flag_num FROM fx),
cur AS (
    SELECT 'active_fault_code_count' AS feature_name, m_active_fault_code_count AS m FROM means
    UNION ALL SELECT 'days_since_last_maintenance' AS feature_name, m_days_since_last_maintenance AS m FROM means
    UNION ALL SELECT 'unscheduled_repair_count_last_12m' AS feature_name, m_unscheduled_repair_count_last_12m AS m FROM means
    UNION ALL SELECT 'brake_wear_pct' AS feature_name, m_brake_wear_pct AS m FROM means
    UNION ALL SELECT 'vibration_index' AS feature_name, m_vibration_index AS m FROM means
    UNION ALL SELECT 'open_recall_flag_num' AS feature_name, m_open_recall_flag_num AS m FROM means
),
j AS (
    SELECT b.feature_name, b.baseline_mean::DECIMAL(24,12) AS baseline_mean, x.m AS current_mean,
           (CASE WHEN b.baseline_mean IS NULL OR b.baseline_mean = 0 OR x.m IS NULL THEN NULL
                 ELSE (sign(((x.m - b.baseline_mean) * 1000000000000)::HUGEINT * 10000) * sign((b.baseline_mean * 1000000000000)::HUGEINT) * ((abs(((x.m - b.baseline_mean) * 1000000000000)::HUGEINT * 10000) * 2 + abs((b.baseline_mean * 1000000000000)::HUGEINT)) // (abs((b.baseline_mean * 1000000000000)::HUGEINT) * 2)))::DECIMAL(38,0)
                      * CAST(1 AS DECIMAL(38,2)) / 100 END)::DECIMAL(24,12) AS pct_change
    FROM feature_baseline b LEFT JOIN cur x ON x.feature_name = b.feature_name
)
SELECT feature_name, baseline_mean, current_mean, pct_change,
       CASE WHEN pct_change IS NULL THEN NULL ELSE abs(pct_change) > 15.0 END AS drift_flag,
       TIMESTAMPTZ '2027-01-02 00:00:00+00' AS checked_at
FROM j
