-- Curated assets with their stored score; unscored assets stay.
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
o AS (
    SELECT c.asset_id, c.asset_type, c.manufacturer, c.region, c.depot_location, c.route_type,
           c.asset_age_years, c.utilization_rate_pct, c.active_fault_code_count,
           c.critical_fault_code_flag, c.open_recall_flag, c.unscheduled_repair_count_last_12m,
           c.days_since_last_maintenance, c.downtime_hours_last_12m,
           c.total_maintenance_cost_lifetime_usd, s.predicted_probability, s.predicted_class,
           s.risk_tier, s.model_version, s.scored_at, c.failure_within_30d AS actual_failure_within_30d
    FROM c LEFT JOIN fleet_scores s ON s.asset_id = c.asset_id
)
SELECT * FROM o
