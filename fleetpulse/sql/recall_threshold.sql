-- Highest stored probability cut reaching 85% of positives, per model version.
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
),
k AS (SELECT * FROM o WHERE predicted_probability IS NOT NULL AND actual_failure_within_30d IS NOT NULL),
p AS (SELECT model_version, count(*) FILTER (WHERE actual_failure_within_30d = 1) AS positives
      FROM k GROUP BY model_version),
cuts AS (
    SELECT DISTINCT k.model_version, k.predicted_probability AS t FROM k
),
cum AS (
    SELECT cuts.model_version, cuts.t,
           (SELECT count(*) FROM k k2 WHERE k2.model_version IS NOT DISTINCT FROM cuts.model_version
                AND k2.predicted_probability >= cuts.t AND k2.actual_failure_within_30d = 1) AS hit,
           (SELECT count(*) FROM k k2 WHERE k2.model_version IS NOT DISTINCT FROM cuts.model_version
                AND k2.predicted_probability >= cuts.t) AS flagged
    FROM cuts
),
best AS (
    SELECT cum.model_version, max(cum.t) AS t
    FROM cum JOIN p ON p.model_version IS NOT DISTINCT FROM cum.model_version
    WHERE p.positives > 0 AND cum.hit >= 0.85 * p.positives
    GROUP BY cum.model_version
)
SELECT p.model_version, p.positives::BIGINT AS positives, best.t::DECIMAL(6,5) AS threshold,
       (cum.hit::DOUBLE / p.positives) AS recall_at_threshold, cum.flagged::BIGINT AS flagged_rows
FROM p
LEFT JOIN best ON best.model_version IS NOT DISTINCT FROM p.model_version
LEFT JOIN cum ON cum.model_version IS NOT DISTINCT FROM best.model_version AND cum.t = best.t
