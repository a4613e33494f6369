-- Failures of one snapshot's assets before and after the due date of their risk tier.
WITH r AS (SELECT * FROM fleet_snapshot WHERE snapshot_date = DATE '2026-09-01'),
bad AS (
    SELECT asset_id FROM r WHERE asset_type IS NULL
    UNION ALL SELECT asset_id FROM r WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
    UNION ALL SELECT asset_id FROM r GROUP BY asset_id HAVING count(*) > 1
    UNION ALL SELECT asset_id FROM r WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
    UNION ALL SELECT asset_id FROM quarantine_log
),
q AS (
    SELECT s.risk_tier, r.failure_within_30d AS failure, r.days_to_next_failure_or_censor AS days,
           CASE s.risk_tier WHEN 'Critical' THEN 0 WHEN 'High' THEN 7 WHEN 'Medium' THEN 30 END AS due
    FROM r JOIN fleet_scores s ON s.asset_id = r.asset_id
    WHERE s.risk_tier IS NOT NULL
      AND r.asset_id NOT IN (SELECT asset_id FROM bad WHERE asset_id IS NOT NULL)
)
SELECT risk_tier, count(*) AS assets, count(*) FILTER (failure IS NULL) AS unknown_outcomes,
       count(*) FILTER (failure = 1) AS failures,
       count(*) FILTER (failure = 1 AND days > due) AS failures_in_time,
       count(*) FILTER (failure = 1 AND days IS NOT NULL AND (due IS NULL OR days <= due)) AS failures_too_late,
       count(*) FILTER (failure = 1 AND days IS NULL) AS failures_undated
FROM q GROUP BY risk_tier
