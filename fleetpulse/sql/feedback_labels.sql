-- Latest non-NULL override per curated asset replaces its observed label.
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
latest AS (
    SELECT asset_id, reviewer_override_class,
           row_number() OVER (PARTITION BY asset_id ORDER BY reviewed_at DESC, review_id DESC) AS rk
    FROM review_feedback WHERE asset_id IS NOT NULL AND reviewer_override_class IS NOT NULL
)
SELECT c.asset_id, c.failure_within_30d, l.reviewer_override_class::SMALLINT AS override_class,
       coalesce(l.reviewer_override_class, c.failure_within_30d)::SMALLINT AS training_label,
       CASE WHEN l.reviewer_override_class IS NOT NULL THEN 'review' ELSE 'observed' END AS label_source
FROM c LEFT JOIN latest l ON l.asset_id = c.asset_id AND l.rk = 1
