-- Snapshots with rows loaded both up to and after 2026-10-15 00:00 UTC, curated without and with the late rows.
WITH r AS (
    SELECT *, loaded_at > TIMESTAMPTZ '2026-10-15 00:00:00+00' AS late FROM fleet_snapshot
),
affected AS (
    SELECT snapshot_date, count(*) FILTER (WHERE late) AS late_rows FROM r
    GROUP BY snapshot_date HAVING bool_or(late) AND NOT bool_and(late)
),
ids AS (
    SELECT snapshot_date, asset_id,
           count(*) AS n, count(*) FILTER (WHERE NOT late) AS n_before,
           bool_and(coalesce(asset_type IN (SELECT asset_type FROM asset_type_dim), false)
                    AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)) AS ok,
           bool_and(coalesce(asset_type IN (SELECT asset_type FROM asset_type_dim), false)
                    AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)) FILTER (WHERE NOT late) AS ok_before
    FROM r
    WHERE asset_id IS NOT NULL
      AND asset_id NOT IN (SELECT asset_id FROM quarantine_log WHERE asset_id IS NOT NULL)
    GROUP BY snapshot_date, asset_id
),
kept AS (
    SELECT snapshot_date, n = 1 AND ok AS after, n_before = 1 AND ok_before AS before FROM ids
)
SELECT a.snapshot_date, a.late_rows,
       count(*) FILTER (WHERE k.after) AS curated_rows,
       count(*) FILTER (WHERE k.after AND NOT k.before) AS assets_added,
       count(*) FILTER (WHERE k.before AND NOT k.after) AS assets_removed
FROM affected a LEFT JOIN kept k USING (snapshot_date)
GROUP BY a.snapshot_date, a.late_rows
