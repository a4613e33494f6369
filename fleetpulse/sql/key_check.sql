-- Per snapshot date: repeated ids, NULL ids and NULL types.
WITH d AS (SELECT DISTINCT snapshot_date FROM fleet_snapshot),
dup AS (
    SELECT snapshot_date, count(*) AS v FROM (
        SELECT snapshot_date, asset_id FROM fleet_snapshot WHERE asset_id IS NOT NULL
        GROUP BY snapshot_date, asset_id HAVING count(*) > 1) x
    GROUP BY snapshot_date
),
nid AS (SELECT snapshot_date, count(*) AS v FROM fleet_snapshot WHERE asset_id IS NULL GROUP BY snapshot_date),
nty AS (SELECT snapshot_date, count(*) AS v FROM fleet_snapshot WHERE asset_type IS NULL GROUP BY snapshot_date)
SELECT d.snapshot_date, 'duplicate_key' AS check_name, coalesce(dup.v, 0)::BIGINT AS violations
FROM d LEFT JOIN dup USING (snapshot_date)
UNION ALL
SELECT d.snapshot_date, 'null_asset_id', coalesce(nid.v, 0)::BIGINT FROM d LEFT JOIN nid USING (snapshot_date)
UNION ALL
SELECT d.snapshot_date, 'null_asset_type', coalesce(nty.v, 0)::BIGINT FROM d LEFT JOIN nty USING (snapshot_date)
