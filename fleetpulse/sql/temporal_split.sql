-- Date split with a 'gap' where the 30-day label window crosses the next cut.
WITH k AS (SELECT DISTINCT asset_id, snapshot_date FROM fleet_snapshot WHERE asset_id IS NOT NULL)
SELECT asset_id, snapshot_date,
       CASE WHEN snapshot_date < DATE '2026-10-01'
                 THEN CASE WHEN snapshot_date + 30 > DATE '2026-10-01' THEN 'gap' ELSE 'train' END
            WHEN snapshot_date < DATE '2026-11-01'
                 THEN CASE WHEN snapshot_date + 30 > DATE '2026-11-01' THEN 'gap' ELSE 'validation' END
            ELSE 'test' END AS data_split
FROM k
