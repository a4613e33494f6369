-- Per snapshot date: raw rows, rule hits and clean rows on that date alone.
WITH known AS (SELECT asset_type FROM asset_type_dim),
ids AS (
    SELECT snapshot_date, asset_id, count(*) AS n,
           count(*) FILTER (WHERE asset_type IS NULL) AS missing,
           count(*) FILTER (WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100) AS invalid,
           count(*) FILTER (WHERE asset_type IS NULL OR asset_type NOT IN (SELECT asset_type FROM known)) AS unknown
    FROM fleet_snapshot
    GROUP BY snapshot_date, asset_id
)
SELECT snapshot_date,
       sum(n)::BIGINT AS raw_rows,
       coalesce(sum(n) FILTER (WHERE asset_id IS NULL), 0)::BIGINT AS null_id_rows,
       sum(missing)::BIGINT AS missing_type_rows,
       sum(invalid)::BIGINT AS invalid_util_rows,
       count(*) FILTER (WHERE asset_id IS NOT NULL AND n > 1)::BIGINT AS duplicate_ids,
       sum(unknown)::BIGINT AS unknown_type_rows,
       coalesce(sum(n) FILTER (WHERE asset_id IS NOT NULL AND n = 1 AND missing = 0 AND invalid = 0 AND unknown = 0), 0)::BIGINT AS clean_rows
FROM ids
GROUP BY snapshot_date
