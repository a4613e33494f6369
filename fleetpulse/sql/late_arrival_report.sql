-- Per snapshot date: rows, late rows, rows loaded after the next snapshot, max delay in days.
WITH d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
           FROM (SELECT DISTINCT snapshot_date FROM fleet_snapshot) x)
SELECT f.snapshot_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(f.loaded_at) - epoch_us(f.snapshot_date::TIMESTAMPTZ) >= 7::BIGINT * 86400 * 1000000)::BIGINT AS late_rows,
       count(*) FILTER (WHERE d.nxt IS NOT NULL AND f.loaded_at >= d.nxt::TIMESTAMPTZ)::BIGINT AS very_late_rows,
       floor((epoch_us(max(f.loaded_at)) - epoch_us(f.snapshot_date::TIMESTAMPTZ)) / (86400::BIGINT * 1000000))::INTEGER AS max_delay_days
FROM fleet_snapshot f JOIN d USING (snapshot_date)
GROUP BY f.snapshot_date
