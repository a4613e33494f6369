-- Quarantine entries per rule in (T - 1 hour, T].
SELECT rule_violated, count(*)::BIGINT AS violation_count
FROM quarantine_log
WHERE quarantined_at > TIMESTAMPTZ '2026-07-03 01:00:00+00' - INTERVAL 1 HOUR
  AND quarantined_at <= TIMESTAMPTZ '2026-07-03 01:00:00+00'
GROUP BY rule_violated
