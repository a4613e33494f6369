-- All-time quarantine entries and last time seen per rule.
SELECT rule_violated, count(*)::BIGINT AS violation_count, max(quarantined_at) AS last_seen
FROM quarantine_log
GROUP BY rule_violated
