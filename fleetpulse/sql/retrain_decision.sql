-- Retrain when any feature's latest check is flagged.
WITH latest AS (
    SELECT feature_name, drift_flag,
           row_number() OVER (PARTITION BY feature_name ORDER BY checked_at DESC, check_id DESC) AS rk
    FROM drift_log WHERE feature_name IS NOT NULL
)
SELECT (SELECT count(DISTINCT feature_name) FROM drift_log)::BIGINT AS features_checked,
       (SELECT count(*) FROM latest WHERE rk = 1 AND drift_flag)::BIGINT AS features_drifted,
       (SELECT count(*) FROM latest WHERE rk = 1 AND drift_flag) > 0 AS retrain,
       (SELECT max(checked_at) FROM drift_log) AS latest_check_at
