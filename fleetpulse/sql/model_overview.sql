-- A project's model cards with numeric metrics read from the JSON text.
SELECT model_id, model_version, algorithm, trained_at,
       CASE WHEN json_valid(performance_metrics) AND json_type(performance_metrics) = 'OBJECT'
                  AND json_type(performance_metrics, '$.auc') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(performance_metrics, '$.auc')::DOUBLE END AS auc,
       CASE WHEN json_valid(performance_metrics) AND json_type(performance_metrics) = 'OBJECT'
                  AND json_type(performance_metrics, '$.accuracy') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(performance_metrics, '$.accuracy')::DOUBLE END AS accuracy,
       CASE WHEN json_valid(performance_metrics) AND json_type(performance_metrics) = 'OBJECT'
                  AND json_type(performance_metrics, '$.precision') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(performance_metrics, '$.precision')::DOUBLE END AS precision,
       CASE WHEN json_valid(performance_metrics) AND json_type(performance_metrics) = 'OBJECT'
                  AND json_type(performance_metrics, '$.recall') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(performance_metrics, '$.recall')::DOUBLE END AS recall
FROM model_cards WHERE project_name = 'fleet_failure_30d'
