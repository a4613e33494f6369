-- Recall target met and approver named, per model card.
WITH m AS (
    SELECT model_id, model_version, CASE WHEN json_valid(performance_metrics) AND json_type(performance_metrics) = 'OBJECT'
                  AND json_type(performance_metrics, '$.recall') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(performance_metrics, '$.recall')::DOUBLE END AS recall,
           coalesce(length(trim(approved_by, ' ')) > 0, false) AS approved
    FROM model_cards
)
SELECT model_id, model_version, recall, coalesce(recall >= 0.85, false) AS meets_recall, approved,
       coalesce(recall >= 0.85, false) AND approved AS releasable
FROM m
