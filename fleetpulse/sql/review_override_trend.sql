-- Monthly reviews, comparable reviews, flips, flips to failure and flip rate.
SELECT date_trunc('month', reviewed_at AT TIME ZONE 'UTC')::DATE AS month,
       count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE model_predicted_class IS NOT NULL AND reviewer_override_class IS NOT NULL)::BIGINT AS comparable,
       count(*) FILTER (WHERE reviewer_override_class <> model_predicted_class)::BIGINT AS flips,
       count(*) FILTER (WHERE reviewer_override_class <> model_predicted_class AND reviewer_override_class = 1)::BIGINT AS to_failure,
       (count(*) FILTER (WHERE reviewer_override_class <> model_predicted_class))::DOUBLE
           / nullif(count(*) FILTER (WHERE model_predicted_class IS NOT NULL AND reviewer_override_class IS NOT NULL), 0) AS flip_rate
FROM review_feedback
GROUP BY 1
