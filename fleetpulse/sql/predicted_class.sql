-- Class of each stored probability, half to even (0.5 gives 0).
SELECT asset_id, predicted_probability,
       CASE WHEN predicted_probability IS NULL THEN NULL
            WHEN predicted_probability > 0.5 THEN 1 ELSE 0 END::SMALLINT AS predicted_class
FROM fleet_scores
