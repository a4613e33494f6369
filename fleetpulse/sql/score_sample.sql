-- The first twenty stored scores by asset id.
SELECT asset_id, risk_tier, predicted_probability, scored_at
FROM fleet_scores ORDER BY asset_id LIMIT 20
