-- After the whole stream: one alert per Critical stored score.
SELECT asset_id, model_version, predicted_probability, scored_at FROM fleet_scores WHERE risk_tier = 'Critical'
