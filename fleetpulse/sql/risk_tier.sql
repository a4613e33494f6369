-- Tier of each stored probability with cuts 0.60 / 0.35 / 0.15.
SELECT asset_id, predicted_probability,
       CASE WHEN predicted_probability >= 0.60 THEN 'Critical'
            WHEN predicted_probability >= 0.35 THEN 'High'
            WHEN predicted_probability >= 0.15 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM fleet_scores
