-- Per tier: assets and mean probability (5 places), logged at T.
SELECT risk_tier, count(*)::BIGINT AS asset_count,
       round(avg(predicted_probability), 5)::DECIMAL(6,5) AS avg_probability,
       TIMESTAMPTZ '2027-01-02 00:00:00+00' AS logged_at
FROM fleet_scores GROUP BY risk_tier
