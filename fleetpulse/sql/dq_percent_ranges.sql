-- The 0-100 rule on the five percentage columns of every raw row.
SELECT asset_id, snapshot_date, 'utilization_rate_pct' AS column_name, CAST(utilization_rate_pct AS DECIMAL(5,1)) AS value
FROM fleet_snapshot WHERE utilization_rate_pct < 0 OR utilization_rate_pct > 100
UNION ALL
SELECT asset_id, snapshot_date, 'load_factor_pct' AS column_name, CAST(load_factor_pct AS DECIMAL(5,1)) AS value
FROM fleet_snapshot WHERE load_factor_pct < 0 OR load_factor_pct > 100
UNION ALL
SELECT asset_id, snapshot_date, 'brake_wear_pct' AS column_name, CAST(brake_wear_pct AS DECIMAL(5,1)) AS value
FROM fleet_snapshot WHERE brake_wear_pct < 0 OR brake_wear_pct > 100
UNION ALL
SELECT asset_id, snapshot_date, 'telematics_data_completeness_pct' AS column_name, CAST(telematics_data_completeness_pct AS DECIMAL(5,1)) AS value
FROM fleet_snapshot WHERE telematics_data_completeness_pct < 0 OR telematics_data_completeness_pct > 100
UNION ALL
SELECT asset_id, snapshot_date, 'inspection_pass_rate_pct_last_12m' AS column_name, CAST(inspection_pass_rate_pct_last_12m AS DECIMAL(5,1)) AS value
FROM fleet_snapshot WHERE inspection_pass_rate_pct_last_12m < 0 OR inspection_pass_rate_pct_last_12m > 100
