-- md5 split with the remainder taking the hash's sign.
WITH ids AS (SELECT DISTINCT asset_id FROM fleet_snapshot WHERE asset_id IS NOT NULL),
h AS (SELECT asset_id, ('0x' || substr(md5(asset_id), 1, 8))::BIGINT AS h FROM ids),
s AS (SELECT asset_id, (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) AS hash32 FROM h)
SELECT asset_id, hash32::INTEGER AS hash32,
       CASE WHEN hash32 % 100 < 70 THEN 'train' WHEN hash32 % 100 < 85 THEN 'validation' ELSE 'test' END AS data_split
FROM s
