-- The dimension after adding the six standard pairs whose type is absent.
WITH seed(asset_type, asset_class) AS (VALUES
    ('Tractor', 'Motorized-Road'), ('Delivery Van', 'Motorized-Road'), ('Yard Truck', 'Motorized-Road'),
    ('Trailer', 'Non-Motorized'), ('Forklift', 'Material-Handling'), ('Conveyor/Sorter', 'Material-Handling'))
SELECT asset_type, asset_class FROM asset_type_dim
UNION ALL
SELECT asset_type, asset_class FROM seed WHERE asset_type NOT IN (SELECT asset_type FROM asset_type_dim)
