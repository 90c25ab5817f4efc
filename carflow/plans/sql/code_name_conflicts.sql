-- coded attributes whose id and name are not one to one
WITH p AS (SELECT 'brand' AS attribute, brandId AS id, brand AS name FROM car_listings
           UNION ALL SELECT 'model', modelId, model FROM car_listings
           UNION ALL SELECT 'fuel', fuelId, fuel FROM car_listings
           UNION ALL SELECT 'gearbox', gearBoxId, gearBox FROM car_listings
           UNION ALL SELECT 'drive', driveId, drive FROM car_listings),
c AS (SELECT attribute, id, name, count(*) AS n_listings FROM p WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY attribute, id) AS n_names, count(*) OVER (PARTITION BY attribute, name) AS n_ids FROM c)
SELECT attribute, id, name, n_listings FROM f WHERE n_names >= 2 OR n_ids >= 2
