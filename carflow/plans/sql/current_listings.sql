-- the latest version of every listing id with its number of rows
SELECT id, addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel, gearBoxId, gearBox, driveId, drive, location, region, race, raceInt, seq, count(*) OVER (PARTITION BY id) AS n_versions FROM car_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
