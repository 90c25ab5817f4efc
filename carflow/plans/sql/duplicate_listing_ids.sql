-- ids sent more than once, with their distinct versions and prices
WITH r AS (SELECT id, count(*) AS n_rows, count(DISTINCT priceUsd) AS n_prices, min(seq) AS first_seq, max(seq) AS last_seq
           FROM car_listings GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT id, addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel, gearBoxId, gearBox, driveId, drive, location, region, race, raceInt FROM car_listings) GROUP BY id)
SELECT r.id, n_rows, n_versions, n_prices, first_seq, last_seq FROM r JOIN v USING (id)
