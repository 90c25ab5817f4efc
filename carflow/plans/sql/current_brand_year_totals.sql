-- counts and totals per brand and year over the latest version of each id
WITH c AS (SELECT * FROM car_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT brand, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost,
       sum(priceUsd)::DOUBLE / count(*) AS avg_price FROM c GROUP BY brand, year
