-- average price per brand and year from the exact sum
SELECT brand, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE / count(*) AS avg_price
FROM car_listings GROUP BY brand, year
