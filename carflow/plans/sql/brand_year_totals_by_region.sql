-- count and exact total price per region, brand and year
SELECT region, brand, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost
FROM car_listings GROUP BY region, brand, year
