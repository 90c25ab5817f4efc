-- count and exact total price per brand and year
SELECT brand, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost
FROM car_listings GROUP BY brand, year
