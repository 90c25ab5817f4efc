-- listing counts and price statistics per region and city
SELECT region, location, count(*) AS n_listings, sum(priceUsd)::DOUBLE / count(*) AS avg_price,
       min(priceUsd)::DOUBLE AS min_cost, max(priceUsd)::DOUBLE AS max_cost, count(DISTINCT brand) AS n_brands
FROM car_listings GROUP BY region, location
