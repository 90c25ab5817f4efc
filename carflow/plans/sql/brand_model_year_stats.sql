-- count, exact total, min and max price per brand, model and year
SELECT brand, model, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost,
       min(priceUsd)::DOUBLE AS min_cost, max(priceUsd)::DOUBLE AS max_cost
FROM car_listings GROUP BY brand, model, year
