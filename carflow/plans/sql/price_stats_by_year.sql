-- price summary per model year
SELECT year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost, min(priceUsd)::DOUBLE AS min_cost,
       max(priceUsd)::DOUBLE AS max_cost, sum(priceUsd)::DOUBLE / count(*) AS avg_price,
       coalesce(stddev_pop(priceUsd), 0) AS std_price
FROM car_listings GROUP BY year
