-- the ten brand/year groups with the largest total price, ties kept
WITH g AS (SELECT brand, year, count(*) AS n_listings, sum(priceUsd) AS s FROM car_listings GROUP BY brand, year),
r AS (SELECT *, rank() OVER (ORDER BY s DESC)::INTEGER AS rank FROM g)
SELECT brand, year, n_listings, s::DOUBLE AS total_cost, rank FROM r WHERE rank <= 10
