-- the five most listed models of each brand, ties kept
WITH m AS (SELECT brand, model, count(*) AS n_listings FROM car_listings GROUP BY brand, model),
r AS (SELECT *, rank() OVER (PARTITION BY brand ORDER BY n_listings DESC)::INTEGER AS rank FROM m)
SELECT brand, model, n_listings, rank FROM r WHERE rank <= 5
