-- joined brand:model:year texts made by more than one brand and model pair
WITH p AS (SELECT brand || ':' || model || ':' || year AS key, brand, model, count(*) AS n FROM car_listings GROUP BY ALL)
SELECT key, count(*) AS n_pairs, list_sort(list({'brand': brand, 'model': model})) AS pairs, sum(n)::BIGINT AS n_listings
FROM p GROUP BY key HAVING count(*) >= 2
