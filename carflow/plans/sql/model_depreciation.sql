-- share of its price that a model keeps per year of age, from a line through log prices of current listings
WITH c AS (SELECT DISTINCT ON (id) * FROM car_listings ORDER BY id, seq DESC),
o AS (SELECT * FROM c WHERE priceUsd >= 100 AND priceUsd < 2147483647 AND year BETWEEN 1950 AND 2026)
SELECT brand, model, count(*) AS n_listings, count(DISTINCT year) AS n_years,
       CASE WHEN count(DISTINCT year) > 1 THEN exp(-regr_slope(ln(priceUsd), year - 2000)) END AS value_kept
FROM o GROUP BY brand, model
