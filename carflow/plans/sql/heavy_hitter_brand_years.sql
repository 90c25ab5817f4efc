-- brand:year keys holding at least one percent of all listings
WITH c AS (SELECT brand || ':' || year AS key, count(*) AS approx_count FROM car_listings GROUP BY 1)
SELECT key, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT count(*) FROM car_listings)
