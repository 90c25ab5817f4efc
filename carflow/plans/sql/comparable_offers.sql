-- current offers of like cars at most one year and 20,000 km apart
WITH c AS (SELECT DISTINCT ON (id) * FROM car_listings ORDER BY id, seq DESC),
o AS (SELECT * FROM c WHERE priceUsd >= 100 AND priceUsd < 2147483647 AND raceInt IS NOT NULL)
SELECT a.id, a.priceUsd, count(b.id) AS n_comparable, median(b.priceUsd)::DOUBLE AS median_price,
       count(*) FILTER (b.priceUsd < a.priceUsd) AS n_cheaper
FROM o a LEFT JOIN o b ON a.brand = b.brand AND a.model = b.model AND a.id <> b.id AND abs(a.year - b.year) <= 1
     AND abs(a.raceInt - b.raceInt) <= 20
GROUP BY a.id, a.priceUsd
