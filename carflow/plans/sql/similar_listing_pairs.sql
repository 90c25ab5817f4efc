-- pairs of current listings of the same car priced within one percent
WITH c AS (SELECT * FROM car_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT a.id AS id_a, b.id AS id_b, a.priceUsd AS price_a, b.priceUsd AS price_b
FROM c a JOIN c b ON a.brand = b.brand AND a.model = b.model AND a.year = b.year AND a.location = b.location
  AND a.raceInt = b.raceInt AND a.id < b.id
WHERE a.priceUsd > 0 AND b.priceUsd > 0
  AND abs(a.priceUsd::BIGINT - b.priceUsd::BIGINT) * 100 <= greatest(a.priceUsd, b.priceUsd)
