-- listings priced beyond three interquartile ranges of their group (groups of 10 or more)
WITH s AS (SELECT brand, model, year, quantile_cont(priceUsd, 0.25) AS q1, quantile_cont(priceUsd, 0.75) AS q3
           FROM car_listings GROUP BY brand, model, year HAVING count(*) >= 10)
SELECT l.seq, l.brand, l.model, l.year, l.priceUsd, s.q1, s.q3,
       CASE WHEN l.priceUsd < s.q1 - 3 * (s.q3 - s.q1) THEN 'low' ELSE 'high' END AS side
FROM car_listings l JOIN s USING (brand, model, year)
WHERE l.priceUsd < s.q1 - 3 * (s.q3 - s.q1) OR l.priceUsd > s.q3 + 3 * (s.q3 - s.q1)
