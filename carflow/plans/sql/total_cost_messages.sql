-- final content of the total cost log, totals as Java doubles
WITH g AS (SELECT brand, year, count(*) AS n, sum(priceUsd)::DOUBLE AS t FROM car_listings GROUP BY brand, year)
SELECT brand || ':' || year AS key, n::VARCHAR || ':' || (CASE WHEN abs(t) < 10000000 THEN (t)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN t < 0 THEN '-' ELSE '' END || left(abs(t)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(t)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(t)::BIGINT::VARCHAR) - 1)::VARCHAR END) AS value FROM g
