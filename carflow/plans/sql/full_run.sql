-- the three result logs after one whole run of the service
WITH t AS (SELECT brand, year, count(*) AS n, sum(priceUsd)::DOUBLE AS s FROM car_listings GROUP BY brand, year),
m AS (SELECT brand || ':' || model || ':' || year AS key, count(*) AS n, sum(priceUsd)::DOUBLE AS s,
             min(priceUsd)::DOUBLE AS lo, max(priceUsd)::DOUBLE AS hi FROM car_listings GROUP BY 1)
SELECT 'YEAR_COST' AS topic, year::VARCHAR AS key, priceUsd::VARCHAR AS value, seq FROM car_listings
UNION ALL SELECT 'TOTAL_COST', brand || ':' || year, n::VARCHAR || ':' || (CASE WHEN abs(s) < 10000000 THEN (s)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN s < 0 THEN '-' ELSE '' END || left(abs(s)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(s)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(s)::BIGINT::VARCHAR) - 1)::VARCHAR END), NULL::BIGINT FROM t
UNION ALL SELECT 'MIN_MAX_COST', key, n::VARCHAR || ':' || (CASE WHEN abs(s) < 10000000 THEN (s)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN s < 0 THEN '-' ELSE '' END || left(abs(s)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(s)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(s)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(lo) < 10000000 THEN (lo)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN lo < 0 THEN '-' ELSE '' END || left(abs(lo)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(lo)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(lo)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(hi) < 10000000 THEN (hi)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN hi < 0 THEN '-' ELSE '' END || left(abs(hi)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(hi)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(hi)::BIGINT::VARCHAR) - 1)::VARCHAR END), NULL::BIGINT FROM m
