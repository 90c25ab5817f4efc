-- final content of the min/max cost log, grouped on the joined key text
WITH g AS (SELECT brand || ':' || model || ':' || year AS key, count(*) AS n, sum(priceUsd)::DOUBLE AS t,
                  min(priceUsd)::DOUBLE AS lo, max(priceUsd)::DOUBLE AS hi
           FROM car_listings GROUP BY 1)
SELECT key, n::VARCHAR || ':' || (CASE WHEN abs(t) < 10000000 THEN (t)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN t < 0 THEN '-' ELSE '' END || left(abs(t)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(t)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(t)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(lo) < 10000000 THEN (lo)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN lo < 0 THEN '-' ELSE '' END || left(abs(lo)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(lo)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(lo)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(hi) < 10000000 THEN (hi)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN hi < 0 THEN '-' ELSE '' END || left(abs(hi)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(hi)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(hi)::BIGINT::VARCHAR) - 1)::VARCHAR END) AS value FROM g
