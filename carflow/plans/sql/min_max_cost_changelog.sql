-- running count, total, min and max of each listing's joined key in seq order
WITH k AS (SELECT seq, brand || ':' || model || ':' || year AS key, priceUsd FROM car_listings),
r AS (SELECT seq, key, count(*) OVER w AS n, (sum(priceUsd) OVER w)::DOUBLE AS t,
             (min(priceUsd) OVER w)::DOUBLE AS lo, (max(priceUsd) OVER w)::DOUBLE AS hi
      FROM k WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, n::VARCHAR || ':' || (CASE WHEN abs(t) < 10000000 THEN (t)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN t < 0 THEN '-' ELSE '' END || left(abs(t)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(t)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(t)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(lo) < 10000000 THEN (lo)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN lo < 0 THEN '-' ELSE '' END || left(abs(lo)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(lo)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(lo)::BIGINT::VARCHAR) - 1)::VARCHAR END) || ':' || (CASE WHEN abs(hi) < 10000000 THEN (hi)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN hi < 0 THEN '-' ELSE '' END || left(abs(hi)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(hi)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(hi)::BIGINT::VARCHAR) - 1)::VARCHAR END) AS value FROM r
