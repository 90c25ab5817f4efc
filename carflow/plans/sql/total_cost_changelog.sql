-- running count and total of each listing's brand:year key in seq order
WITH r AS (SELECT seq, brand || ':' || year AS key,
                  count(*) OVER w AS n, (sum(priceUsd) OVER w)::DOUBLE AS t
           FROM car_listings
           WINDOW w AS (PARTITION BY brand || ':' || year ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, n::VARCHAR || ':' || (CASE WHEN abs(t) < 10000000 THEN (t)::BIGINT::VARCHAR || '.0' ELSE CASE WHEN t < 0 THEN '-' ELSE '' END || left(abs(t)::BIGINT::VARCHAR, 1) || '.' || coalesce(nullif(rtrim(substr(abs(t)::BIGINT::VARCHAR, 2), '0'), ''), '0') || 'E' || (length(abs(t)::BIGINT::VARCHAR) - 1)::VARCHAR END) AS value FROM r
