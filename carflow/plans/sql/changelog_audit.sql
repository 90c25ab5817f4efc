-- changelog records that delete, do not parse, contradict themselves or drop the count
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM cost_topic_records WHERE topic IN ('TOTAL_COST', 'MIN_MAX_COST')),
t AS (SELECT topic, "partition", "offset", decode(key) AS key, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM r),
s AS (SELECT *, string_split(txt, ':') AS parts FROM t),
v AS (SELECT *, coalesce(txt IS NOT NULL AND len(parts) = CASE WHEN topic = 'TOTAL_COST' THEN 2 ELSE 4 END
                AND regexp_matches(parts[1], '^0*[1-9][0-9]*$') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
                AND (coalesce(regexp_matches(parts[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(parts[2] AS DOUBLE)), false))
                AND (topic = 'TOTAL_COST' OR ((coalesce(regexp_matches(parts[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(parts[3] AS DOUBLE)), false)) AND (coalesce(regexp_matches(parts[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(parts[4] AS DOUBLE)), false)))), false) AS valid FROM s),
p AS (SELECT topic, "partition", "offset", key, txt, valid,
             CASE WHEN valid THEN TRY_CAST(parts[1] AS BIGINT) END AS n_listings,
             CASE WHEN valid THEN parts[2]::DOUBLE END AS total_cost,
             CASE WHEN valid AND topic = 'MIN_MAX_COST' THEN parts[3]::DOUBLE END AS min_cost,
             CASE WHEN valid AND topic = 'MIN_MAX_COST' THEN parts[4]::DOUBLE END AS max_cost FROM v),
q AS (SELECT *, last_value(n_listings IGNORE NULLS) OVER (PARTITION BY topic, "partition", key ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_n FROM p),
a AS (SELECT *, CASE WHEN txt IS NULL THEN 'deleted' WHEN NOT valid THEN 'unparsable'
                     WHEN topic = 'MIN_MAX_COST' AND (min_cost > max_cost OR total_cost < n_listings * min_cost
                          OR total_cost > n_listings * max_cost) THEN 'inconsistent'
                     WHEN prev_n IS NOT NULL AND n_listings <= prev_n THEN 'count_drop' END AS problem FROM q)
SELECT topic, "partition", "offset", key, problem, prev_n, n_listings AS n FROM a WHERE problem IS NOT NULL
