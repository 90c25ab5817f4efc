-- listings per posting day and brand; unparsed dates form the null day
WITH p AS (SELECT id, brand, priceUsd, (CASE WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%d.%m.%Y %H:%M') END)::DATE AS day FROM car_listings)
SELECT day, brand, count(*) AS n_listings, count(DISTINCT id) AS n_ids, sum(priceUsd)::DOUBLE / count(*) AS avg_price
FROM p GROUP BY day, brand
