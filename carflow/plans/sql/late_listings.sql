-- listings posted more than a day before the latest posting time of earlier arrivals
WITH p AS (SELECT seq, id, CASE WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%d.%m.%Y %H:%M') END AS added_at FROM car_listings),
d AS (SELECT * FROM p WHERE added_at IS NOT NULL),
m AS (SELECT *, max(added_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM d)
SELECT seq, id, added_at, max_before, epoch_us(max_before - added_at) / 3600000000.0 AS behind_hours
FROM m WHERE epoch_us(max_before - added_at) > 24 * 3600000000
