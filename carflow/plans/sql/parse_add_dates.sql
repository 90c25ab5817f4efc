-- the posting date parsed as a UTC time, with the shape it used
WITH p AS (SELECT seq, regexp_replace(addDate, '^\s+|\s+$', '', 'g') AS t, CASE WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%d.%m.%Y %H:%M') END AS added_at FROM car_listings)
SELECT seq, added_at,
       CASE WHEN added_at IS NOT NULL AND regexp_full_match(t, '\d{4}-\d{2}-\d{2} .*') THEN 'space'
            WHEN added_at IS NOT NULL AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T.*') THEN 'iso'
            WHEN added_at IS NOT NULL THEN 'dotted'
            WHEN coalesce(t, '') = '' THEN 'empty' ELSE 'other' END AS format
FROM p
