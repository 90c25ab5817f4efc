-- per arriving file: rows, ids, ids seen in earlier files, unparsed dates
WITH f AS (SELECT source_file, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
                  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(addDate, '^\s+|\s+$', '', 'g'), '%d.%m.%Y %H:%M') END) IS NULL) AS n_bad_dates
           FROM car_listings GROUP BY source_file),
p AS (SELECT DISTINCT l.source_file, l.id, f.first_seq FROM car_listings l JOIN f USING (source_file)),
s AS (SELECT source_file, count(*) AS n_seen_before FROM
        (SELECT *, min(first_seq) OVER (PARTITION BY id) AS earliest FROM p) WHERE first_seq > earliest GROUP BY source_file)
SELECT source_file, first_seq, last_seq, n_rows, n_ids, coalesce(n_seen_before, 0) AS n_seen_before, n_bad_dates
FROM f LEFT JOIN s USING (source_file)
