-- per log partition: rows, records, copies, offset holes, nulls and late records
WITH a AS (SELECT topic, "partition", "offset", key, value, "timestamp" FROM listing_topic
           UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM cost_topic_records),
n AS (SELECT topic, "partition", count(*) AS n_rows FROM a GROUP BY ALL),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM a),
l AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM d),
g AS (SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
             count(*) FILTER (WHERE key IS NULL) AS n_null_keys, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
             count(*) FILTER (WHERE "timestamp" < mb) AS n_late FROM l GROUP BY ALL)
SELECT topic, "partition", n_rows, n_records, n_rows - n_records AS n_copies, min_offset, max_offset,
       max_offset - min_offset + 1 - n_records AS n_missing, n_null_keys, n_null_values, n_late
FROM g JOIN n USING (topic, "partition")
