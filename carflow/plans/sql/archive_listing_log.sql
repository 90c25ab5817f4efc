-- every distinct record of the listing log once, with its UTC day
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM listing_topic)
SELECT "partition", "offset", CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
       CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS value, "timestamp",
       ("timestamp" AT TIME ZONE 'UTC')::DATE AS day FROM r
