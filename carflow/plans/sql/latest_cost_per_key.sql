-- current value of every total and min/max changelog key; null deletes
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM cost_topic_records WHERE topic IN ('TOTAL_COST', 'MIN_MAX_COST')),
l AS (SELECT topic, "partition", decode(key) AS key, CASE WHEN value IS NOT NULL THEN decode(value) END AS value, "offset",
             row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, "partition", key, value, "offset" FROM l WHERE rn = 1 AND value IS NOT NULL
