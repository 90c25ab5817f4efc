-- report lines of every MIN_MAX_COST record, copies once
WITH r AS (SELECT DISTINCT ON ("partition", "offset") * FROM cost_topic_records WHERE topic = 'MIN_MAX_COST')
SELECT "partition", "offset", 'Received: ' || coalesce(decode(key), 'null') || ' => ' ||
       coalesce(CASE WHEN value IS NOT NULL THEN decode(value) END, 'null') AS line FROM r
