-- how far each reader is behind the end of each partition of its topic
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM reader_commits),
pos AS (SELECT group_id, topic, "partition", committed_offset, committed_at FROM c
        QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM
        (SELECT topic, "partition", "offset" FROM listing_topic UNION ALL SELECT topic, "partition", "offset" FROM cost_topic_records)
        GROUP BY ALL),
rp AS (SELECT r.group_id, r.topic, e."partition", e.end_offset, coalesce(pos.committed_offset, 0) AS committed_offset
       FROM (SELECT DISTINCT group_id, topic FROM reader_commits) r JOIN e USING (topic)
       LEFT JOIN pos ON pos.group_id = r.group_id AND pos.topic = r.topic AND pos."partition" = e."partition")
SELECT group_id, topic, "partition", committed_offset, end_offset, greatest(end_offset - committed_offset, 0) AS lag FROM rp
