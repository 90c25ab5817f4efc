-- per reader and partition, the time from each record to the reader's earliest commit beyond it
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM
             (SELECT topic, "partition", "offset", "timestamp" FROM listing_topic
              UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM cost_topic_records)),
w AS (SELECT g.group_id, r.*, (SELECT min(c.committed_at) FROM reader_commits c WHERE c.group_id = g.group_id AND c.topic = r.topic
                               AND c."partition" = r."partition" AND c.committed_offset > r."offset") AS passed
      FROM r JOIN (SELECT DISTINCT group_id, topic FROM reader_commits) g USING (topic))
SELECT group_id, topic, "partition", count(passed) AS n_passed, count(*) - count(passed) AS n_waiting,
       min(epoch_us(passed) - epoch_us("timestamp")) / 1e6 AS min_seconds, avg(epoch_us(passed) - epoch_us("timestamp")) / 1e6 AS avg_seconds,
       max(epoch_us(passed) - epoch_us("timestamp")) / 1e6 AS max_seconds
FROM w GROUP BY ALL
