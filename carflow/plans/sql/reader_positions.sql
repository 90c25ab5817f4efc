-- each reader's current committed position per partition
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM reader_commits),
pos AS (SELECT group_id, topic, "partition", committed_offset, committed_at FROM c
        QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1),
m AS (SELECT group_id, topic, "partition", count(*) AS n_commits,
             coalesce(bool_or(back), false) AS moved_back
      FROM (SELECT *, committed_offset < lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                 ORDER BY committed_at, committed_offset) AS back FROM c) GROUP BY ALL)
SELECT group_id, topic, "partition", committed_offset, committed_at, n_commits, moved_back
FROM pos JOIN m USING (group_id, topic, "partition")
