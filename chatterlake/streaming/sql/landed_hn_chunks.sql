-- The wanted items of each HN chunk's newest readable delivery.
WITH chunks AS (
    FROM ${parsed_deliveries}
    WHERE source = 'hackernews' AND records IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY batch_id, chunk_index)
),
flat AS (SELECT *, unnest(records) AS item, unnest(range(len(records))) AS array_index FROM chunks)
SELECT batch_id, chunk_index, array_index, run_day,
       if(json_type(item, 'id') LIKE '%BIGINT', try_cast(item -> 'id' AS BIGINT), NULL) AS id,
       if(json_type(item, 'time') LIKE '%BIGINT', try_cast(item -> 'time' AS BIGINT), NULL) AS time,
       CASE json_type(item, 'type') WHEN 'VARCHAR' THEN item ->> 'type' END AS type,
       CASE json_type(item, 'by') WHEN 'VARCHAR' THEN item ->> 'by' END AS by_user,
       CASE json_type(item, 'title') WHEN 'VARCHAR' THEN item ->> 'title' END AS title,
       CASE json_type(item, 'text') WHEN 'VARCHAR' THEN item ->> 'text' END AS text,
       if(json_type(item, 'score') LIKE '%BIGINT', try_cast(item -> 'score' AS BIGINT), NULL)
           AS score
FROM flat
WHERE time >= epoch(run_day) AND time < epoch(run_day + 1)
  AND type IN ('story', 'ask', 'comment', 'job', 'poll')
