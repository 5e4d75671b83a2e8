-- The wanted items of 2024-01-15, from the last earlier item up to the highest id.
WITH items AS ${hn_response_items},
bounds AS (SELECT start_id FROM ${hn_response_id_range})
SELECT item_id, (item_id - (FROM bounds)) // 1000 AS chunk_index,
       id, time, type, by_user, title, text, score
FROM items
WHERE item_id >= (FROM bounds)
  AND time >= epoch(DATE '2024-01-15') AND time < epoch(DATE '2024-01-16')
  AND type IN ('story', 'ask', 'comment', 'job', 'poll')
