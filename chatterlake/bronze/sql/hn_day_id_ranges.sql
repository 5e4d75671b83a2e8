-- The id range and chunk count of each run day.
WITH dated AS (SELECT id, time FROM hn_items WHERE id IS NOT NULL AND time IS NOT NULL),
days AS (SELECT run_day, max(id) AS max_id FROM hn_items WHERE id IS NOT NULL GROUP BY run_day),
starts AS (
    SELECT *,
           (SELECT id FROM dated WHERE time < epoch(run_day) ORDER BY time DESC, id DESC LIMIT 1)
               AS last_before,
           (SELECT min(id) FROM dated WHERE id BETWEEN max_id - 30000 AND max_id) AS lowest
    FROM days
)
SELECT run_day, coalesce(last_before, lowest, max_id) AS start_id, max_id,
       if(start_id > max_id, 0, (max_id - start_id + 1000) // 1000) AS total_chunks,
       if(last_before IS NULL, 'fallback', 'last_before') AS method
FROM starts
