-- Runs of announced chunk indexes without a delivery.
WITH expected AS (
    SELECT batch_id, source, run_day, unnest(range(total_chunks)) AS chunk_index
    FROM batch_manifests
),
missing AS (
    SELECT *, chunk_index - row_number() OVER (PARTITION BY batch_id ORDER BY chunk_index) AS run
    FROM expected ANTI JOIN landed_chunks USING (batch_id, chunk_index)
)
SELECT batch_id, source, run_day, min(chunk_index) AS first_chunk, max(chunk_index) AS last_chunk
FROM missing
GROUP BY batch_id, source, run_day, run
