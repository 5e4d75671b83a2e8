-- The ordered records of every announced, complete and readable batch.
WITH chunks AS (
    FROM ${parsed_deliveries}
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY batch_id, chunk_index)
),
complete AS (
    SELECT batch_id, m.source, m.run_day
    FROM batch_manifests m JOIN chunks USING (batch_id)
    GROUP BY batch_id, m.source, m.run_day, total_chunks
    HAVING count(*) >= total_chunks AND count(records) = count(*)
),
flat AS (
    SELECT batch_id, chunk_index, unnest(records) AS record, unnest(range(len(records))) AS place
    FROM chunks
)
SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY chunk_index, place) - 1 AS record_index,
       chunk_index, source, run_day, record
FROM flat JOIN complete USING (batch_id)
