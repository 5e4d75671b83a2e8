-- The records of every batch as it stood after the first delivery that made it complete.
WITH deliveries AS ${parsed_deliveries},
standing AS (
    SELECT moment.delivery_id AS closed_by, chunk.*
    FROM deliveries moment JOIN deliveries chunk
      ON chunk.batch_id = moment.batch_id AND chunk.delivery_id <= moment.delivery_id
    QUALIFY chunk.delivery_id
        = max(chunk.delivery_id) OVER (PARTITION BY moment.delivery_id, chunk.chunk_index)
),
complete AS (
    SELECT batch_id, closed_by, m.source, m.run_day
    FROM standing JOIN batch_manifests m USING (batch_id)
    GROUP BY batch_id, closed_by, m.source, m.run_day, total_chunks
    HAVING count(*) >= total_chunks AND count(records) = count(*)
),
closed AS (FROM complete QUALIFY closed_by = min(closed_by) OVER (PARTITION BY batch_id)),
flat AS (
    SELECT closed_by, closed.source, closed.run_day, chunk_index,
           unnest(records) AS record, unnest(range(len(records))) AS place
    FROM closed JOIN standing USING (closed_by)
)
SELECT row_number() OVER (ORDER BY closed_by, chunk_index, place) AS seq, source, run_day, record
FROM flat
