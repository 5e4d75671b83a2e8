-- Announced and arrived chunks of every batch.
SELECT batch_id,
       coalesce(m.source, arg_min(c.source, delivery_id)) AS source,
       coalesce(m.run_day, arg_min(c.run_day, delivery_id)) AS run_day,
       total_chunks,
       count(DISTINCT chunk_index) AS arrived_chunks,
       total_chunks - count(DISTINCT chunk_index)
           FILTER (chunk_index BETWEEN 0 AND total_chunks - 1) AS missing_chunks,
       CASE WHEN total_chunks IS NULL THEN 'no_manifest'
            WHEN arrived_chunks >= total_chunks THEN 'ready'
            ELSE 'pending' END AS status
FROM batch_manifests m FULL JOIN landed_chunks c USING (batch_id)
GROUP BY batch_id, m.source, m.run_day, total_chunks
