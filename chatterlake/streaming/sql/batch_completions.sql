-- The delivery that completes each batch.
WITH firsts AS (
    SELECT batch_id, min(delivery_id) AS delivery_id,
           make_timestamp(epoch_us(arg_min(arrived_at, delivery_id))) AS completed_at
    FROM landed_chunks
    GROUP BY batch_id, chunk_index
)
SELECT batch_id, source, run_day, delivery_id, completed_at,
       completed_at <= run_day + INTERVAL 25 HOUR AS in_time
FROM firsts JOIN batch_manifests USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY delivery_id) = total_chunks
