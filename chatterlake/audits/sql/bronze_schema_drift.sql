-- Top-level fields and their JSON types in each chunk's newest delivery.
WITH chunks AS (
    FROM ${parsed_deliveries}
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY batch_id, chunk_index)
),
fields AS (
    SELECT source, run_day, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM (SELECT source, run_day, unnest(records) AS record FROM chunks)
),
counted AS (
    SELECT source, run_day, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_records
    FROM fields
    GROUP BY ALL
)
SELECT *, min(run_day) OVER (PARTITION BY source, field_name, json_type) AS first_run_day
FROM counted
