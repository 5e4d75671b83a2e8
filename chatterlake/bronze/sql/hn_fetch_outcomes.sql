-- How the lookups of each thousand ids turned out.
WITH parsed AS (
    SELECT item_id, http_status, CASE WHEN json_valid(body) THEN body END::JSON AS item,
           (item_id - min(item_id) OVER ()) // 1000 AS chunk_index
    FROM hn_responses
),
judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN json_type(item) = 'NULL' THEN 'no_item'
                   WHEN json_type(item) = 'OBJECT'
                       THEN if(len(json_keys(item)) = 0, 'no_item', 'item')
                   ELSE 'malformed' END AS outcome
    FROM parsed
)
SELECT chunk_index, min(item_id) AS first_id, max(item_id) AS last_id,
       count(*) FILTER (outcome = 'item') AS n_item,
       count(*) FILTER (outcome = 'no_item') AS n_no_item,
       count(*) FILTER (outcome = 'timeout') AS n_timeout,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'malformed') AS n_malformed
FROM judged
GROUP BY chunk_index
