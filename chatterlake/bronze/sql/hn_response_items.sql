-- The responses that hold a JSON object, with its typed top-level fields.
WITH parsed AS (
    SELECT item_id, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS item
    FROM hn_responses
)
SELECT item_id,
       len(json_keys(item)) AS n_fields,
       if(json_type(item, 'id') LIKE '%BIGINT', try_cast(item -> 'id' AS BIGINT), NULL) AS id,
       if(json_type(item, 'time') LIKE '%BIGINT', try_cast(item -> 'time' AS BIGINT), NULL) AS time,
       CASE json_type(item, 'type') WHEN 'VARCHAR' THEN item ->> 'type' END AS type,
       CASE json_type(item, 'by') WHEN 'VARCHAR' THEN item ->> 'by' END AS by_user,
       CASE json_type(item, 'title') WHEN 'VARCHAR' THEN item ->> 'title' END AS title,
       CASE json_type(item, 'text') WHEN 'VARCHAR' THEN item ->> 'text' END AS text,
       if(json_type(item, 'score') LIKE '%BIGINT', try_cast(item -> 'score' AS BIGINT), NULL)
           AS score
FROM parsed
WHERE json_type(item) = 'OBJECT'
