-- Each delivery once, with its records, which are null unless the body is an array of objects.
WITH parsed AS (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END::JSON AS body)
    FROM landed_chunks
)
SELECT * EXCLUDE (body),
       CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
            THEN json_extract(body, '$[*]') END AS records
FROM parsed
