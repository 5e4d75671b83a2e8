-- The posts that the records of complete batches give, when they stand in for the raw tables.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, record_index) AS seq FROM ${compacted_records}
),
hn_items AS (
    SELECT seq, run_day,
           if(json_type(record, 'id') LIKE '%BIGINT', record -> 'id', NULL)::BIGINT AS id,
           if(json_type(record, 'time') LIKE '%BIGINT', record -> 'time', NULL)::BIGINT AS time,
           if(json_type(record, 'type') = 'VARCHAR', record ->> 'type', NULL) AS type,
           if(json_type(record, 'by') = 'VARCHAR', record ->> 'by', NULL) AS by_user,
           if(json_type(record, 'title') = 'VARCHAR', record ->> 'title', NULL) AS title,
           if(json_type(record, 'text') = 'VARCHAR', record ->> 'text', NULL) AS text,
           if(json_type(record, 'score') LIKE '%BIGINT', record -> 'score', NULL)::BIGINT AS score
    FROM ordered
    WHERE source = 'hackernews'
),
x_rows AS (
    SELECT seq, run_day,
           record ->> 'user_name' AS user_name,
           record ->> 'user_created' AS user_created,
           record ->> 'user_followers' AS user_followers,
           record ->> 'user_verified' AS user_verified,
           record ->> 'date' AS date,
           record ->> 'text' AS text,
           record ->> 'is_retweet' AS is_retweet
    FROM ordered
    WHERE source = 'twitter'
)
FROM ${rebuilt_posts}
