-- The served tables and the post counts of the stored lake, after all closed batches are loaded.
WITH records AS MATERIALIZED ${closed_batch_records},
hn_items AS (
    SELECT seq, run_day,
           if(json_type(record, 'id') LIKE '%BIGINT', try_cast(record -> 'id' AS BIGINT), NULL)
               AS id,
           if(json_type(record, 'time') LIKE '%BIGINT', try_cast(record -> 'time' AS BIGINT), NULL)
               AS time,
           if(json_type(record, 'type') = 'VARCHAR', record ->> 'type', NULL) AS type,
           if(json_type(record, 'by') = 'VARCHAR', record ->> 'by', NULL) AS by_user,
           if(json_type(record, 'title') = 'VARCHAR', record ->> 'title', NULL) AS title,
           if(json_type(record, 'text') = 'VARCHAR', record ->> 'text', NULL) AS text,
           if(json_type(record, 'score') LIKE '%BIGINT',
              try_cast(record -> 'score' AS BIGINT), NULL) AS score
    FROM records
    WHERE source = 'hackernews'
),
x_rows (seq, run_day, user_name, user_created, user_followers, user_verified, date, text,
        is_retweet) AS (
    SELECT seq, run_day, texts[1], texts[2], texts[3], texts[4], texts[5], texts[6], texts[7]
    FROM (
        SELECT *, [if(json_type(record, name) = 'VARCHAR', record ->> name, NULL)
                   FOR name IN ['user_name', 'user_created', 'user_followers', 'user_verified',
                                'date', 'text', 'is_retweet']] AS texts
        FROM records
        WHERE source <> 'hackernews'
    )
),
all_posts AS MATERIALIZED ${silver_merge_posts},
all_users AS MATERIALIZED (FROM ${silver_hn_users} UNION ALL FROM ${silver_x_users})
FROM (
    WITH stored_posts AS (FROM all_posts), stored_users AS (FROM all_users)
    FROM ${post_tables_listing} UNION ALL FROM ${user_tables_listing}
)
UNION ALL
SELECT 'posts', run_day, post_type, 0, NULL, count(*), NULL
FROM all_posts
GROUP BY run_day, post_type
